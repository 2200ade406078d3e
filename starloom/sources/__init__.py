"""Raw feed tables, CSV ingest, layer tables and the load audit."""
