"""Load jobs: CSV feeds -> bronze -> silver -> gold, with an audit trail.

Every table is replaced atomically through :class:`LayerStore`, every step
appends an audit row, and a failure is recorded and raised so that a later
layer never runs on a failed earlier one.  A rerun needs no cleanup: it
writes fresh versions and repoints the tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.plans.checks import GOLD_CHECKS, SILVER_CHECKS, run_checks
from starloom.plans.gold import StarSchema, dim_customers, dim_products, fact_sales
from starloom.plans.model import SalesWarehouse
from starloom.plans.silver import SILVER_BUILDERS
from starloom.operators import Numbered
from starloom.schemas import BRONZE, FEED_TABLES, SILVER_SOURCE
from starloom.session import LOAD_DATE
from starloom.sources.audit import AUDIT_SCHEMA, AuditEntry, AuditLog, Timer, describe_error
from starloom.sources.csv_feed import CORRUPT, accepted_rows, count_blank_lines, parse_feed, rejected_lines
from starloom.sources.layers import LayerStore, publish_view

# Where each feed's CSV file lives under the feed folder.
FEED_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/cust_az12.csv",
    "erp_loc_a101": "source_erp/loc_a101.csv",
    "erp_px_cat_g1v2": "source_erp/px_cat_g1v2.csv",
}
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
REJECT_SCHEMA = "feed string, line_number bigint, line string"


def feed_path(feed_dir: str, table: str) -> str:
    return f"{feed_dir.rstrip('/')}/{FEED_FILES[table]}"


def new_audit(spark: SparkSession, store: LayerStore, as_of: _dt.datetime) -> AuditLog:
    """An audit log for one run, appending to ``<store root>/audit``."""
    return AuditLog(spark, f"{store.root}/audit", uuid.uuid4().hex, as_of)


def _failed(audit: AuditLog, layer: str, table: str, timer: Timer, error: Exception) -> None:
    audit.record(AuditEntry(layer, table, status="failed", seconds=timer.seconds,
                            error=describe_error(error)))


def feed_rejects(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """The lines of one feed, a file or a folder of its parts, that the bronze load rejects: (feed, line_number, line)."""
    return rejected_lines(spark, feed_path(feed_dir, table), BRONZE[table], table, in_parts=True)


def load_bronze(spark: SparkSession, feed_dir: str, store: LayerStore, audit: AuditLog,
                quarantine_dir: str) -> list[AuditEntry]:
    """Reload the six bronze tables from their CSV feeds.

    Accepted lines replace each table's contents; rejected lines go to
    ``quarantine_dir/<feed>``.  Counts of loaded and rejected lines are
    observed while the table is written, so each feed is parsed once for
    the load (and once more only when it has rejects to number).
    """
    with audit.layer("bronze"):
        return _load_bronze(spark, feed_dir, store, audit, quarantine_dir)


def _load_bronze(spark, feed_dir, store, audit, quarantine_dir) -> list[AuditEntry]:
    entries = []
    for table in FEED_TABLES:
        schema = BRONZE[table]
        with Timer() as timer:
            try:
                parsed = parse_feed(spark, feed_path(feed_dir, table), schema)
                counts = Observation(f"feed_{table}_{uuid.uuid4().hex[:8]}")
                observed = parsed.observe(counts, F.count_if(F.col(CORRUPT).isNotNull()).alias("rejected"))
                loaded = store.write_version("bronze", table, accepted_rows(observed, schema))
                rejected = int(counts.get["rejected"]) + count_blank_lines(spark, feed_path(feed_dir, table))
                # Lines are numbered only when there is something to quarantine;
                # a clean feed gets an empty quarantine folder.
                lines = (feed_rejects(spark, feed_dir, table) if rejected
                         else spark.createDataFrame([], REJECT_SCHEMA))
                lines.write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/{table}")
                # Readers get the new rows only once the rejected lines are safe.
                store.publish([loaded])
            except Exception as error:
                _failed(audit, "bronze", table, timer, error)
                raise
        entries.append(audit.record(AuditEntry("bronze", table, loaded.rows, rejected, "ok", timer.seconds)))
    return entries


def quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """All quarantined lines of a bronze load, every feed's folder together."""
    return spark.read.schema(REJECT_SCHEMA).parquet(
        *[f"{quarantine_dir.rstrip('/')}/{table}" for table in FEED_TABLES])


def load_silver(spark: SparkSession, store: LayerStore, audit: AuditLog,
                as_of: _dt.datetime = LOAD_DATE,
                bronze: dict[str, DataFrame] | None = None) -> list[AuditEntry]:
    """Rebuild the six silver tables from bronze with one load time for the run.

    ``bronze`` defaults to the store's bronze tables.  The first failing
    table is recorded and raised; it keeps its previous contents, as do the
    tables not yet reached.
    """
    with audit.layer("silver"):
        return _load_silver(store, audit, as_of, bronze)


def _load_silver(store, audit, as_of, bronze) -> list[AuditEntry]:
    sources = bronze or {t: store.read("bronze", t) for t in FEED_TABLES}
    entries = []
    for name, build in SILVER_BUILDERS.items():
        with Timer() as timer:
            try:
                rows = store.replace("silver", name, build(sources[SILVER_SOURCE[name]], as_of))
            except Exception as error:
                _failed(audit, "silver", name, timer, error)
                raise
        entries.append(audit.record(AuditEntry("silver", name, rows, None, "ok", timer.seconds)))
    return entries


def publish_gold(spark: SparkSession, store: LayerStore, audit: AuditLog) -> list[AuditEntry]:
    """Build and publish the star schema from one silver snapshot.

    Each dimension is numbered once and written; the fact is then built on
    the written dimensions, so its keys always come from their rows.  All
    three become visible together, after the fact is written: a failure on
    the way leaves the previous three in place.  The three tables are also exposed as temporary views
    named ``dim_customers``, ``dim_products`` and ``fact_sales``.
    """
    with audit.layer("gold"):
        return _publish_gold(store, audit)


def _publish_gold(store, audit) -> list[AuditEntry]:
    silver = {name: store.read("silver", name) for name in SILVER_BUILDERS}
    steps = {
        "dim_customers": lambda: dim_customers(silver["silver_customers"],
                                               silver["silver_demographics"],
                                               silver["silver_locations"]).df,
        "dim_products": lambda: dim_products(silver["silver_products"],
                                             silver["silver_categories"]).df,
    }
    entries, versions = [], {}
    for name in GOLD_TABLES:
        with Timer() as timer:
            try:
                if name == "fact_sales":
                    dims = {d: Numbered(store.spark.read.parquet(versions[d].path), versions[d].rows) for d in steps}
                    frame = fact_sales(silver["silver_sales"], dims["dim_products"],
                                       dims["dim_customers"])
                else:
                    frame = steps[name]()
                versions[name] = store.write_version("gold", name, frame)
            except Exception as error:
                _failed(audit, "gold", name, timer, error)
                raise
        entries.append(audit.record(AuditEntry("gold", name, versions[name].rows, None, "ok", timer.seconds)))
    store.publish(list(versions.values()))
    for name in GOLD_TABLES:
        publish_view(store.read("gold", name), name)
    return entries


def stored_warehouse(store: LayerStore, as_of: _dt.datetime,
                     gold_rows: dict[str, int]) -> SalesWarehouse:
    """The warehouse as stored: bronze, silver and gold tables read back,
    so checks after a load inspect exactly what was written."""
    bronze = {t: store.read("bronze", t) for t in FEED_TABLES}
    silver = {name: store.read("silver", name) for name in SILVER_BUILDERS}
    gold = StarSchema(Numbered(store.read("gold", "dim_customers"), gold_rows["dim_customers"]),
                      Numbered(store.read("gold", "dim_products"), gold_rows["dim_products"]),
                      store.read("gold", "fact_sales"))
    return SalesWarehouse(bronze, as_of, silver, gold)


def refresh_warehouse(spark: SparkSession, feed_dir: str, store: LayerStore,
                      as_of: _dt.datetime = LOAD_DATE) -> tuple[AuditLog, dict[str, DataFrame]]:
    """The scheduled job: bronze, silver and gold in order, then all checks.

    Returns the run's audit and the two check summaries.  Check rows are
    written under ``<store root>/reports/<run id>``.
    """
    audit = new_audit(spark, store, as_of)
    load_bronze(spark, feed_dir, store, audit, f"{store.root}/quarantine/{audit.run_id}")
    load_silver(spark, store, audit, as_of)
    gold = publish_gold(spark, store, audit)
    w = stored_warehouse(store, as_of, {e.table: e.rows for e in gold})
    reports = f"{store.root}/reports/{audit.run_id}"
    summaries = {"silver": run_checks(spark, w, SILVER_CHECKS, f"{reports}/silver"),
                 "gold": run_checks(spark, w, GOLD_CHECKS, f"{reports}/gold")}
    return audit, summaries


def stored_tables(store: LayerStore) -> DataFrame:
    """What a session finds in the warehouse: each layer table with its rows, the load time stamped on
    them (silver only) and the total seconds of its layer's last successful load."""
    tables = ([("bronze", t) for t in FEED_TABLES] + [("silver", t) for t in SILVER_BUILDERS]
              + [("gold", t) for t in GOLD_TABLES])

    def summary(layer: str, table: str) -> DataFrame:
        stamp = F.max("dwh_create_date") if layer == "silver" else F.lit(None)
        return store.read(layer, table).agg(
            F.lit(layer).alias("layer"), F.lit(table).alias("table"), F.count(F.lit(1)).alias("rows"),
            stamp.cast("timestamp_ntz").alias("load_time"))

    seconds = (store.spark.read.schema(AUDIT_SCHEMA).parquet(f"{store.root}/audit")
               .where("table IS NULL AND status = 'ok'")
               .groupBy("layer").agg(F.max_by("seconds", "as_of").alias("layer_seconds")))
    return reduce(DataFrame.union, [summary(*t) for t in tables]).join(seconds, "layer", "left")


def audit_rows(audit: AuditLog, columns: list[str]) -> DataFrame:
    """The run's audit entries with the requested columns."""
    return audit.frame().select(*columns)
