"""Checks on the raw feeds before they are loaded into layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import MAX_TEXT_LENGTH


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def varchar_length_violations(tables: dict[str, DataFrame],
                              limit: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Per table and string column: values longer than ``limit`` characters.

    Length counts Unicode code points, spaces included; NULL never
    violates.  Each table is scanned once, all its string columns
    aggregated together, and the result unpivoted to one row per column.
    """
    frames = []
    for table, df in tables.items():
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not strings:
            continue
        aggs = []
        for c in strings:
            aggs.append(F.count_if(F.length(c) > limit).cast("long").alias(f"v__{c}"))
            aggs.append(F.max(F.length(c)).cast("int").alias(f"m__{c}"))
        wide = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"v__{c}").alias("violations"),
                     F.col(f"m__{c}").alias("max_length")) for c in strings]))
        frames.append(wide.select(stack.alias("s")).select(
            F.lit(table).alias("table"), "s.column", "s.violations", "s.max_length"))
    return _union(frames).filter(F.col("violations") > 0)


def raw_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows sent more than once, identical in every column.

    ``repeated_rows`` counts distinct row values occurring more than once
    and ``extra_copies`` their surplus occurrences.  Grouping on every
    column treats NULL as equal to NULL; partial aggregation keeps a row
    value repeated a million times from piling up in one task.
    """
    frames = []
    for table, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
        frames.append(groups.agg(F.count(F.lit(1)).alias("repeated_rows"),
                                 F.sum(F.col("__n") - 1).cast("long").alias("extra_copies"))
                      .select(F.lit(table).alias("table"), "repeated_rows", "extra_copies"))
    return _union(frames).filter(F.col("repeated_rows") > 0)


_TABLE_COLUMNS_SQL = {
    "crm_cust_info": ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_key", "prd_nm", "prd_line"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
    "erp_cust_az12": ["cid", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}

# Reference SQL (DuckDB dialect) over the raw feed tables.
VARCHAR_LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS \"table\", '{c}' AS \"column\", "
    f"count(*) FILTER (WHERE length({c}) > 50) AS violations, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}) WHERE violations > 0"
    for t, cols in _TABLE_COLUMNS_SQL.items() for c in cols)

RAW_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS \"table\", count(*) AS repeated_rows, "
    f"CAST(sum(n - 1) AS BIGINT) AS extra_copies FROM "
    f"(SELECT *, count(*) AS n FROM {t} GROUP BY ALL HAVING count(*) > 1)) WHERE repeated_rows > 0"
    for t in _TABLE_COLUMNS_SQL)
