"""What the feeds' columns hold: references that nobody declared, and drift between deliveries."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.model import SalesWarehouse
from starloom.plans.silver import SILVER_CTES_SQL
from starloom.schemas import SILVER
from starloom.sources.layers import LayerStore

#: Share of a column's filled rows, in hundredths, whose value the other column must hold.
LEAST_CONTAINED = 80

# -- References ---------------------------------------------------------------


def column_references(tables: dict[str, DataFrame], least: int = LEAST_CONTAINED) -> DataFrame:
    """Ordered pairs of columns, of different tables and one type, where the second holds most values of the first.

    All columns are turned into one table of their distinct values, counted
    before anything is shuffled.  A value then meets itself once, with the
    few columns that hold it, so no two columns are ever joined.
    """
    def values(name: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(name).alias("table"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                          df[f.name].cast("string").alias("value")) for f in df.schema.fields]
        return df.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.table", "c.column", "c.type", "c.value").agg(F.count("*").alias("rows"))

    counted = reduce(DataFrame.union, [values(name, df) for name, df in tables.items()])
    held = counted.where("value IS NOT NULL").groupBy("type", "value").agg(F.collect_list(F.struct("table", "column", "rows")).alias("columns"))
    met = (held.select("columns", F.explode("columns").alias("a")).select("a", F.explode("columns").alias("b")).where("a.table <> b.table")
           .groupBy("a.table", "a.column", F.col("b.table").alias("to_table"), F.col("b.column").alias("to_column"))
           .agg(F.sum("a.rows").alias("matched_rows")))
    # One row a column from here on.
    about = counted.groupBy("table", "column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("filled_rows"),
        ((F.max("rows") == 1) & (F.count_if(F.col("value").isNull()) == 0)).alias("to_unique"))
    return (met.join(about.select("table", "column", "filled_rows"), ["table", "column"])
            .join(about.select(F.col("table").alias("to_table"), F.col("column").alias("to_column"), "to_unique"), ["to_table", "to_column"])
            .where(100 * F.col("matched_rows") >= least * F.col("filled_rows"))
            .select(F.col("table").alias("from_table"), F.col("column").alias("from_column"), "to_table", "to_column",
                    "filled_rows", "matched_rows", "to_unique"))


def feed_reference_discovery(w: SalesWarehouse) -> DataFrame:
    """Which columns of the cleaned feeds refer to which others, and whether those are keys."""
    return column_references({name: df.drop("dwh_create_date") for name, df in w.silver.items()})


_COLUMNS = [(t, f.name, f.dataType.simpleString()) for t, schema in SILVER.items() for f in schema.fields if f.name != "dwh_create_date"]
FEED_REFERENCE_DISCOVERY_SQL = f"""
WITH {SILVER_CTES_SQL},
cells AS ({" UNION ALL ".join(f"SELECT '{t}' AS t, '{c}' AS c, '{kind}' AS kind, CAST({c} AS VARCHAR) AS v FROM {t}" for t, c, kind in _COLUMNS)}),
held AS (SELECT DISTINCT t, c, kind, v FROM cells WHERE v IS NOT NULL),
about AS (SELECT t, c, count(v) AS filled, count(*) = count(DISTINCT v) AS is_key FROM cells GROUP BY t, c),
met AS (SELECT a.t, a.c, b.t AS to_t, b.c AS to_c, count(*) AS matched
        FROM cells a JOIN held b ON a.kind = b.kind AND a.v = b.v AND a.t <> b.t GROUP BY ALL)
SELECT m.t, m.c, m.to_t, m.to_c, a.filled, m.matched, b.is_key
FROM met m JOIN about a ON a.t = m.t AND a.c = m.c JOIN about b ON b.t = m.to_t AND b.c = m.to_c WHERE m.matched * 5 >= a.filled * 4
"""

# -- Drift --------------------------------------------------------------------

#: Size of the stored sketches; ranks are off by about 0.2 % at most.
SKETCH_SIZE = 2000
# Values taken from each of two deliveries to compare them.
_POINTS = 1000
DRIFTED = 0.2
SUMMARIES = "delivery_summaries"


def store_summaries(store: LayerStore, deliveries: DataFrame, columns: list[str]) -> None:
    """Store a small summary of whole-number ``columns`` for each date in the column ``delivery``.

    Each call adds to what is stored, so a delivery may come in pieces.
    """
    cells = deliveries.select("delivery", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("value")) for c in columns])).alias("c")).select("delivery", "c.*")
    summary = cells.groupBy("delivery", "column").agg(
        F.count("*").alias("rows"), F.count("value").alias("filled_rows"), F.kll_sketch_agg_bigint("value", SKETCH_SIZE).alias("sketch"))
    store.publish([store.write_version("silver", SUMMARIES, summary, part=f"summary-{uuid.uuid4().hex[:12]}")])


def drift_report(store: LayerStore, drifted: float = DRIFTED) -> DataFrame:
    """Each delivery's columns compared with the delivery before: share of NULLs, and how far the values moved.

    ``distance`` is the largest difference between the shares of values up to
    any number; NULL if either delivery has none.
    """
    merged = store.read("silver", SUMMARIES).groupBy("delivery", "column").agg(
        F.sum("rows").alias("rows"), F.sum("filled_rows").alias("filled_rows"),
        F.kll_merge_agg_bigint(F.when(F.col("filled_rows") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch"))
    before = Window.partitionBy("column").orderBy("delivery")  # one row a delivery
    both = merged.withColumns({"earlier": F.lag("sketch").over(before), "earlier_filled": F.lag("filled_rows").over(before)}).where("earlier_filled IS NOT NULL")
    # As many values of each delivery, evenly spaced by rank: what one has had more of by any value is the difference in shares.
    ranks = F.array(*[F.lit((i + 0.5) / _POINTS) for i in range(_POINTS)])

    def counted(sketch: str, step: int):
        return F.transform(F.kll_sketch_get_quantile_bigint(sketch, ranks), lambda v: F.struct(v.alias("value"), F.lit(step).alias("step")))

    moved = (both.where("filled_rows > 0 AND earlier_filled > 0").select("delivery", "column", F.explode(F.concat(counted("sketch", 1), counted("earlier", -1))).alias("s"))
             .groupBy("delivery", "column", "s.value").agg(F.sum("s.step").alias("step"))
             .withColumn("ahead", F.sum("step").over(Window.partitionBy("delivery", "column").orderBy("value")))
             .groupBy("delivery", "column").agg((F.max(F.abs("ahead")) / _POINTS).alias("distance")))
    return both.join(moved, ["delivery", "column"], "left").select(
        "delivery", "column", "filled_rows", (1 - F.col("filled_rows") / F.col("rows")).alias("null_share"), "distance",
        F.coalesce(F.col("distance") > drifted, F.lit(False)).alias("drifted"))
