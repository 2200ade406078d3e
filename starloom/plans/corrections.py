"""Corrected feed lines, taken into the bronze tables in place of rejected ones.

The source sends a rejected line again under the feed and line number that
it replaces.  Accepted corrections become a part of the bronze table of
their own, so no feed is loaded again and no other row is touched.  A ledger
holds every correction received; it is published together with the rows, so
a correction counts once however often it is sent or the job is stopped.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.loads import quarantined_lines
from starloom.schemas import BRONZE, FEED_TABLES
from starloom.sources.csv_feed import parse_lines
from starloom.sources.layers import WHOLE, LayerStore

LEDGER = "corrections"
#: ``load`` names the bronze load that rejected the line; a later full load starts afresh.
LEDGER_SCHEMA = "feed string, line_number bigint, line string, accepted boolean, load string"


def _loads(spark: SparkSession, store: LayerStore) -> DataFrame:
    """The folder that each bronze table's last full load wrote: one row a feed."""
    rows = [(t, store.parts("bronze", t).get(WHOLE)) for t in FEED_TABLES]
    return spark.createDataFrame(rows, "feed string, load string")


def received_corrections(store: LayerStore) -> DataFrame:
    """The corrections received for the lines that the current bronze tables lack."""
    if not store.exists("bronze", LEDGER):
        return store.spark.createDataFrame([], LEDGER_SCHEMA)
    return store.read("bronze", LEDGER).join(F.broadcast(_loads(store.spark, store)), ["feed", "load"], "left_semi").select(
        "feed", "line_number", "line", "accepted", "load")


def open_lines(store: LayerStore, quarantine_dir: str) -> DataFrame:
    """Rejected lines that no accepted correction has settled: feed, line_number and line.

    ``rejected_corrections`` holds what was sent for them in vain.
    """
    received = received_corrections(store)
    settled = received.where("accepted").select("feed", "line_number")
    tried = received.where("NOT accepted").groupBy("feed", "line_number").agg(F.sort_array(F.collect_set("line")).alias("rejected_corrections"))
    return (quarantined_lines(store.spark, quarantine_dir).join(settled, ["feed", "line_number"], "left_anti")
            .join(tried, ["feed", "line_number"], "left"))


def resend_lines(store: LayerStore, quarantine_dir: str, corrections: DataFrame) -> dict[str, int]:
    """Take ``corrections`` (feed, line_number, line) into the bronze tables; return the rows added to each.

    A line is read by the rules of the bronze load.  One that is rejected
    again is kept in the ledger and its number stays open.  Corrections of
    lines that aren't open add nothing.  If several acceptable ones name the
    same line, the first in byte order counts.
    """
    spark = store.spark
    awaited = corrections.select("feed", F.col("line_number").cast("long"), "line").where("line IS NOT NULL").distinct().join(
        open_lines(store, quarantine_dir).select("feed", "line_number"), ["feed", "line_number"], "left_semi")
    known = received_corrections(store).select("feed", "line_number", "line")
    new = awaited.join(known, ["feed", "line_number", "line"], "left_anti")
    judged = reduce(DataFrame.union, [
        parse_lines(new.where(F.col("feed") == t), BRONZE[t]).select("feed", "line_number", "line", F.col("_row").isNotNull().alias("ok"))
        for t in FEED_TABLES])
    best = judged.groupBy("feed", "line_number").agg(F.min(F.when(F.col("ok"), F.col("line"))).alias("best"),
                                                     F.collect_set(F.when(~F.col("ok"), F.col("line"))).alias("bad"))
    lines = best.select("feed", "line_number", F.explode(F.concat(
        F.filter(F.array(F.struct(F.col("best").alias("line"), F.lit(True).alias("accepted"))), lambda s: s["line"].isNotNull()),
        F.transform("bad", lambda b: F.struct(b.alias("line"), F.lit(False).alias("accepted"))))).alias("l")).select("feed", "line_number", "l.*")
    part = f"resent-{uuid.uuid4().hex[:12]}"
    ledger = store.write_version("bronze", LEDGER, lines.join(F.broadcast(_loads(spark, store)), "feed").select(
        "feed", "line_number", "line", "accepted", "load"), part=part)
    if not ledger.rows:
        return dict.fromkeys(FEED_TABLES, 0)
    # What is added is read back from the ledger, so that the two can't differ.
    accepted = spark.read.parquet(ledger.path).where("accepted")
    added = {r["feed"]: r["count"] for r in accepted.groupBy("feed").count().collect()}
    rows = [store.write_version("bronze", t, parse_lines(accepted.where(F.col("feed") == t), BRONZE[t]).select(*[F.col("_row")[c].alias(c) for c in BRONZE[t].names]), part=part)
            for t in added]
    store.publish([ledger, *rows])
    return {t: added.get(t, 0) for t in FEED_TABLES}


def correction_summary(store: LayerStore, quarantine_dir: str) -> DataFrame:
    """Per feed: rows that the full load took, rows resent since, all rows, and rejected lines still open."""
    spark = store.spark
    rows = [store.read("bronze", t).agg(F.lit(t).alias("table"), F.count("*").alias("rows")) for t in FEED_TABLES]
    resent = received_corrections(store).where("accepted").groupBy("feed").agg(F.count("*").alias("resent"))
    still_open = open_lines(store, quarantine_dir).groupBy("feed").agg(F.count("*").alias("open_rejects"))
    return (reduce(DataFrame.union, rows).join(resent.withColumnRenamed("feed", "table"), "table", "left")
            .join(still_open.withColumnRenamed("feed", "table"), "table", "left").fillna(0)
            .select("table", (F.col("rows") - F.col("resent")).alias("loaded"), "resent", "rows", "open_rejects"))
