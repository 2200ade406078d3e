"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir


def _star(links: DataFrame, among: str) -> DataFrame:
    """Tie neighbours to the smallest id beside ``src``: all of them, or those on the ``among`` side of it."""
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    both = links.join(least, "src")
    if among == "larger":
        tied = both.where("dst > src").select(F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
    else:
        tied = both.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(least)
    return tied.where("src <> dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it is linked to over any number of steps.

    ``links`` has the columns src and dst of one type that sorts, in either
    direction and with repeats; ids without a link to another id aren't returned.  Rounds
    of two steps turn the links into stars around the smallest ids: each id's
    larger neighbours, then its smaller ones, are tied to the smallest id
    next to it.  The number of rounds grows with the logarithm of the
    longest path.  Each round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = (links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .where("src <> dst").distinct().checkpoint())
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return state.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(
                state.select("dst", "dst").distinct())
        seen = mark
        both_ways = state.union(state.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        larger = _star(both_ways, "larger")
        down = larger.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
        state = _star(down, "smaller").checkpoint()
