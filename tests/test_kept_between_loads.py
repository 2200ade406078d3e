"""What loads keep for the next: surrogate keys and customer history."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.operators.asof import last_known
from starloom.plans import history

DAYS = [dt.date(2024, 1, d) for d in (1, 5, 9)]


def test_last_known_equals_a_plain_search(spark):
    draw = np.random.default_rng(8)
    # Key 1 has a third of the rows; times tie with those of records.
    keys = np.where(draw.random(3000) < 0.35, 1, draw.integers(0, 40, 3000))
    rows = [(None if i % 97 == 0 else int(k), None if i % 89 == 0 else int(t)) for i, (k, t) in enumerate(zip(keys, draw.integers(0, 60, 3000)))]
    records = {(int(k), int(t)): f"{k}@{t}" for k, t in zip(draw.integers(0, 30, 90), draw.integers(0, 60, 90))}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that keys span partitions
    try:
        found = last_known(spark.createDataFrame(rows, "k int, t int"),
                           spark.createDataFrame([(*key, v) for key, v in records.items()] + [(1, None, "x"), (None, 1, "x")], "id int, since int, v string"),
                           ("k", "id"), ("t", "since"), "r").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def search(k, t):
        times = [since for key, since in records if k is not None and t is not None and key == k and since <= t]
        return records[k, max(times)] if times else None

    assert sorted(((r.k, r.t, r.r and r.r.v) for r in found), key=str) == sorted(((k, t, search(k, t)) for k, t in rows), key=str)
