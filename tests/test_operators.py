"""Distributed operators against brute-force versions of the same result."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators import (
    count_strictly_before, latest_per_key, lookup_join, ordinal_positions, running_max_before, surrogate_keys,
    top_k_with_ties,
)


def _skewed_rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one key; values repeat; some are NULL.
        key = 0 if i % 3 == 0 else rnd.randint(1, 200)
        value = None if i % 97 == 0 else rnd.randint(0, 40)
        name = rnd.choice(["a", "b", None, "c"])
        rows.append((key, value, name))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(_skewed_rows(), "k bigint, v int, s string").repartition(7)


def test_surrogate_keys_match_global_row_number(spark, skewed):
    numbered = surrogate_keys(skewed, ["k", "v", "s"], "sk")
    got = sorted((r.sk, r.k, r.v, r.s) for r in numbered.df.collect())
    assert numbered.rows == 3000
    assert [g[0] for g in got] == list(range(1, 3001))
    w = Window.orderBy(F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first(), F.col("s").asc_nulls_first())
    brute = sorted((r.rn, r.k, r.v, r.s) for r in skewed.withColumn("rn", F.row_number().over(w)).collect())
    assert [g[1:] for g in got] == [b[1:] for b in brute]


def test_ordinal_positions_on_empty_input(spark):
    empty = spark.createDataFrame([], "k bigint")
    numbered = ordinal_positions(empty, ["k"], "pos")
    assert numbered.rows == 0 and numbered.df.count() == 0


@pytest.mark.parametrize("descending,k", [(True, 5), (False, 3), (True, 1)])
def test_top_k_with_ties(spark, skewed, descending, k):
    totals = skewed.groupBy("k").agg(F.sum("v").alias("t"))
    got = {(r.k, r.t, r.rk) for r in top_k_with_ties(totals, "t", k, "rk", descending).collect()}
    rows = [r for r in totals.collect() if r.t is not None]
    better = (lambda a, b: a > b) if descending else (lambda a, b: a < b)
    brute = set()
    for r in rows:
        rank = 1 + sum(1 for o in rows if better(o.t, r.t))
        if rank <= k:
            brute.add((r.k, r.t, rank))
    assert got == brute


@pytest.mark.parametrize("descending", [False, True])
def test_count_strictly_before(spark, skewed, descending):
    data = skewed.filter(F.col("v").isNotNull()).withColumn("id", F.monotonically_increasing_id())
    out, n = count_strictly_before(data, "v", "before", descending=descending)
    rows = data.collect()
    assert n == len(rows)
    values = [r.v for r in rows]
    expected = {r.id: sum(1 for v in values if (v > r.v if descending else v < r.v)) for r in rows}
    assert {r.id: r.before for r in out.collect()} == expected


def test_latest_per_key_keeps_one_row_per_key(spark, skewed):
    out = latest_per_key(skewed, ["k"], "v", ["s"]).collect()
    assert len(out) == skewed.select("k").distinct().count()
    by_key = {}
    for r in skewed.collect():
        by_key.setdefault(r.k, []).append(r)
    for r in out:
        group = by_key[r.k]
        best = max((g.v for g in group if g.v is not None), default=None)
        assert r.v == best


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_equals_plain_join(spark, skewed, how):
    lookup = spark.createDataFrame([(i, f"name{i}") for i in range(0, 150)] + [(0, "dup")], "lk bigint, name string")
    plain = skewed.join(lookup, skewed.k == lookup.lk, how)
    salted = lookup_join(skewed, lookup, [("k", "lk")], how, broadcast_max_bytes=0, hot_fraction=0.05)
    cols = ["k", "v", "s", "lk", "name"]
    canon = lambda df: sorted(tuple(r) for r in df.select(*cols).fillna(-1, ["k", "v", "lk"]).fillna("~").collect())
    assert canon(salted) == canon(plain)


def test_salted_lookup_join_spreads_null_keys(spark):
    big = spark.createDataFrame([(None, i) for i in range(500)] + [(1, 1)], "k bigint, x int")
    small = spark.createDataFrame([(1, "one")], "lk bigint, name string")
    out = lookup_join(big, small, [("k", "lk")], "left", broadcast_max_bytes=0)
    assert out.count() == 501 and out.filter(F.col("name").isNotNull()).count() == 1


def test_collated_lookup_ignores_case_and_trailing_spaces(spark):
    big = spark.createDataFrame([("p-1 ",), ("P-1",), ("P-2",)], "k string")
    small = spark.createDataFrame([("P-1", "one")], "lk string, name string")
    exact = lookup_join(big, small, [("k", "lk")], "left").filter(F.col("name").isNotNull()).count()
    loose = lookup_join(big, small, [("k", "lk")], "left", collation="UTF8_LCASE_RTRIM")
    assert exact == 1 and loose.filter(F.col("name").isNotNull()).count() == 2


@pytest.mark.parametrize("descending", [False, True])
def test_count_strictly_before_leaves_nulls_unranked(spark, skewed, descending):
    data = skewed.withColumn("id", F.monotonically_increasing_id())
    out, n = count_strictly_before(data, "v", "before", descending=descending)
    values = [r.v for r in data.collect() if r.v is not None]
    assert n == len(values)
    for r in out.collect():
        assert r.before == (None if r.v is None else sum(v > r.v if descending else v < r.v for v in values))


def test_hot_keys_finds_the_dominant_key(spark, skewed):
    from starloom.operators import hot_keys

    assert (0,) in hot_keys(skewed, ["k"], hot_fraction=0.2, sample_fraction=0.5)
    assert hot_keys(skewed.filter(F.col("k") != 0), ["k"], hot_fraction=0.2, sample_fraction=0.5) == []


def test_small_lookups_are_broadcast_and_large_ones_shuffled(spark, skewed):
    lookup = spark.createDataFrame([(i, f"n{i}") for i in range(50)], "lk bigint, name string")
    small = lookup_join(skewed, lookup, [("k", "lk")], "left")
    large = lookup_join(skewed, lookup, [("k", "lk")], "left", broadcast_max_bytes=10)
    plan = lambda d: d.select("*")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(small)
    assert "BroadcastHashJoin" not in plan(large) and "__sl_salt" in plan(large)


def test_running_max_before_matches_a_plain_scan(spark):
    from starloom.operators import running_max_before

    rnd = random.Random(9)
    rows = [(f, r, None if rnd.random() < 0.05 else rnd.randint(0, 1000)) for f in ("a", "b") for r in range(1500)]
    df = spark.createDataFrame(rows, "f string, r bigint, v int")
    got = {(r.f, r.r): r.m for r in running_max_before(df, ["f", "r"], "v", "m").collect()}
    expected, best = {}, None
    for f, r, v in rows:
        expected[(f, r)] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


def test_running_maximum_gives_each_range_its_own_task(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        out = running_max_before(spark.range(8000), ["id"], "id", "before", num_partitions=24)
        tasks = out.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.max("before")).collect()
        assert len(tasks) == 24
        assert out.where("before IS DISTINCT FROM nullif(id - 1, -1)").count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
