"""Corpus operators that compare or place documents, against brute force on small rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import embedding_dedup, quality, sharding
from starloom.operators.components import connected_components


def smallest_reachable(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_paths_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (7, 7), (300, 300)]
    random.Random(1).shuffle(links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    ids = {i for a, b in links if a != b for i in (a, b)}
    assert got == smallest_reachable(ids, [x for x in links if x[0] != x[1]])


def plain_copies(texts, size, percent):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = smallest_reachable(sets, links)
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("block", [1500, 8])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    draw = np.random.default_rng(2)
    centre = draw.normal(size=(6, 16))
    vectors = [(centre[i % 6] + draw.normal(scale=0.12, size=16)).tolist() for i in range(120)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    labels = [i % 2 for i in range(len(vectors))]
    odd = [(None, 1), ([0.0] * 16, 1), ([None] + vectors[2][1:], 0), ([float("nan")] * 16, 0), ([float("inf")] * 16, 1),
           (vectors[3], None), ([], 1), ([1.0, 2.0], 1)]
    rows = [(i, v, label) for i, (v, label) in enumerate([*zip(vectors, labels), *odd])]
    df = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<double>, label int")
    x = np.array(vectors)
    length = np.linalg.norm(x, axis=1)
    near = (x @ x.T / np.outer(length, length) >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    least = smallest_reachable(range(len(rows)), np.argwhere(near).tolist())
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(df).collect()}
    assert near.sum() > 200
    assert got == {i: (int(near[i].sum()) if i < len(vectors) else 0, least[i], least[i] == i) for i in range(len(rows))}
    assert embedding_dedup.near_duplicates(df.limit(0)).count() == 0


def test_shards_fit_and_only_large_ones_split(spark):
    draw = random.Random(4)
    sizes = [draw.randint(0, 900) for _ in range(400)] + [5000, None]
    df = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size long").withColumn("shard", F.lit(1))
    rows = sharding.assign_shards(df, ["doc_id"], F.col("size"), 3000).collect()
    held = defaultdict(int)
    for r in rows:
        held[r.shard] += r.row_bytes
    assert sorted(r.doc_id for r in rows) == list(range(len(sizes))) and sum(held.values()) == sum(s or 0 for s in sizes)
    assert all(r.shard_bytes == held[r.shard] for r in rows)
    assert {r.doc_id for r in rows if r.oversized} == {400}
    # Every parent of a shard is over the limit, so no split was needless.
    for shard in held:
        if shard:
            assert sum(n for s, n in held.items() if s.startswith(shard[:-1])) > 3000
    assert sharding.assign_shards(df.limit(0), ["doc_id"], F.col("size"), 10).count() == 0


def test_rows_that_share_a_key_stay_together(spark):
    df = spark.createDataFrame([(1, 50)] * 5 + [(None, 10)] * 2, "id long, size long")
    rows = sharding.assign_shards(df, ["id"], F.col("size"), 100).collect()
    assert sorted((r.id or 0, r.shard_bytes, r.oversized) for r in rows) == [(0, 20, False)] * 2 + [(1, 250, True)] * 5


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 34")], "doc_id long, text string")
    given = docs.unionByName(odd, allowMissingColumns=True)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, given, sf001)
        assert out.columns == docs.columns
        if name == "language":
            assert {r.doc_id for r in out.select("doc_id").collect()} == ids
        assert stage(spark, given.limit(0), sf001).count() == 0
    tokens = corpus_pipeline.run(spark, sf001).collect()
    assert 0 < len(tokens) < len(ids) and all(len(r.token_ids) == 4 * r.n_tokens for r in tokens)


def test_pipeline_removes_what_is_planted(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("labels", "benchmark"))
    good = docs.join(labels.where("quality = 1"), "doc_id").where("length(text) > 600 AND lang = 'en'").orderBy("doc_id").select("doc_id", "text").limit(3).collect()
    bad = docs.join(labels.where("quality = 0"), "doc_id").where("length(text) > 300").orderBy("doc_id").select("text").first().text
    item = benchmark.where("length(text) > 80").orderBy("item_id").first().text
    # Made up for this test: letters without sense, a bad text, a near copy, and a leaked benchmark item with a typing error.
    planted = {-1: "xkqjz vwxqk zzkqj wqxzk jjxqz " * 20, -2: bad, 10 ** 9: good[0].text + " end", -4: f"{good[1].text} {item[:40]}#{item[41:]} {good[2].text}"}
    clean = " ".join(good[0].text.split()[::-1])  # the same words in another order are no copy
    rows = spark.createDataFrame([*planted.items(), (-9, clean)], "doc_id long, text string")
    docs.unionByName(rows, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert not kept & set(planted) and -9 in kept


def test_learning_word_vectors_takes_little_memory(spark):
    texts = spark.createDataFrame([("some words of a text",), ("other words",)], "text string")
    tracemalloc.start()
    vectors = quality.learn_vectors(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert vectors.any()
    assert peak < 75e6
