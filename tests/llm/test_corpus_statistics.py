"""Corpus-wide statistics and personal data, against SQL, numpy and brute force."""

from __future__ import annotations

import itertools
import re

import duckdb
import numpy as np
import pandas as pd
import pytest

from starloom.llm import eigen, personal_data, source_divergence, whitening

# -- Source divergence --------------------------------------------------------


def divergence_by_sql(documents: pd.DataFrame) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_divergence_matches_sql(spark, data_dir, folder):
    got = source_divergence.document_source_divergence(spark, f"{data_dir}/{folder}").collect()
    documents = duckdb.connect().execute(f"SELECT * FROM '{data_dir}/{folder}/documents.parquet'").df()
    assert sorted(map(tuple, got)) == divergence_by_sql(documents) and got


def test_divergence_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "_BUFFER_WORDS", 50)  # several rows for one term
    rows = [("a b Ä é9b", "en", "x", 1), ("b c-c", "en", "y", 1), (None, "en", "z", 1), ("", None, None, 1),
            ("rare words", "fr", "x", 1), ("few", "fr", "y", 1), ("long " * 30_000 + "b", "en", "y", 1)] * 6
    columns = ["text", "lang", "source", "value"]
    got = source_divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string, value int"))
    expected = divergence_by_sql(pd.DataFrame(rows, columns=columns))
    assert sorted(map(tuple, got.collect())) == expected
    assert ("fr", "x", "pair", "y", 0, 1) in expected  # no term of this language is frequent enough
    assert source_divergence.source_divergence(got.select("lang", "source", got["item"].alias("text")).limit(0)).count() == 0


# -- Whitening ----------------------------------------------------------------


@pytest.mark.parametrize("case", ["random", "repeated", "flat", "graded"])
def test_leading_eigenvectors(case):
    draw = np.random.default_rng(5)
    turned, _ = np.linalg.qr(draw.normal(size=(40, 40)))
    spectrum = {"random": draw.uniform(0, 9, 40), "repeated": np.repeat([5, 5 - 1e-9, 1, 0], 10), "flat": np.zeros(40),
                "graded": 10.0 ** -np.arange(40)}[case]
    matrix = turned * spectrum @ turned.T
    values, vectors = eigen.leading_eigenvectors((matrix + matrix.T) / 2, 16)
    assert np.allclose(values, np.sort(spectrum)[::-1][:16], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(16), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 6)) * [9, 5, 3, 1, 1, 0]).astype(np.float32)
    odd = [None, [], [1.0, float("nan")] * 3, [1.0, None] * 3, [float("inf")] * 6, [1.0, 2.0], [4.0, 2.5], [4.0, 2.5]]
    rows = [(i, v, "old") for i, v in enumerate([*vectors.tolist(), *vectors[:50].tolist(), *odd])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitening string").repartition(5)
    found = {r.vec_id: r.whitening for r in whitening.whiten(df, whitening.fit_whitening(df, components=6)).collect()}
    assert set(found) == set(range(350)) | {351, 355, 356, 357}
    x = np.floor(64 * np.vstack([vectors, vectors[:50]]).astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = (distinct - sums / n).T @ (distinct - sums / n) / n
    values, axes = np.linalg.eigh(covariance)
    expected = ((x - sums / n) @ axes[:, ::-1][:, :5]) / np.sqrt(values[::-1][:5])
    got = np.array([[c.whitened for c in found[i].components[:5]] for i in range(350)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert all(found[i].n == n and found[i].components[5].whitened is None for i in range(350))
    assert [found[i].deviation for i in range(350)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([c.explained for c in found[0].components], values[::-1] / values.sum(), atol=1e-12)
    assert found[0].identity_error < 1e-9
    assert found[351].n is None and found[351].components == []  # an empty vector
    assert [found[i].n for i in (355, 356, 357)] == [2, 2, 2]  # vectors of another length
    assert whitening.whiten(df.limit(0), whitening.fit_whitening(df.limit(0))).count() == 0


def test_deviation_is_exact_or_null():
    model = whitening.Whitening(3 * 10 ** 9, np.array([3 * 10 ** 15, 0]))
    assert model.deviation(np.array([[1_000_000, 1]])) == [(3 * 10 ** 9) ** 2]
    assert model.deviation(np.array([[1_000_000, 2]])) == [None]


# -- Personal data ------------------------------------------------------------

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_plain_matching():
    draw = np.random.default_rng(3)
    pieces = list("a.b@-_ +0129()é") + ["4111111111111111", "@x.y", "10.0.0.", "+1 (2", "555"]
    for _ in range(4000):
        text = "".join(draw.choice(pieces, size=14))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_belief_propagation_is_exact_without_loops():
    draw = np.random.default_rng(4)
    single, pair, other = draw.normal(size=(4, 3)), draw.normal(size=(3, 3)), draw.normal(size=(3, 3))
    got = personal_data.beliefs(single, [(np.array([[0, 1], [1, 2]]), pair), (np.array([[1, 3]]), other)])
    expected = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        a, b, c, d = labels
        expected[range(4), labels] += np.exp(single[range(4), labels].sum() + pair[a, b] + pair[b, c] + other[b, d])
    assert np.allclose(got, expected / expected.sum(axis=1, keepdims=True), atol=1e-5)


def test_field_finds_what_patterns_miss(spark):
    # Numbers and addresses made up for this test.
    card, phone = "4111111111111111", "+1 (301) 555-0346"
    texts = [f"call {phone} or write to me.{i}@mail.example.com about {card} from 10.0.0.{i} in {i} days" for i in range(60)]
    missed = [f"{card} {card} twice", f"{phone} {card} side by side", f"one {phone} and again (301) 555-0346"]
    clean = ["version 12 of 2024 has 300 pages", None, "", "no numbers", "x" * 100_000, "7 " * 50_000]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts + missed + clean)], "doc_id long, text string, added_spans string")
    model = personal_data.fit_personal_data(df)
    rows = {r.doc_id: r for r in personal_data.find_personal_data(df, model).collect()}
    for i, text in enumerate(texts + missed + clean):
        assert [tuple(s) for s in rows[i].pattern_spans] == plain_spans(text or "")
    found = [[(s.kind, text[s.start:s.end]) for s in rows[i].added_spans] for i, text in enumerate(missed, len(texts))]
    assert found == [[("card", card)] * 2, [("phone", phone), ("card", card)], [("phone", "(301) 555-0346")]]
    assert not any(rows[i].added_spans for i in [*range(60), *range(63, 69)])
    assert personal_data.fit_personal_data(df.limit(0)) is None
    assert personal_data.find_personal_data(df, None).where("size(added_spans) > 0").count() == 0
