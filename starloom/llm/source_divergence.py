"""How far the sources of a language differ in their choice of words.

Each (language, source) group has a smoothed share for every term that
enough of the language's documents hold.  Two groups differ by the sum of
(p - q)**2 / (p + q) over those terms.  A share depends only on the term's
count in its group, so terms are never compared one by one: for each group
and count, a bitmap names the terms with that count.  ANDing the bitmaps of
two groups and counting bits tells how many terms have each pair of counts,
and the difference of their shares is worked out once per pair of counts.
Terms that a group lacks are the complement of its bitmaps.

Terms are numbered by falling frequency, so that the 64 terms of one bitmap
word have few different counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.words import LOWER, hash_words, text_buffers, text_parts
from starloom.operators.joins import lookup_join
from starloom.operators.keys import ordinal_positions
from starloom.session import new_work_dir

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
#: Terms listed for each group.
TOP_TERMS = 10
#: Shares are counted in billionths.
UNIT = 1_000_000_000

_BLOCK_TERMS = 64 * 64
_BUFFER_WORDS = 3_000_000

# Letters of ASCII in lower case and all bytes of other characters; the rest parts terms.
_LETTER = np.full(256, 0x20, np.uint8)
for _b in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)):
    _LETTER[_b] = LOWER[_b]


def _letters_only(texts: pa.Array) -> pa.Array:
    """The texts with everything but letters blanked out and A-Z in lower case."""
    offsets, data = text_buffers(texts)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(_LETTER[data[offsets[0]:offsets[-1]]].tobytes())])


_COUNTS = "lang string, source string, term string, count long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each term's occurrences and documents per language and source, for some texts at a time."""
    groups: dict[tuple[str, str], int] = {}
    held: list[tuple[np.ndarray, ...]] = []

    def added() -> pa.RecordBatch:
        group, term, count, docs, names = (np.concatenate(x) for x in zip(*held))
        held.clear()
        order = np.lexsort((term, group))
        group, term = group[order], term[order]
        first = np.flatnonzero(np.r_[True, (np.diff(group) != 0) | (term[1:] != term[:-1])])
        keys = list(groups)
        return pa.RecordBatch.from_arrays([
            pa.array([keys[g][0] for g in group[first]], pa.string()), pa.array([keys[g][1] for g in group[first]], pa.string()),
            pa.array([n.decode() for n in names[order][first]], pa.string()),
            pa.array(np.add.reduceat(count[order], first)), pa.array(np.add.reduceat(docs[order], first))],
            ["lang", "source", "term", "count", "docs"])

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for a, b in text_parts(batch.column(2)):
            words = hash_words(_letters_only(batch.column(2)[a:b]))
            if not len(words.hashes):
                continue
            number = np.array([groups.setdefault(k, len(groups)) for k in zip(langs[a:b], sources[a:b])])
            # First within each document, so that a document counts once, then within each group.
            order = np.lexsort((words.hashes, words.rows))
            row, term = words.rows[order], words.hashes[order]
            first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (term[1:] != term[:-1])])
            count = np.diff(np.r_[first, len(row)])
            group, term, at = number[row[first]], term[first], order[first]
            order = np.lexsort((term, group))
            group, term, at = group[order], term[order], at[order]
            first = np.flatnonzero(np.r_[True, (np.diff(group) != 0) | (term[1:] != term[:-1])])
            text = words.data.tobytes()
            names = np.array([text[s:e] for s, e in zip(words.starts[at[first]].tolist(), words.ends[at[first]].tolist())], object)
            held.append((group[first], term[first], np.add.reduceat(count[order], first),
                         np.diff(np.r_[first, len(group)]), names))
            if sum(len(x[0]) for x in held) >= _BUFFER_WORDS:
                yield added()
    if held:
        yield added()


def _share(count: int, total: int, terms: int) -> int:
    return 1 + UNIT * (count + 2) // (total + 2 * terms)


_PAIRS = "lang string, source string, item string, value long"


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """What the terms of one block add to the difference of every two groups of a language."""
    order = np.argsort(np.array(groups["source"].to_pylist(), object), kind="stable")
    groups = groups.take(pa.array(order))
    names, totals = groups["source"].to_pylist(), groups["group_total"].to_pylist()
    value = np.zeros((len(names), len(names)), np.int64)
    if terms.num_rows:
        kept = groups["lang_terms"][0].as_py()
        terms = terms.sort_by("place").combine_chunks()
        sources = terms["sources"].chunk(0)
        place = np.repeat(terms["place"].to_numpy(), pc.list_value_length(sources).to_numpy())
        group = pc.index_in(sources.flatten().field("source"), pa.array(names)).to_numpy()
        count = sources.flatten().field("count").to_numpy()
        ends = np.searchsorted(place, np.arange(0, _BLOCK_TERMS + 1, 64))
        for begin, end in zip(ends[:-1], ends[1:]):
            if begin == end:
                continue
            here = slice(begin, end)
            bit = np.uint64(1) << (place[here] % 64).astype(np.uint64)
            all_terms = np.bitwise_or.reduce(bit)
            order = np.lexsort((count[here], group[here]))
            g, c, bit = group[here][order], count[here][order], bit[order]
            first = np.flatnonzero(np.r_[True, (np.diff(g) != 0) | (np.diff(c) != 0)])
            g, c, bits = g[first], c[first], np.bitwise_or.reduceat(bit, first)
            lacking = np.full(len(names), all_terms)
            np.bitwise_and.at(lacking, g, ~bits)
            g, c, bits = np.r_[np.arange(len(names)), g], np.r_[np.zeros(len(names), np.int64), c], np.r_[lacking, bits]
            order = np.lexsort((c, g))
            g, c, bits = g[order], c[order], bits[order]
            share = np.array([_share(int(n), totals[i], kept) for i, n in zip(g, c)], np.int64)
            starts = np.searchsorted(g, np.arange(len(names) + 1))
            for i in range(len(names) - 1):
                own, after = slice(starts[i], starts[i + 1]), starts[i + 1]
                both = np.bitwise_count(bits[own, None] & bits[None, after:])
                a, b = np.nonzero(both)
                p, q = share[own][a], share[after:][b]
                np.add.at(value[i], g[after:][b], both[a, b] * ((p - q) * (p - q) // (p + q)))
    first, second = np.triu_indices(len(names), 1)
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * len(first), pa.string()),
                     "source": pa.array([names[i] for i in first], pa.string()),
                     "item": pa.array([names[i] for i in second], pa.string()), "value": value[first, second]})


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language, and the terms that set a source apart.

    ``documents`` has text, lang and source; nulls count as empty, other
    columns don't matter, and every row is a document.  Returns lang, source,
    part, item, value and rank: for part ``pair``, each other source of the
    language by falling difference; for part ``term``, the ``top_terms``
    terms that the source uses most above the language's share.  A language
    in which no term is frequent enough has pairs of value 0 and no terms.
    """
    spark = documents.sparkSession
    docs = documents.select(*[F.coalesce(documents[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Texts with one term meet in one task, which adds up sources first and then the language.
    counted = (docs.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
               .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
               .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"),
                                            F.collect_list(F.struct("source", "count")).alias("sources"))
               .where(F.col("docs") >= least_documents).drop("docs"))
    terms = (ordinal_positions(counted, ["lang", F.col("total").desc(), "term"], "id").df
             .withColumn("block", F.floor(F.col("id") / _BLOCK_TERMS)).withColumn("place", F.col("id") % _BLOCK_TERMS))
    path = new_work_dir(spark, "divergence-groups")
    used = (terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", F.col("s.source").alias("source"))
            .agg(F.sum("s.count").alias("group_total")))
    langs = terms.groupBy("lang").agg(F.count("*").alias("lang_terms"), F.sum("total").alias("lang_total"))
    (docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
     .fillna(0, ["group_total", "lang_terms", "lang_total"]).write.parquet(path))
    groups = spark.read.parquet(path)

    blocks = groups.select("lang").distinct().join(terms.select("lang", "block").distinct(), "lang", "left").fillna(-1, ["block"])
    one_way = (terms.select("lang", "block", "place", "sources").groupBy("lang", "block")
               .cogroup(groups.join(blocks, "lang").groupBy("lang", "block")).applyInArrow(_compare, _PAIRS)
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = one_way.select("lang", F.explode(F.array(
        F.struct("source", "item", "value"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), "value"))).alias("p"))

    def share(count: str, total: str):
        return F.expr(f"1 + ({UNIT} * cast({count} + 2 AS decimal(20, 0))) div ({total} + 2 * lang_terms)")

    apart = lookup_join(terms.select("lang", "term", "total", F.explode("sources").alias("s")).select(
        "lang", "term", "total", "s.source", "s.count"), groups, ["lang", "source"], "inner")
    apart = (apart.withColumn("p", share("count", "group_total")).withColumn("q", share("total", "lang_total"))
             .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
              for name, part in (("pair", pairs.select("lang", "p.*")), ("term", apart))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))


def document_source_divergence(spark, source_dir: str) -> DataFrame:
    """How the sources of the documents differ in each language."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))


#: The same report computed term by term, in DuckDB over ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(total)::HUGEINT AS n FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counted AS (SELECT lang, source, term, count(*)::HUGEINT AS c FROM words GROUP BY ALL),
cells AS (
    SELECT g.lang, g.source, k.term, k.total, coalesce(c.c, 0)::HUGEINT AS c,
           (sum(coalesce(c.c, 0)) OVER (PARTITION BY g.lang, g.source))::HUGEINT AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN counted c USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, c, 1 + 1000000000 * (c + 2) // (cells.n + 2 * v) AS p,
           1 + 1000000000 * (total + 2) // (langs.n + 2 * v) AS q
    FROM cells JOIN langs USING (lang)),
results AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum((s.p - t.p) * (s.p - t.p) // (s.p + t.p)), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares s ON s.lang = a.lang AND s.source = a.source
    LEFT JOIN shares t ON t.lang = b.lang AND t.source = b.source AND t.term = s.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE c > 0 AND p > q),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM results)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
