"""Language-model scores from classes of words that exchange clustering finds.

The probability of a word after another is that of its class after the
other's class, times that of the word within its class.  The most frequent
words are moved between classes, one at a time, to wherever the classes then
predict each other best (exchange clustering).  Every other repeated word
joins the class that best predicts, and is best predicted by, the classes of
its neighbours in all training texts.  Until then it counts as a neighbour by
the power of two of its count.  The rarest and all unknown words are a last
class, where discounted counts leave unknown words a share.

Counts cover every token of the training texts.  Words that aren't rare make
a table of limited size that every task holds; rare words meet their counts
in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.samples import fold
from starloom.llm.words import hash_words, text_parts
from starloom.session import ensure_checkpoint_dir

#: Words in the table that every task holds, at most.
TABLE_WORDS = 2_000_000
#: Most frequent words that exchange clustering assigns, their classes, and how often it goes over them.
CLUSTERED_WORDS, CLASSES, SWEEPS = 1500, 48, 3
#: Taken off every rare word's count and given to unknown words.
DISCOUNT = 0.5
#: Weight of a class's overall share in its share after another class, in tokens.
SMOOTHING = 20.0

_END = np.uint64(1)  # the hash of the token that ends every text
_BANDS = 64
_BUFFER_WORDS = 3_000_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end included, and the row of each."""
    words = hash_words(texts)
    n = np.diff(words.first)
    hashes = np.full(len(words.hashes) + len(n), _END, np.uint64)
    hashes[np.arange(len(words.hashes)) + words.rows] = words.hashes
    return hashes, np.repeat(np.arange(len(n)), n + 1)


def _batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      [x.split()[0] for x in schema.split(", ")])


_COUNTS = "word long, count long"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return _batch(_COUNTS, words.view(np.int64), counts)

    for batch in batches:
        texts = batch.column(0)
        for a, b in text_parts(texts):
            held.append(_tokens(texts[a:b])[0])
            if sum(map(len, held)) >= _BUFFER_WORDS:
                yield counted()
    if held:
        yield counted()


@dataclass
class WordTable:
    """Words that aren't rare, with counts, and every word's symbol for clustering.

    Symbols are the clustered words, then the bands of less frequent ones,
    then the rare words and the end of a text.
    """

    words: np.ndarray
    counts: np.ndarray
    clustered: np.ndarray  # places in ``words``

    @cached_property
    def symbols(self) -> np.ndarray:
        out = len(self.clustered) + np.log2(np.maximum(self.counts, 1)).astype(np.int32)
        out[self.clustered] = np.arange(len(self.clustered))
        out[self.words == _END] = self.end
        return np.append(out, self.rare).astype(np.int32)

    @property
    def rare(self) -> int:
        return len(self.clustered) + _BANDS

    @property
    def end(self) -> int:
        return self.rare + 1

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word in the table; len(words) if it isn't there."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))


_PAIRS = "pair long, count long"


def _count_pairs(shared):
    """How often each group of words follows each other one.

    Shared are the table, the group of each word in it and of all others, the
    group of a text's end, and the number of groups.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, groups, end, n = shared.value
        sums = np.zeros(n * n, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for a, b in text_parts(texts):
                distinct, back = np.unique(_tokens(texts[a:b])[0], return_inverse=True)
                of = groups[words.places(distinct)][back].astype(np.int64)
                sums += np.bincount(np.concatenate([[end], of[:-1]]) * n + of, minlength=n * n)
        found = np.flatnonzero(sums)
        yield _batch(_PAIRS, found, sums[found])

    return read


def _pair_counts(texts: DataFrame, table: WordTable, groups: np.ndarray, end: int, n: int) -> np.ndarray:
    shared = texts.sparkSession.sparkContext.broadcast((table, groups, end, n))
    seen = (texts.mapInArrow(_count_pairs(shared), _PAIRS)
            .groupBy("pair").agg(F.sum("count").alias("count")).toArrow())  # n * n rows at most
    pairs = np.zeros(n * n)
    pairs[seen["pair"].to_numpy()] = seen["count"].to_numpy()
    return pairs.reshape(n, n)


_NEIGHBOURS = "place long, neighbour long, count long"


def _count_neighbours(shared):
    """How often each class comes before a word of the table that isn't clustered, and after it.

    Classes after a word are numbered behind those before it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, class_of = shared.value
        n = int(class_of.max()) + 1
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return _batch(_NEIGHBOURS, keys // (2 * n), keys % (2 * n), counts)

        for batch in batches:
            texts = batch.column(0)
            for a, b in text_parts(texts):
                distinct, back = np.unique(_tokens(texts[a:b])[0], return_inverse=True)
                places = words.places(distinct)
                symbols, place = words.symbols[places][back], places[back]
                classes = class_of[symbols]
                # The end of a text is never among them, so each has a token after it.
                at = np.flatnonzero((symbols >= len(words.clustered)) & (symbols < words.rare))
                before = np.where(at > 0, classes[at - 1], class_of[words.end])
                held += [place[at] * (2 * n) + before, place[at] * (2 * n) + n + classes[at + 1]]
                if sum(map(len, held)) >= _BUFFER_WORDS:
                    yield counted()
        if held:
            yield counted()

    return read


_CHOICES = "place long, class long"


def _choose_classes(weights: np.ndarray):
    """The class with the highest sum of weights over each word's neighbours; rows of a word are together."""
    def chosen(rows: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.diff(rows[0], prepend=-1))
        sums = np.add.reduceat(weights[rows[1]] * rows[2][:, None], first) if len(first) else weights[:0]
        return _batch(_CHOICES, rows[0][first], sums.argmax(axis=1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
                last = int(np.argmax(rows[0] == rows[0, -1]))  # its rows may go on
                held = rows[:, last:]
                yield chosen(rows[:, :last])
        yield chosen(held)

    return read


def _class_by_neighbours(texts: DataFrame, table: WordTable, class_of: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class of each word in the table, and of all others."""
    classes = class_of[table.symbols]
    if len(table.words) <= len(table.clustered) + 1:
        return classes
    between = _by_class(pairs, class_of)
    follows = _transitions(between, class_of[[table.rare, table.end]])
    sizes = np.log10(np.maximum(between.sum(axis=0), 1))
    weights = np.concatenate([follows - sizes, follows.T])[:, :class_of[:len(table.clustered)].max() + 1]
    shared = texts.sparkSession.sparkContext.broadcast((table, class_of))
    found = (texts.mapInArrow(_count_neighbours(shared), _NEIGHBOURS).repartition("place")
             .groupBy("place", "neighbour").agg(F.sum("count").alias("count")).sortWithinPartitions("place", "neighbour")
             .mapInArrow(_choose_classes(weights), _CHOICES).toArrow())  # a row for each word of the table at most
    classes[found["place"].to_numpy()] = found["class"].to_numpy()
    return classes


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


def exchange_clusters(pairs: np.ndarray, movable: int, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each symbol, from how often symbols follow each other.

    The first ``movable`` symbols, most frequent first, start out dealt over
    ``classes`` classes and move to the class that raises the likelihood of
    the pairs most.  Every other symbol is a class of its own.
    """
    n = len(pairs)
    classes = min(classes, movable)
    of = np.concatenate([np.arange(movable) % max(classes, 1), classes + np.arange(n - movable)])
    total = classes + n - movable
    member = np.zeros((n, total))
    member[np.arange(n), of] = 1
    after, before = pairs @ member, pairs.T @ member  # by symbol and class
    between = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for w in range(movable):
            old, own = of[w], pairs[w, w]
            out, into = after[w].copy(), before[w].copy()
            out[old] -= own
            into[old] -= own
            between[old] -= out
            between[:, old] -= into
            between[old, old] -= own
            row, column = between[:classes], between[:, :classes].T
            gain = (_x_log_x(row + out) - _x_log_x(row) + _x_log_x(column + into) - _x_log_x(column))
            here = np.arange(classes)
            same = between[here, here]
            gain[here, here] = _x_log_x(same + out[:classes] + into[:classes] + own) - _x_log_x(same)
            left, right = row.sum(axis=1), column.sum(axis=1)
            gain = (gain.sum(axis=1) - _x_log_x(left + out.sum() + own) + _x_log_x(left)
                    - _x_log_x(right + into.sum() + own) + _x_log_x(right))
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            between[new] += out
            between[:, new] += into
            between[new, new] += own
            if new != old:
                moved += 1
                of[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return of


def _by_class(pairs: np.ndarray, class_of: np.ndarray) -> np.ndarray:
    member = np.zeros((len(pairs), class_of.max() + 1))
    member[np.arange(len(pairs)), class_of] = 1
    return member.T @ pairs @ member


def _transitions(between: np.ndarray, always: np.ndarray) -> np.ndarray:
    """Log10 of each class's share after each other one; those of ``always`` may follow even if they never did."""
    share = between.sum(axis=0)
    share[always] += 1
    share = np.maximum(share / share.sum(), 1e-300)
    return np.log10((between + SMOOTHING * share) / (between.sum(axis=1, keepdims=True) + SMOOTHING))


@dataclass
class ClassModel:
    """Class of each symbol and of each word in the table, log10 of class transitions and of words within classes, and totals."""

    table: WordTable
    class_of: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray
    within: np.ndarray
    tokens: int
    distinct: int
    rare_tokens: int
    rare_words: int

    def rare_share(self, count) -> F.Column:
        """Log10 of a rare word's share of its class, by its count; null: unknown."""
        if not self.rare_words:
            return F.lit(0.0)
        return F.log10(F.when(count.isNull(), DISCOUNT * self.rare_words).otherwise(count - DISCOUNT) / self.rare_tokens)

    def base_share(self, count):
        """Log10 of the add-one unigram probability."""
        return F.log10((count + 1) / F.lit(float(self.tokens + self.distinct + 1)))


def train_class_model(texts: DataFrame, text: str = "text") -> tuple[ClassModel, DataFrame]:
    """The model of these texts, and the counts of rare words (word, count)."""
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    texts = texts.select(text)
    counts = (texts.mapInArrow(_count_words, _COUNTS).groupBy("word").agg(F.sum("count").alias("count")).checkpoint())
    bands = (counts.groupBy(F.floor(F.log2("count")).cast("int").alias("band"))
             .agg(F.count("*").alias("words"), F.sum("count").alias("tokens")).orderBy(F.desc("band")).collect())
    # The table takes whole bands, never the words that occur once.
    kept, least = 0, 1 << _BANDS - 2
    for band, words, _ in bands:
        if band == 0 or kept + words > TABLE_WORDS:
            break
        kept, least = kept + words, 1 << band
    frequent = counts.where((F.col("count") >= least) | (F.col("word") == int(_END))).toArrow()
    words, found = frequent["word"].to_numpy().astype(np.int64).view(np.uint64), frequent["count"].to_numpy()
    order = np.argsort(words)
    words, found = words[order], found[order]
    ranked = np.lexsort((words, -found))
    table = WordTable(words, found, ranked[words[ranked] != _END][:CLUSTERED_WORDS])
    pairs = _pair_counts(texts, table, table.symbols, table.end, table.end + 1)
    class_of = exchange_clusters(pairs, len(table.clustered), CLASSES)
    classes, n = _class_by_neighbours(texts, table, class_of, pairs), int(class_of.max()) + 1
    between = _pair_counts(texts, table, classes, class_of[table.end], n)
    transitions = _transitions(between, class_of[[table.rare, table.end]])
    sizes = np.bincount(classes[:-1], found, n)
    within = np.append(np.log10(found / sizes[classes[:-1]]), 0.0)
    tokens, distinct = sum(b.tokens for b in bands), sum(b.words for b in bands)
    model = ClassModel(table, class_of, classes, transitions, within, tokens, distinct,
                       int(tokens - found.sum()), distinct - len(words))
    return model, counts.where((F.col("count") < least) & (F.col("word") != int(_END)))


_SCORES = "doc long, word long, rare boolean, n long, tokens long, known long, base double, score double"


def _score(shared):
    """A row for each text, and one for each rare or unknown word in it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ClassModel = shared.value
        log_base = np.append(np.log10((model.table.counts + 1) / (model.tokens + model.distinct + 1)), 0.0)
        end = model.class_of[model.table.end]
        for batch in batches:
            ids, texts = batch.columns
            for a, b in text_parts(texts):
                hashes, row = _tokens(texts[a:b])
                distinct, back = np.unique(hashes, return_inverse=True)
                place = model.table.places(distinct)[back]
                classes = model.classes[place]
                steps = model.transitions[np.concatenate([[end], classes[:-1]]), classes] + model.within[place]
                known = place < len(model.table.words)
                part, n = ids[a:b], b - a
                totals = [np.bincount(row, x, n) for x in (None, known, log_base[place], steps)]
                zero = np.zeros(n, np.int64)
                yield _batch(_SCORES, part, part, zero.astype(bool), zero, totals[0], totals[1].astype(np.int64), *totals[2:])
                pairs, times = np.unique(row[~known] * (len(distinct) + 1) + back[~known], return_counts=True)
                zero = np.zeros(len(pairs), np.int64)
                yield _batch(_SCORES, part.take(pa.array(pairs // (len(distinct) + 1))),
                             distinct[pairs % (len(distinct) + 1)].view(np.int64), zero == 0, times, zero, zero,
                             zero.astype(float), zero.astype(float))

    return read


def score_texts(df: DataFrame, model: ClassModel, rare_counts: DataFrame, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Per document: ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text and its end, and
    ``base_score`` that of an add-one unigram model of the same training
    texts.  Both count all unknown words as one.  Null and empty texts are
    just their end.  Rows that share an id are scored as texts of one
    document, whose tokens and scores add up.
    """
    given = df.select(F.col(doc_id).cast("long").alias("doc"), F.col(text))
    rows = given.mapInArrow(_score(df.sparkSession.sparkContext.broadcast(model)), _SCORES)
    counts = rare_counts.select("word", "count", F.lit(True).alias("rare"))
    count, times = F.col("count"), F.col("n")
    joined = rows.join(counts, ["word", "rare"], "left")
    return joined.groupBy(F.col("doc").alias(doc_id)).agg(
        F.sum(F.col("tokens")).alias("n_tokens"),
        F.sum(F.col("known") + F.when(count.isNotNull(), times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(F.col("rare"), times * model.base_share(F.coalesce(count, F.lit(0)))).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("score") + F.when(F.col("rare"), times * model.rare_share(count)).otherwise(0.0)).alias("score"))


def perplexity(score: F.Column, n_tokens: F.Column) -> F.Column:
    """A text's perplexity from its log10 probability and number of tokens."""
    return F.pow(F.lit(10.0), -score / n_tokens)


def document_scores(spark, source_dir: str) -> DataFrame:
    """Every document's log probability; one document in seven is held out of the training."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model, rare_counts = train_class_model(documents.where(fold("doc_id", 7) != 2))
    scores = score_texts(documents, model, rare_counts)
    return scores.select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        perplexity(F.col("score"), F.col("n_tokens")).alias("perplexity"))
