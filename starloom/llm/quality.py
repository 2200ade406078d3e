"""Document quality by random-indexing word vectors and a two-layer network.

Every word has a sparse random index vector.  A word's own vector adds up the
index vectors of the words next to it in all documents, labelled or not, so
words that keep similar company get similar vectors; a document is the mean
over its words.  Words are hashed into a table of fixed size, which each task
fills for its texts and Spark adds up, so the vectors take the same memory
for any corpus and no word is left out; a rare word may share its place.
Each word also counts as its outer form (capitals, digits, end marks, whether
it repeats the word before), which has vectors of the same kind.  A network
with one hidden layer reads the two means of labelled documents, and a
temperature fitted on rows that it hasn't seen makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.samples import fold, labelled_sample
from starloom.llm.sums import TABLE_ROWS, add_tables, table_rows
from starloom.llm.words import Words, hash_words, mix, text_parts

#: Labelled documents of each label that the network and its temperature are fitted on.
DOCUMENTS_PER_LABEL = 600
#: Places in the table of word vectors.
WORD_PLACES = 1 << 17
SIZE, MARKS, HIDDEN, EPOCHS = 32, 6, 24, 300

_FORM_PLACES = 1 << 15  # every form is a number below this
_PLACES = WORD_PLACES + _FORM_PLACES
_ROW_PLACES = 8  # places that travel as one row
_TEXT_BYTES = 1 << 20  # text worked on at a time

_UPPER, _DIGIT, _MARK = (np.zeros(256, np.int32) for _ in range(3))
_UPPER[65:91] = _DIGIT[48:58] = 1
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = 1


def _forms(words: Words) -> np.ndarray:
    """A number for each word's outer form."""
    if not len(words.hashes):
        return np.zeros(0, np.uint64)
    begin, end = words.starts[0], words.ends[-1]
    part = words.data[begin:end]

    def counted(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[part])])
        return np.minimum(sums[words.ends - begin] - sums[words.starts - begin], 3)

    last = words.data[words.ends - 1]
    repeats = np.zeros(len(words.hashes), np.int64)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    repeats[words.first[:-1][words.first[:-1] < len(repeats)]] = 0
    form = np.where(_MARK[last] == 1, last, 0).astype(np.int64)
    for part_of_form in (counted(_UPPER), counted(_DIGIT), counted(_MARK), repeats):
        form = form * 4 + part_of_form
    return form.astype(np.uint64)


def _places(words: Words) -> np.ndarray:
    """The places of each word and of its form: (2, words)."""
    return np.stack([(words.hashes % np.uint64(WORD_PLACES)).astype(np.int64), _forms(words).astype(np.int64) + WORD_PLACES])


def index_marks() -> tuple[np.ndarray, np.ndarray]:
    """Each place's sparse random vector: the dimensions that it marks, and with 1 or -1."""
    place = np.arange(_PLACES, dtype=np.uint64)[:, None]
    drawn = mix(place * np.uint64(MARKS) + np.arange(1, MARKS + 1, dtype=np.uint64))
    return (drawn % np.uint64(SIZE)).astype(np.int64), np.where(drawn >> np.uint64(63), 1, -1).astype(np.int32)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's table: for each place, the marks of its neighbours, and how often it occurs."""
    table = np.zeros((_PLACES, SIZE + 1), np.int32)
    flat, (dimension, sign) = table.ravel(), index_marks()
    for batch in batches:
        for a, b in text_parts(batch.column(0), _TEXT_BYTES):
            words = hash_words(batch.column(0)[a:b])
            together = np.diff(words.rows) == 0
            for place in _places(words):
                np.add.at(flat, place * (SIZE + 1) + SIZE, 1)
                left, right = place[:-1][together], place[1:][together]
                for here, there in ((left, right), (right, left)):
                    for i in range(MARKS):
                        np.add.at(flat, here * (SIZE + 1) + dimension[there, i], sign[there, i])
    rows = table.reshape(_PLACES // _ROW_PLACES, -1)
    for start in range(0, len(rows), 4096):
        part = rows[start:start + 4096]
        most = np.abs(part).max(axis=1)
        kinds = [np.int8 if m < 128 else np.int16 if m < 1 << 15 else np.int32 for m in most]
        filled = np.flatnonzero(most)
        yield table_rows(filled + start, [part[i].astype(kinds[i]) for i in filled])


def learn_vectors(texts: DataFrame, text: str = "text") -> np.ndarray:
    """The vectors of all places, from the words of all texts; zeros for a place without words."""
    rows = add_tables(texts.select(text).mapInArrow(_gather, TABLE_ROWS), _ROW_PLACES * (SIZE + 1), np.int64)
    vectors, (dimension, sign) = np.zeros((_PLACES, SIZE), np.float16), index_marks()
    filled = np.array(sorted(rows), np.int64)
    for start in range(0, len(filled), 1024):  # the table is large, so it's worked out a part at a time
        part = filled[start:start + 1024]
        sums = np.stack([rows.pop(row) for row in part.tolist()]).reshape(-1, SIZE + 1)
        place = (part[:, None] * _ROW_PLACES + np.arange(_ROW_PLACES)).ravel()
        found = sums[:, :SIZE] / np.maximum(sums[:, SIZE:], 1)
        # Its own index vector keeps apart words that share their company.
        np.add.at(found, (np.arange(len(place))[:, None], dimension[place]), sign[place] * (sums[:, SIZE:] > 0))
        vectors[place] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    return vectors


@dataclass
class QualityModel:
    """The vectors of all places, the network's weights and its temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def features(self, texts: pa.Array) -> np.ndarray:
        """The mean vectors of each text; zeros for a text without words."""
        words = hash_words(texts)
        n = np.diff(words.first)
        filled = np.flatnonzero(n)
        out = np.zeros((len(texts), 2 * SIZE), np.float32)
        for i, place in enumerate(_places(words) if len(filled) else ()):
            sums = np.add.reduceat(self.vectors[place].astype(np.float32), words.first[filled])
            out[filled, i * SIZE:(i + 1) * SIZE] = sums / n[filled, None]
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        inner, inner_bias, outer, outer_bias = self.layers
        hidden = np.tanh((features - self.mean) / self.spread @ inner + inner_bias)
        return 1 / (1 + np.exp(-np.clip((hidden @ outer + outer_bias) / self.temperature, -30, 30)))


def _train(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Weights of the two layers by Adam on the log loss, both labels weighing the same."""
    draw = np.random.default_rng(7)
    weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
               draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    for step in range(1, EPOCHS + 1):
        hidden = np.tanh(x @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y) * weight
        back = np.outer(error, weights[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error, error.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            weights[i] = weights[i] - 0.02 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3])


def fit_quality(sample: pd.DataFrame, vectors: np.ndarray) -> QualityModel:
    """Fit the network on texts with labels 0 and 1; without rows, every text scores 0.5."""
    texts, y = pa.array(sample["text"], pa.string()), sample["label"].to_numpy(float)
    nothing = np.zeros((2 * SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0
    model = QualityModel(vectors, np.zeros(2 * SIZE), np.ones(2 * SIZE), nothing, 1.0)
    if not len(y):
        return model
    x = model.features(texts)
    model.mean, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    kept_back = np.arange(len(y)) % 5 == 4
    model.layers = _train((x[~kept_back] - model.mean) / model.spread, y[~kept_back])
    losses, held = {}, y[kept_back]
    # Targets stay short of 0 and 1, as a few rows without errors don't prove certainty.
    target = np.where(held == 1, (held.sum() + 1) / (held.sum() + 2), 1 / ((1 - held).sum() + 2))
    for model.temperature in np.geomspace(0.25, 8, 21) if kept_back.any() else [1.0]:
        p = np.clip(model.score(x[kept_back]), 1e-9, 1 - 1e-9)
        losses[model.temperature] = -np.sum(target * np.log(p) + (1 - target) * np.log(1 - p))
    model.temperature = float(min(losses, key=losses.get))
    return model


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", score: str = "quality_score") -> DataFrame:
    """Add ``score``, the probability that a text is good, to every row.

    Null and empty texts score like a text without words.  A column already
    named ``score`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.score(shared.value.features(texts[a:b])) for a, b in text_parts(texts, _TEXT_BYTES)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return df.withColumn(score, F.arrow_udf(predict, "double")(df[text]))


def train_quality_model(documents: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> QualityModel:
    """Word vectors of all documents, and a network fitted on at most ``per_label`` of each value of ``labels.quality``."""
    marks = labels.where("quality IN (0, 1)").select("doc_id", labels["quality"].alias("label"))
    return fit_quality(labelled_sample(documents.select("doc_id", "text"), marks, per_label), learn_vectors(documents))


def document_quality(spark, source_dir: str) -> DataFrame:
    """Every document's quality score; the labels of one document in three are held out of the fit."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = train_quality_model(documents, labels.where(fold("doc_id", 3) != 1))
    return score_quality(documents, model, score="score").select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
