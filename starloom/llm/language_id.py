"""Language identification by unigram pieces, summed over all segmentations.

A word can be cut into pieces of a fixed public vocabulary in many ways.  Its
probability in a language is the sum over all of them of the product of the
language's piece probabilities, which a forward pass over the word's bytes
gives without listing them.  The space before a word belongs to it, as many
pieces begin with one; capitals count as small letters.  Piece probabilities
are fitted by expectation maximization, which shares each word's count among
its segmentations.  A text's language is the one that makes all its words
likeliest.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.samples import fold, labelled_sample
from starloom.llm.words import Words, hash_spans, hash_words, text_buffers, text_parts

UNDETERMINED = "und"
#: Labelled documents of each language that the piece probabilities are fitted on.
DOCUMENTS_PER_LANGUAGE = 150
#: How much less likely than the worst fitting document a text may be, in nats a byte, and still be of a language.
FIT_MARGIN = 0.5
_STEPS, _PRIOR_COUNT = 3, 0.05
_CACHE_BITS = 20
# Longer words are summed in stretches.  Each begins so many bytes early, after which where it began no longer matters.
_STRETCH, _EARLY = 1024, 256
_POSITIONS = 60_000  # bytes worked on at a time
_TEXT_BYTES = 1 << 20  # text worked on at a time


class Pieces:
    """A vocabulary's pieces by the hash of their bytes."""

    def __init__(self, pieces: list[bytes]):
        spaced = [p for p in pieces if p and not any(c in b" \t\n\v\f\r" for c in p[1:]) and p[:1] not in b"\t\n\v\f\r"]
        self.longest = max(map(len, spaced))
        self.keys = np.unique(np.concatenate([hash_spans(np.frombuffer(p, np.uint8)[None], len(p))[:, 0] for p in spaced]))
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[self.keys >> np.uint64(42)] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, letters: np.ndarray) -> np.ndarray:
        """Index of the piece at each position and length of texts of one size; len(self) where there is none."""
        n, size = letters.shape
        ids = np.full((n, size, min(size, self.longest)), len(self), np.int32)
        for k in range(1, ids.shape[2] + 1):
            hashes = hash_spans(letters, k)
            row, start = np.nonzero(self._maybe[hashes >> np.uint64(42)])
            at = np.minimum(np.searchsorted(self.keys, hashes[row, start]), len(self) - 1)
            ids[row, start, k - 1] = np.where(self.keys[at] == hashes[row, start], at, len(self))
        return ids


def read_pieces(path: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> Pieces:
    """The vocabulary's pieces that can be part of a word.

    ``path`` defaults to ``name`` in the folder $TOKENIZER_DIR.  The
    vocabulary holds every single byte, so every word can be segmented.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return Pieces([base64.b64decode(line.split()[0]) for line in file if line.strip()])


@dataclass
class _Stretches:
    """Parts of words of about one size: the word of each, its bytes, its own size, and how many bytes only lead up to it."""

    word: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    early: np.ndarray


def _stretches(pieces: Pieces, words: Words, chosen: np.ndarray) -> Iterator[_Stretches]:
    """The chosen words with their pieces, those of similar size together; only very long words have several stretches."""
    lengths = words.ends[chosen] - words.starts[chosen] + 1  # with the space before
    n = -(-lengths // _STRETCH)
    word = np.repeat(np.arange(len(chosen)), n)
    at = (np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n)) * _STRETCH
    early = np.minimum(at, _EARLY)
    sizes = np.minimum(lengths[word] - at, _STRETCH) + early
    width = np.where(sizes <= 24, sizes, -(-sizes // 32) * 32)
    for size in np.unique(width):
        same = np.flatnonzero(width == size)
        for part in np.array_split(same, 1 + len(same) * int(size) // _POSITIONS):
            place = (at[part] - early[part])[:, None] + np.arange(size) - 1
            source = np.clip(words.starts[chosen][word[part]][:, None] + place, 0, len(words.data) - 1)
            letters = np.where(place < 0, 0x20, words.data[source])
            yield _Stretches(word[part], pieces.find(letters), sizes[part], early[part])


def _forward(ids: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all segmentations of each text's first bytes: (text, bytes, language)."""
    n, size, longest = ids.shape
    used = (ids < len(logs) - 1).any(axis=0)
    sums = np.full((n, size + 1, logs.shape[1]), -np.inf)
    sums[:, 0] = 0
    for end in range(1, size + 1):
        for k in range(1, min(end, longest) + 1):
            if used[end - k, k - 1]:
                sums[:, end] = np.logaddexp(sums[:, end], sums[:, end - k] + logs[ids[:, end - k, k - 1]])
    return sums


def _expected_counts(part: _Stretches, logs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each piece's expected count by language, given each stretch's count by language."""
    ids, rows = part.ids, np.arange(len(part.ids))
    n, size, longest = ids.shape
    ahead, used = _forward(ids, logs), (ids < len(logs) - 1).any(axis=0)
    behind, counts = np.full_like(ahead, -np.inf), np.zeros_like(logs)
    behind[rows, part.sizes] = 0
    total = ahead[rows, part.sizes]
    for start in range(size - 1, -1, -1):
        own = (start >= part.early)[:, None] * weights
        for k in range(1, min(size - start, longest) + 1):
            if used[start, k - 1]:
                share = logs[ids[:, start, k - 1]] + behind[:, start + k]
                behind[:, start] = np.logaddexp(behind[:, start], share)
                np.add.at(counts, ids[:, start, k - 1], np.exp(ahead[:, start] + share - total) * own)
    return counts


@dataclass
class LanguageModel:
    """Log probabilities of pieces by language; the last row stands for strings that are no piece.

    ``least_fit`` is the log probability a byte below which a text is of none of the languages.
    """

    languages: list[str]
    pieces: Pieces
    logs: np.ndarray
    least_fit: float = -np.inf
    _known: np.ndarray | None = field(default=None, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def _score_new(self, words: Words, chosen: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(chosen), len(self.languages)))
        for part in _stretches(self.pieces, words, chosen):
            sums, rows = _forward(part.ids, self.logs), np.arange(len(part.ids))
            np.add.at(scores, part.word, sums[rows, part.sizes] - sums[rows, part.early])
        return scores

    def word_scores(self, words: Words) -> np.ndarray:
        """Log probability of each word by language; those of recent words are remembered."""
        if self._known is None:
            self._known = np.zeros(1 << _CACHE_BITS, np.uint64)
            self._scores = np.zeros((1 << _CACHE_BITS, len(self.languages)), np.float32)
        slots = (words.hashes & np.uint64((1 << _CACHE_BITS) - 1)).astype(np.int64)
        scores = self._scores[slots]
        new = np.flatnonzero(self._known[slots] != words.hashes)
        if len(new):
            _, chosen, back = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            chosen = new[chosen]
            found = self._score_new(words, chosen).astype(np.float32)
            scores[new] = found[back]
            # Of several words for one slot, the last stays; both arrays take the same one.
            slot, last = np.unique(slots[chosen][::-1], return_index=True)
            last = len(chosen) - 1 - last
            self._known[slot], self._scores[slot] = words.hashes[chosen[last]], found[last]
        return scores

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its posterior probability with equal priors, and its log probability a byte, of each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        words = hash_words(texts)
        by_text, scores = np.zeros((len(texts), len(self.languages))), self.word_scores(words).astype(float)
        filled = np.flatnonzero(np.diff(words.first))
        if len(filled):
            by_text[filled] = np.add.reduceat(scores, words.first[filled])
        known, best = has_letter(texts), by_text.argmax(axis=1)
        shares = np.exp(by_text - by_text.max(axis=1, keepdims=True))
        score = np.where(known, shares.max(axis=1) / shares.sum(axis=1), 0.0)
        # Numbers and codes fit no language and say nothing against one.
        begin, end = (words.starts[0], words.ends[-1]) if len(words.hashes) else (0, 0)
        part = words.data[begin:end]
        digits = np.concatenate([[0], np.cumsum((part >= 0x30) & (part <= 0x39), dtype=np.int32)])
        plain, row = digits[words.ends - begin] == digits[words.starts - begin], words.rows
        size = np.bincount(row, plain * (words.ends - words.starts + 1), len(texts))
        fit = np.bincount(row, plain * scores[np.arange(len(row)), best[row]], len(texts)) / np.maximum(size, 1)
        return [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known)], score, fit


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    offsets, data = text_buffers(texts)
    ascii_letter = np.zeros(256, np.int64)
    ascii_letter[[*range(65, 91), *range(97, 123)]] = 1
    seen = np.concatenate([[0], np.cumsum(ascii_letter[data[offsets[0]:offsets[-1]]])])
    found = np.diff(seen[offsets - offsets[0]]) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return found


def fit_languages(sample: pd.DataFrame, pieces: Pieces) -> LanguageModel:
    """Fit piece probabilities on texts with their language as label."""
    languages = sorted(sample["label"].unique())
    texts = pa.array(sample["text"], pa.string())
    words = hash_words(texts)
    if not languages or not len(words.hashes):
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    language = np.searchsorted(languages, sample["label"].to_numpy(str))[words.rows]
    _, chosen, back = np.unique(words.hashes, return_index=True, return_inverse=True)
    weights = np.zeros((len(chosen), len(languages)))
    np.add.at(weights, (back, language), 1)
    logs = np.full((len(pieces) + 1, len(languages)), -np.log(len(pieces)))
    logs[-1] = -np.inf
    for _ in range(_STEPS):
        counts = sum(_expected_counts(part, logs, weights[part.word]) for part in _stretches(pieces, words, chosen))[:-1] + _PRIOR_COUNT
        logs[:-1] = np.log(counts / counts.sum(axis=0))
    model = LanguageModel(languages, pieces, logs)
    found, _, fit = model.predict(texts)
    model.least_fit = float(fit[np.array(found) != UNDETERMINED].min(initial=0)) - FIT_MARGIN
    model._known = model._scores = None  # each task remembers its own words
    return model


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text", prefix: str = "lang_") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_fit`` to every row; ``prefix`` changes their names.

    ``lang_fit`` is the log probability a byte of the words without digits, 0
    if there are none; ``model.least_fit`` is a limit for it.  A null text, or
    one without any letter, is ``und`` with score 0.  Equally
    likely languages go by alphabet.  Columns already named like the added
    ones are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        for texts in batches:
            parts = [fitted.predict(texts[a:b]) for a, b in text_parts(texts, _TEXT_BYTES)]
            names = [x for p in parts for x in p[0]]
            scores, fits = (pa.array(np.concatenate([np.zeros(0), *(p[i] for p in parts)])) for i in (1, 2))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), scores, fits], ["pred", "score", "fit"])

    found = F.arrow_udf(predict, "struct<pred string, score double, fit double>")(df[text])
    names = {name: prefix + name for name in ("pred", "score", "fit")}
    kept = [df[c] for c in df.columns if c not in names.values()]
    return df.select(*kept, found.alias("__found")).select("*", *[F.col("__found")[n].alias(c) for n, c in names.items()]).drop("__found")


def train_language_model(documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE,
                         vocabulary: str | None = None) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each value of ``lang``."""
    labels = documents.select("doc_id", documents["lang"].alias("label"))
    return fit_languages(labelled_sample(documents.select("doc_id", "text"), labels, per_language), read_pieces(vocabulary))


def document_languages(spark, source_dir: str) -> DataFrame:
    """Every document's predicted language; one document in five is held out of the fit."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train_language_model(documents.where(fold("doc_id", 5) != 0))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
