"""Byte-level BPE: whole texts to token ids and back.

A text is cut into words by the vocabulary's split pattern.  Within a word
the lowest-ranked neighbouring pair merges first: a priority queue holds the
possible merges and a doubly linked list the symbols; entries whose symbols
have changed meanwhile are skipped.  Decoding concatenates the byte strings
of the vocabulary.  Special tokens written out in a text become their ids.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies cut a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs between spaces whose ids a Python worker remembers; frequent ones soon come up.
REMEMBERED_RUNS = 400_000
#: Texts whose results a Python worker hands over together.
SLICE_ROWS = 500


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class _OddSpacing(Exception):
    """The text has white space before a space, so it cannot be cut at its spaces."""


class _RunIds(dict):
    """Packed ids of a space and the run of other characters after it, by that run.

    A word that holds a space begins with it, so texts can be cut before
    spaces that follow a visible character.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, run: str) -> bytes:
        if not run or run[-1].isspace():
            raise _OddSpacing
        found = self.encode(" " + run)
        if len(self) < REMEMBERED_RUNS:
            self[run] = found
        return found


class ByteBpe:
    """The codec of one vocabulary file (the JSON format of the tokenizers library)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = _printable_bytes()
        vocab: dict[str, int] = model["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for piece, i in vocab.items():
            self.pieces[i] = bytes(map(letters.__getitem__, piece))
        for piece, i in self.special.items():
            self.pieces[i] = piece.encode()
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        #: Rank by pair of ids, and the id that the merge of each rank makes.
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left] << 32 | vocab[right]] = rank
            self.made.append(vocab[left + right])
        self.find_words = regex.compile(WORD_PATTERN).findall
        names = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile(f"({'|'.join(map(regex.escape, names))})").split if names else None
        self.runs = _RunIds(self._encode_words)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        ids = [self.byte_ids[b] for b in word]
        n, rank_of = len(ids), self.ranks.get
        #: The rank at which each symbol merges with the next one now; -1: never.
        live = [rank_of(ids[i] << 32 | ids[i + 1], -1) for i in range(n - 1)]
        live.append(-1)
        queue = [rank << 32 | i for i, rank in enumerate(live) if rank >= 0]
        heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            if live[i] != rank:
                continue  # stale: one of the two symbols has merged since
            j = after[i]
            made = ids[i] = self.made[rank]
            ids[j] = live[j] = live[i] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                rank = live[i] = rank_of(made << 32 | ids[k], -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0:
                rank = live[h] = rank_of(ids[h] << 32 | made, -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | h)
        return [x for x in ids if x >= 0]

    def _encode_words(self, text: str) -> bytes:
        return array("I", [i for word in self.find_words(text) for i in self.merge(word.encode())]).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        head, *runs = text.split(" ")
        try:
            if head and head[-1].isspace():
                raise _OddSpacing
            return self._encode_words(head) + b"".join(map(self.runs.__getitem__, runs))
        except _OddSpacing:
            # Cut only before a space that follows a visible character.
            return b"".join(map(self._encode_words, regex.split(r"(?<=\S)(?= )", text)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.split(text) if self.split else [text]
        return b"".join(self.special[p].to_bytes(4, "little") if i % 2 else self._encode_plain(p)
                        for i, p in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def codec(definition: str) -> ByteBpe:
    """The codec of a vocabulary file's contents, made once per process."""
    return ByteBpe(definition)


def read_vocabulary(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Contents of a vocabulary file; ``path`` defaults to ``name`` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """A batch in slices of few rows, so that only their results are held at once."""
    return (texts.slice(i, SLICE_ROWS) for i in range(0, len(texts), SLICE_ROWS))


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids",
                 decoded: str | None = None) -> DataFrame:
    """Add ``ids``: the whole text's token ids, packed as little-endian unsigned 32-bit integers.

    ``decoded``, if given, names another column for the text that these ids
    decode to, made in the same pass.  A null or empty text has no ids (an
    empty value, not null).  Columns keep their values, except those already
    named like the added ones, which are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(shared.value)
        for texts in batches:
            for part in _parts(texts):
                yield pa.array((bpe.encode(t.as_py() or "") for t in part), pa.binary())

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(shared.value)
        for packed in encode(batches):
            texts = pa.array((bpe.decode(x.as_py()) for x in packed), pa.string())
            yield pa.StructArray.from_arrays([packed, texts], ["ids", "decoded"])

    if decoded is None:
        return df.withColumn(ids, F.arrow_udf(encode, "binary")(df[text]))
    both = F.arrow_udf(round_trip, "struct<ids binary, decoded string>")(df[text])
    kept = [df[c] for c in df.columns if c not in (ids, decoded)]
    return df.select(*kept, both.alias("__both")).select(
        "*", F.col("__both.ids").alias(ids), F.col("__both.decoded").alias(decoded)).drop("__both")


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the string that packed token ids stand for; null ids give an empty one."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(shared.value)
        for packed in batches:
            for part in _parts(packed):
                yield pa.array((bpe.decode(x.as_py() or b"") for x in part), pa.string())

    return df.withColumn(text, F.arrow_udf(decode, "string")(df[ids]))


def document_token_digests(spark, source_dir: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, vocabulary, decoded="decoded")
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
