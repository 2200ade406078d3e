"""Find benchmark items in documents, even if slightly changed.

An item may differ from a passage by a number of edits in proportion to its
length.  Cut into one more piece than that, it must leave at least one piece
intact in the passage.  So an automaton looks for all pieces at once, and
around each hit the item's edit distance is computed bit-parallel (Myers
1999), a column of the distance table at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits per character of an item.
EDIT_RATE = 0.05
#: Shorter items say too little to tell a leak from chance.
LEAST_CHARS = 30
#: Characters of benchmark items looked for in one pass; longer lists take more passes.
BLOCK_CHARS = 2_000_000


def normal_form(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def closest_passage(item: str, text: str) -> int:
    """The smallest edit distance between the item and any passage of the text."""
    m = len(item)
    if not m:
        return 0
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    mask, last = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = mask, 0, m
    best = m
    for letter in text:
        equal = places.get(letter, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & mask
        right_down = up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
            best = min(best, distance)
        right_up = right_up << 1 & mask
        right_down = right_down << 1 & mask
        up = right_down | ~(diagonal | right_up) & mask
        down = right_up & diagonal
    return best


class ItemFinder:
    """Looks for items, given as (ids, normal form) pairs, in texts."""

    def __init__(self, items: Sequence[tuple[list[int], str]], edit_rate: float):
        self.items, self.edit_rate = items, edit_rate

    def __getstate__(self):
        return {"items": self.items, "edit_rate": self.edit_rate}

    def budget(self, item: str) -> int:
        return int(len(item) * self.edit_rate)

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Every piece with the items, and places in them, that it comes from."""
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(self.items):
            n = self.budget(item) + 1
            cuts = [len(item) * i // n for i in range(n + 1)]
            for start, end in zip(cuts, cuts[1:]):
                found.setdefault(item[start:end], []).append((number, end))
        automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            automaton.add_word(piece, places)
        automaton.make_automaton()
        return automaton

    def find(self, text: str) -> list[tuple[int, int]]:
        """Ids of the items in a text, each with its smallest edit distance near a hit within the budget."""
        text = normal_form(text)
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for at, places in self.pieces.iter(text):
            for number, end in places:
                item = self.items[number][1]
                start = at + 1 - end
                if best.get(number) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                budget = self.budget(item)
                if text.startswith(item, max(start, 0)):
                    best[number] = 0
                    continue
                distance = closest_passage(item, text[max(0, start - budget):start + len(item) + budget])
                if distance <= budget:
                    best[number] = min(distance, best.get(number, distance))
        return sorted((i, distance) for number, distance in best.items() for i in self.items[number][0])


def find_benchmark_items(df: DataFrame, benchmark: DataFrame, text: str = "text", matches: str = "matches",
                         edit_rate: float = EDIT_RATE) -> DataFrame:
    """Add ``matches``: the benchmark items in each text, as (item_id, distance) in order of id.

    ``benchmark`` has item_id and text.  It is a stated query set, looked for
    in every whole text, in blocks of BLOCK_CHARS characters.  Case and the
    amount of white space don't matter.  Items with null text or fewer than
    LEAST_CHARS characters are never found; items with equal texts are found
    together.  Null and empty texts have no matches.  A column already named
    ``matches`` is replaced.
    """
    ids: dict[str, list[int]] = {}
    for item_id, item in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        ids.setdefault(normal_form(item), []).append(item_id)
    items = sorted((i, t) for t, i in ids.items() if len(t) >= LEAST_CHARS)
    blocks: list[list[tuple[list[int], str]]] = [[]]
    for item in items:
        if sum(len(t) for _, t in blocks[-1]) + len(item[1]) > BLOCK_CHARS and blocks[-1]:
            blocks.append([])
        blocks[-1].append(item)
    kind = "array<struct<item_id: bigint, distance: int>>"
    found = [_finder(df, ItemFinder(block, edit_rate), kind)(df[text]) for block in blocks if block]
    none = F.array().cast(kind)
    return df.withColumn(matches, F.concat(none, *found) if found else none)


def _finder(df: DataFrame, finder: ItemFinder, kind: str):
    shared = df.sparkSession.sparkContext.broadcast(finder)
    arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(([{"item_id": i, "distance": d} for i, d in shared.value.find(t.as_py() or "")]
                            for t in texts), arrow)

    return F.arrow_udf(find, kind)


def leaked_documents(spark, source_dir: str) -> DataFrame:
    """One row for each benchmark item found in a document, with its edit distance."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = find_benchmark_items(documents, benchmark).select("doc_id", F.explode("matches").alias("match"))
    return found.select("doc_id", "match.item_id", "match.distance")
