"""Personal data in texts: fixed patterns, and a skip-chain random field for what they miss.

The patterns find emails, IP addresses, card and phone numbers.  They miss
numbers that run into their neighbours, or that lack a mark such as the
plus sign.  So every word with a digit or an @ also gets a label from a
conditional random field.  Its potentials come from a word's outer form,
from the word next to it, and, over any distance, from other places in the
document with the same word or the same last seven digits.  The weights are
fitted on what the patterns find in all texts.  Words that a pattern covers
keep its label, and belief propagation carries it to the rest.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import text_parts

KINDS = ("email", "ip", "card", "phone")
#: Labels of a word: nothing, a kind's first word, or a later word of a card or phone number.
LABELS = (None, "email", "ip", "card", "phone", "card", "phone")
_LATER = {"card": 5, "phone": 6}
_MESSAGES = 30  # at most so many rounds of belief propagation

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can't begin inside digits, as the one before would have taken them.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<![A-Za-z0-9@._%+()-])[A-Za-z._%+()-]*+[0-9@][A-Za-z0-9@._%+()-]*+")
_EDGES = "._%-("


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers holds."""
    return sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 if d > "4" else 2 * int(d)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find, as (kind, start, end), in the order of KINDS and then of the text."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _form(word: str) -> str:
    """A word's outer form: one character for each trait."""
    digits = [c for c in word if c in "0123456789"]
    letters = any(c.isalpha() for c in word)
    size = len(digits) if len(digits) < 6 else 6 if len(digits) < 9 else 7 if len(digits) < 13 else 8 if len(digits) < 20 else 9
    return "".join(map(str, (size, int("@" in word), int(letters), min(3, word.count(".")), int("+" in word), int("(" in word),
                             min(2, word.count("-")), int(len(digits) > 12 and passes_luhn("".join(digits))))))


@dataclass
class _Graph:
    """The words with digits or @ of one text, their labels as far as patterns tell, and the links among them."""

    words: list[tuple[int, int]]
    forms: list[str]
    labels: list[int]
    chain: list[tuple[int, int]]
    skips: list[tuple[int, int]]


def _graph(text: str, spans: list[tuple[str, int, int]]) -> _Graph:
    words, forms, keys = [], [], defaultdict(list)
    for m in _WORD.finditer(text):
        word = m[0].rstrip(_EDGES)
        start = m.start() + len(word) - len(word := word.lstrip("._%-"))
        if word:
            digits = "".join(c for c in word if c in "0123456789")
            for key in {word.lower(), digits[-7:] if len(digits) >= 7 else word.lower()}:
                keys[key].append(len(words))
            words.append((start, start + len(word)))
            forms.append(_form(word))
    labels, starts = [0] * len(words), np.array([w[0] for w in words])
    for kind, begin, end in reversed(spans):  # of several kinds, the first counts
        at = int(np.searchsorted(starts, begin, "right")) - 1
        at += at < 0 or words[at][1] <= begin
        first = True
        while at < len(words) and words[at][0] < end:
            labels[at] = KINDS.index(kind) + 1 if first else _LATER.get(kind, KINDS.index(kind) + 1)
            at, first = at + 1, False
    chain = [(i, i + 1) for i in range(len(words) - 1) if text[words[i][1]:words[i + 1][0]].strip(" -.(") == "" and words[i + 1][0] - words[i][1] < 4]
    # Each occurrence is linked to the next, which connects all of them.
    skips = sorted({link for places in keys.values() for link in zip(places, places[1:])} - set(chain))
    return _Graph(words, forms, labels, chain, skips)


_COUNTS = "part string, name string, label int, count long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each form has each label, and how often linked words have each pair of labels."""
    counts: Counter = Counter()
    for batch in batches:
        for text in _marked(batch.column(0)):
            graph = _graph(text, pattern_spans(text)) if text else None
            if graph and graph.words:
                counts.update(("form", form, label) for form, label in zip(graph.forms, graph.labels))
                for part, links in (("chain", graph.chain), ("skip", graph.skips)):
                    counts.update((part, str(graph.labels[i]), graph.labels[j]) for i, j in links)
                linked = {j for _, j in graph.chain}
                counts.update(("chain", "0", label) for i, label in enumerate(graph.labels) if i not in linked)
    yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in counts], t) for i, t in enumerate((pa.string(), pa.string(), pa.int32()))]
                                     + [pa.array(list(counts.values()), pa.int64())], ["part", "name", "label", "count"])


def _marked(texts: pa.Array) -> Iterator[str | None]:
    """Each text that has a digit or an @; None for the others."""
    for a, b in text_parts(texts):
        part = texts[a:b]
        has = pc.match_substring_regex(part, "[0-9@]").to_pylist()
        for i, found in enumerate(has):
            yield part[i].as_py() if found else None


@dataclass
class PersonalDataModel:
    """Log potentials: of a label given a word's traits, and of the labels of linked words."""

    traits: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def single(self, forms: list[str]) -> np.ndarray:
        scores = _one_hot(forms) @ self.traits
        return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)


def _one_hot(forms: list[str]) -> np.ndarray:
    """Each trait's value as ten columns, and one column of ones."""
    values = np.array([list(map(int, form)) for form in forms]).reshape(len(forms), -1)
    table = np.zeros((len(forms), values.shape[1] * 10 + 1))
    table[np.arange(len(forms))[:, None], values + 10 * np.arange(values.shape[1])] = 1
    table[:, -1] = 1
    return table


def fit_personal_data(texts: DataFrame, text: str = "text") -> PersonalDataModel | None:
    """Fit the random field, piece by piece, on what the patterns find in all texts.

    The counts that it needs are a table of the forms of words, which does
    not grow with the texts.  Returns None if no word has a digit or an @.
    """
    counts = texts.select(text).mapInArrow(_count, _COUNTS).groupBy("part", "name", "label").agg(F.sum("count").alias("count")).toArrow().to_pylist()
    forms = sorted({c["name"] for c in counts if c["part"] == "form"})
    if not forms:
        return None
    n = len(LABELS)
    seen, links = np.zeros((len(forms), n)), {"chain": np.full((n, n), 0.1), "skip": np.full((n, n), 0.1)}
    for c in counts:
        if c["part"] == "form":
            seen[forms.index(c["name"]), c["label"]] = c["count"]
        else:
            links[c["part"]][int(c["name"]), c["label"]] += c["count"]
    links["skip"] = links["skip"] + links["skip"].T  # far words have no order
    x, weights = _one_hot(forms), None
    weights, slope, square = np.zeros((x.shape[1], n)), 0.0, 0.0
    for step in range(1, 501):  # Adam on the log loss of the labels
        scores = x @ weights
        guess = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        down = x.T @ (guess * seen.sum(axis=1, keepdims=True) - seen) / seen.sum() + 1e-5 * weights
        slope, square = 0.9 * slope + 0.1 * down, 0.999 * square + 0.001 * down ** 2
        weights -= 0.1 * (slope / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def attraction(table: np.ndarray) -> np.ndarray:
        """How much more often two labels are linked than by chance."""
        share = table / table.sum()
        return np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0)))

    return PersonalDataModel(weights, attraction(links["chain"]), attraction(links["skip"]))


def beliefs(single: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The label probabilities of all words by loopy belief propagation.

    ``single`` holds a row of log potentials for each word.  Each entry of
    ``links`` is a table of two word numbers a row, and the log potentials of
    their labels.  On graphs without loops, and with enough rounds, the
    result is exact.
    """
    ways = [(a, b, np.exp(pair)) for table, pair in links for a, b, pair in ((table[:, 0], table[:, 1], pair), (table[:, 1], table[:, 0], pair.T)) if len(table)]
    messages = [np.zeros((len(a), single.shape[1])) for a, _, _ in ways]
    total = single
    for _ in range(_MESSAGES if ways else 0):
        moved, sent = 0.0, []
        for i, (source, _, pair) in enumerate(ways):
            before = total[source] - messages[i ^ 1]  # without what came over the same link
            new = np.log(np.exp(before - before.max(axis=1, keepdims=True)) @ pair)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            moved = max(moved, np.abs(np.exp(new) - np.exp(messages[i])).max())
            sent.append(new)
        messages = [(old + new) / 2 for old, new in zip(messages, sent)] if moved > 1e-6 else sent
        total = single.copy()
        for (_, target, _), message in zip(ways, messages):
            np.add.at(total, target, message)
        if moved <= 1e-6:
            break
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def _added(text: str, base: list[tuple[str, int, int]], graph: _Graph, model: PersonalDataModel) -> list[tuple[str, int, int]]:
    """The spans that the random field finds beside those of the patterns."""
    known = np.array(graph.labels)
    single = model.single(graph.forms)
    alone = np.ones(len(known), bool)
    alone[[j for _, j in graph.chain]] = False
    single[alone] += model.chain[0]  # the word before is a plain one
    single[known > 0] = -50.0
    single[known > 0, known[known > 0]] = 0
    links = [(np.array(part, int).reshape(-1, 2), pair) for part, pair in ((graph.chain, model.chain), (graph.skips, model.skip))]
    labels = np.where(known > 0, 0, beliefs(single, links).argmax(axis=1))
    chained, found = {j for _, j in graph.chain}, []
    for i, label in enumerate(labels):
        start, end = graph.words[i]
        if not label or any(a < end and start < b for _, a, b in base):
            continue
        kind = LABELS[label]
        if label in _LATER.values() and i in chained and found and found[-1][3] == i - 1 and found[-1][0] == kind:
            found[-1] = (kind, found[-1][1], end, i)
        else:
            found.append((kind, start, end, i))
    return [span[:3] for span in found]


def find_personal_data(df: DataFrame, model: PersonalDataModel | None, text: str = "text",
                       base: str = "pattern_spans", added: str = "added_spans") -> DataFrame:
    """Add ``base``, what the patterns find, and ``added``, what the random field finds besides.

    Both are arrays of kind, start and end, in characters; null and empty
    texts have none.  Columns with these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    span = "array<struct<kind: string, start: int, end: int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for value in _marked(texts):
                spans = pattern_spans(value) if value else []
                graph = _graph(value, spans) if value and shared.value else None
                more = _added(value, spans, graph, shared.value) if graph and 0 in graph.labels else []
                found.append([[dict(zip(("kind", "start", "end"), s)) for s in part] for part in (spans, more)])
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i in (0, 1)], ["base", "added"])

    return (df.withColumn("__spans", F.arrow_udf(find, f"struct<base: {span}, added: {span}>")(df[text]))
            .withColumn(base, F.col("__spans.base")).withColumn(added, F.col("__spans.added")).drop("__spans"))


def document_personal_data(spark, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and all spans as text."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, fit_personal_data(documents))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number_of(kind: str):
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    order = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.transform(F.array_sort(F.transform(
        F.concat("pattern_spans", "added_spans"),
        lambda s: F.struct(F.array_position(order, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(
        "doc_id", *[number_of(k) for k in KINDS],
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed(ordered).alias("spans"), F.size("added_spans").cast("long").alias("n_added"))
