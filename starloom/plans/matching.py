"""Find the customer behind a name, also when it or the birth date is mistyped.

Pairs worth comparing share two of first name, last name and birth date, the
date up to a slip.  Each compared field speaks for or against a match by how
much more often it agrees among matches than by chance.  Chance is measured on
random pairs; the rates among matches are fitted by expectation maximization,
so no example of a right match is needed.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import trim_spaces
from starloom.operators import latest_per_key

FIELDS = ["first_name", "last_name", "birthdate", "country", "gender"]
MISSING, DIFFERENT, SIMILAR, EQUAL = -1, 0, 1, 2
RANDOM_PAIRS = 1_000_000  # about so many show how often fields agree by chance
_FIRST_GUESS = (0.05, 0.15, 0.8)  # rates of DIFFERENT, SIMILAR and EQUAL among matches before fitting


def _people(df: DataFrame, record: str, name: str) -> DataFrame:
    """Records with plain names; what is missing becomes an empty text, or a NULL date."""
    texts = [F.coalesce(F.lower(trim_spaces(c)), F.lit("")).alias(c) for c in FIELDS if c != "birthdate"]
    return df.select(F.col(record).alias(name), F.col("birthdate").cast("date").alias("birthdate"), *texts)


def _keys(slips: tuple[int, ...]) -> Column:
    """What a person can be found by; ``slips`` are days added to the birth date beside a full name."""
    first, last, date = (F.nullif(c, F.lit("")) if c != "birthdate" else F.col(c) for c in FIELDS[:3])
    day = date.cast("string")
    keys = [("last", last, day), ("first", first, day)]
    keys += [(form, first, last, F.date_format(date, form)) for form in ("yyyy-MM", "MM-dd", "yyyy-dd")]
    keys += [("both", first, last, F.date_add(date, days).cast("string")) for days in slips]
    # A key with a missing value is NULL, and dropped.
    return F.array_compact(F.array(*[F.concat(F.lit(f"{by}\n"), *[c for v in values for c in (v, F.lit("\n"))]) for by, *values in keys]))


def _levels(pairs: DataFrame) -> DataFrame:
    """Add how far each field of ``entry`` and ``known`` agrees."""
    def letters(c: Column) -> Column:
        return F.array_sort(F.split(c, ""))

    levels = []
    for name in FIELDS:
        a, b = F.col("entry")[name], F.col("known")[name]
        missing = a.isNull() | b.isNull() if name == "birthdate" else (a == "") | (b == "")
        if name == "birthdate":
            same = sum((part(a) == part(b)).cast("int") for part in (F.year, F.month, F.day))
            similar = (same == 2) | (F.abs(F.date_diff(a, b)) == 1)
        elif name in ("first_name", "last_name"):  # one letter more, less or other, or letters that changed places
            similar = (F.levenshtein(a, b) == 1) | (letters(a) == letters(b))
        else:
            similar = F.lit(False)
        levels.append(F.when(missing, MISSING).when(a == b, EQUAL).when(similar, SIMILAR).otherwise(DIFFERENT).alias(name))
    return pairs.select("entry", "known", *levels)


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different combinations of levels, at most 4 to the power of 5, and how many pairs have each."""
    rows = _levels(pairs).groupBy(*FIELDS).count().collect()
    return np.array([tuple(r)[:-1] for r in rows], int).reshape(-1, len(FIELDS)), np.array([r["count"] for r in rows], float)


def _rates(levels: np.ndarray, weights: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """The share of each level in each field; ``guess`` counts as one more pair, so that no share is 0."""
    seen = np.array([[weights[levels[:, f] == level].sum() for level in (DIFFERENT, SIMILAR, EQUAL)] for f in range(len(FIELDS))])
    return (seen + guess) / (seen.sum(axis=1, keepdims=True) + 1)


def fit_weights(levels: np.ndarray, counts: np.ndarray, chance: np.ndarray, all_pairs: float,
                steps: int = 100) -> tuple[np.ndarray, float]:
    """The weight of each field's levels in bits, and that of a pair before any comparison.

    ``levels`` and ``counts`` describe the compared pairs; all others of
    ``all_pairs`` are no matches.  ``chance`` holds each level's share among random pairs.
    """
    guess = np.tile(_FIRST_GUESS, (len(FIELDS), 1))
    matching, share = guess, min(0.5, max(counts.sum(), 1) / all_pairs)
    for _ in range(steps):
        weights, before = np.log2(matching / chance), math.log2(share / (1 - share))
        bits = before + np.where(levels == MISSING, 0, weights[np.arange(len(FIELDS)), levels]).sum(axis=1)
        sure = counts / (1 + np.exp2(-np.clip(bits, -500, 500)))
        matching, share = _rates(levels, sure, guess), min(0.5, max(sure.sum(), 1) / all_pairs)
    return np.log2(matching / chance), math.log2(share / (1 - share))


def match_customers(entries: DataFrame, customers: DataFrame, entry_id: str, customer_key: str) -> DataFrame:
    """The most likely customer of each entry: ``entry_id``, ``customer_key``, ``score``.

    Both tables hold first_name, last_name, birthdate, country and gender;
    NULL or empty is no evidence.  ``score`` is the match's odds in bits; only
    entries with a customer more likely right than wrong (above 0) come back.
    Of equally likely customers, the smallest key counts.  An entry without a
    birth date, or without any name, has no match.
    """
    entries, customers = _people(entries, entry_id, "entry_id"), _people(customers, customer_key, "customer_key")
    # Records alike in every field are compared once.
    wanted = entries.select(*FIELDS).distinct()
    known = customers.groupBy(*FIELDS).agg(F.min("customer_key").alias("customer_key"))
    people = wanted.count(), known.count()
    if not all(people):
        return entries.join(customers.select("customer_key"), F.lit(False)).select("entry_id", "customer_key", F.lit(0.0).alias("score"))
    all_pairs = people[0] * people[1]
    entry, customer = F.struct(*FIELDS).alias("entry"), F.struct(*FIELDS, "customer_key").alias("known")

    groups = F.lit(math.ceil(all_pairs / RANDOM_PAIRS))
    random_pairs = (wanted.select(entry, F.pmod(F.xxhash64(F.lit("entry"), *FIELDS), groups).alias("at"))
                    .join(known.select(customer, F.pmod(F.xxhash64(F.lit("known"), *FIELDS), groups).alias("at")), "at"))
    chance = _rates(*_patterns(random_pairs), np.full((len(FIELDS), 3), 1 / 3))

    pairs = (wanted.select(entry, F.explode(_keys((0,))).alias("key"))
             .join(known.select(customer, F.explode(_keys((-1, 1))).alias("key")), "key").select("entry", "known").distinct())
    weights, before = fit_weights(*_patterns(pairs), chance, all_pairs)

    def weight(field: int) -> Column:
        bits = F.array(F.lit(0.0), *[F.lit(float(w)) for w in weights[field]])  # MISSING comes first
        return F.element_at(bits, F.col(FIELDS[field]) + 2)

    score = reduce(lambda a, b: a + b, map(weight, range(len(FIELDS))), F.lit(before))
    likely = _levels(pairs).select("entry", F.col("known.customer_key").alias("customer_key"), score.alias("score")).where("score > 0")
    best = latest_per_key(likely, ["entry"], "score", ["customer_key"])
    return (entries.select("entry_id", entry).join(best, "entry")).select("entry_id", "customer_key", "score")
