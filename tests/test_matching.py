"""Customers found despite typing errors."""

from __future__ import annotations

import datetime as dt
import random

from starloom.plans.matching import match_customers

SCHEMA = "id long, first_name string, last_name string, birthdate date, country string, gender string, note string"


def _people(count):
    # People made up for this test, of names that several share.
    rng = random.Random(5)
    names = ["".join(rng.choice(["ka", "lo", "mi", "re", "su", "ta"]) for _ in range(3)) for _ in range(60)]
    return [(i, rng.choice(names), rng.choice(names), dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(15000)),
             rng.choice(["France", "Spain", None]), rng.choice(["Male", "Female"]), "x") for i in range(count)]


def _mistyped(person):
    i, first, last, born, country, gender, note = person
    errors = [(first[:-1], last, born), (first, last[1] + last[0] + last[2:], born), (first, last, born + dt.timedelta(1)),
              (first.upper(), f" {last} ", born), (first, last, born.replace(year=born.year + 10, day=min(born.day, 28)))]
    return i, *errors[i % 5], country, gender, note


def test_typing_errors(spark):
    people = _people(600)
    entries = [_mistyped(p) for p in people]
    found = match_customers(spark.createDataFrame(entries, SCHEMA), spark.createDataFrame(people[:450], SCHEMA), "id", "id").collect()
    right = sum(r.entry_id == r.customer_key for r in found)
    assert len({r.entry_id for r in found}) == len(found)
    assert right >= 0.97 * len(found) and right >= 0.95 * 450


def test_odd_records(spark):
    people = _people(50)
    same = people[7][1:]
    customers = people + [(70, *same), (None, None, None, None, None, None, None), (71, "", "", dt.date(1960, 1, 1), "", "", "")]
    entries = [(1, *same), (2, *same), (3, None, None, None, None, None, None), (4, "", "", dt.date(1960, 1, 1), "", "", ""),
               (5, same[0], same[1], None, "France", "Male", "x"), (6, "nobody", "known", dt.date(1999, 9, 9), None, None, None)]
    found = match_customers(spark.createDataFrame(entries, SCHEMA), spark.createDataFrame(customers, SCHEMA), "id", "id").collect()
    assert {(r.entry_id, r.customer_key) for r in found} == {(1, 7), (2, 7)} and all(r.score > 0 for r in found)


def test_empty_tables(spark):
    people, none = spark.createDataFrame(_people(3), SCHEMA), spark.createDataFrame([], SCHEMA)
    for entries, customers in ((people, none), (none, people), (none, none)):
        found = match_customers(entries, customers, "id", "id")
        assert found.columns == ["entry_id", "customer_key", "score"] and not found.collect()
