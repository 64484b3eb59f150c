"""City rows of one place, against a comparison of every pair."""

from __future__ import annotations

import re

import pytest

from kassa.plans.places import doubled_cities
from kassa.sources import tables
from tests.conftest import data_dir


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1:] if len(a) < len(b) else a[at + 1:] == b[at + 1:])


def _expected(cities):
    rows = [(i, key, re.sub("^г[.] *", "", name.lower().strip(" "))) for i, key, name in cities if name]
    rows = sorted(row for row in rows if row[2])
    main = {i: i for i, _, _ in rows}
    moved = True
    while moved:
        moved = False
        for i, _, a in rows:
            for j, _, b in rows:
                if main[i] < main[j] and (a == b or min(len(a), len(b)) >= 5 and abs(len(a) - len(b)) < 2
                                          and _one_apart(a, b)):
                    main[j], moved = main[i], True
    by_id = {i: (key, name) for i, key, name in rows}
    sizes = list(main.values())
    return sorted((key, by_id[main[i]][0], "same" if name == by_id[main[i]][1] else "near")
                  for i, key, name in rows if sizes.count(main[i]) > 1)


# Made-up spellings: a chain of single changes, short names, missing names and lone abbreviations.
ODD = [(9, "a", "Казань"), (3, "b", " г. КАЗАНЬ "), (4, "c", "Казаны"), (5, "d", "Казныы"), (6, "e", "Казаныы"),
       (7, "f", "Омск"), (8, "g", "Томск"), (10, "h", "омск "), (11, "i", None), (12, "j", "г. "),
       (13, "k", ""), (14, "l", "г.г. Тула"), (15, "m", "Ааааа"), (16, "n", "Аааааа"), (17, "o", "Псков"),
       (2, "p", "Казанны"), (18, "q", "ОмскКК"), (19, "r", "ОмскК"), (20, "s", "Пско")]


@pytest.mark.parametrize("rows", [ODD, []])
def test_made_up_names(spark, rows):
    cities = spark.createDataFrame(rows, "city_id long, city_key string, city_name string")
    assert sorted(map(tuple, doubled_cities(cities).collect())) == _expected(rows)


def test_long_chain_is_one_place(spark):
    rows = [(i, f"k{i}", "а" * (5 + i)) for i in range(40)]
    cities = spark.createDataFrame(rows, "city_id long, city_key string, city_name string")
    got = doubled_cities(cities).collect()
    assert len(got) == 40 and {r["main_city_key"] for r in got} == {"k0"}


def test_given_cities(spark):
    cities = tables.cities(spark, data_dir("sf0.1"))
    rows = [tuple(r) for r in cities.select("city_id", "city_key", "city_name").collect()]
    want = _expected(rows)
    assert want and sorted(map(tuple, doubled_cities(cities).collect())) == want
