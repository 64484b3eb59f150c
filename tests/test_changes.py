"""Changes between stored tables and a new export, against a comparison of plain rows."""

from __future__ import annotations

import csv

import pytest

from kassa.operators.rules import LoadRejected
from kassa.plans.changes import DIMENSIONS, export_changes, export_changes_job
from kassa.sources import tables
from tests.conftest import data_dir

CITIES = "city_id long, city_key string, city_name string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _fields(line: str) -> list[str | None]:
    """The fields of a CSV line; an empty one is NULL unless it is quoted."""
    marked = line.rstrip("\r").replace(',"",', ',"\0",')
    marked = marked[:-2] + '"\0"' if marked.endswith(',""') else marked
    return [None if x == "" else x.replace("\0", "") for x in next(csv.reader([marked]))]


def test_given_export(spark):
    folder = data_dir("sf0.01")
    lines = tables.export_csv_lines(spark, folder).orderBy("line_id").collect()
    want = []
    for name, rules in DIMENSIONS.items():
        own = [r["line"] for r in lines if r["file_name"] == f"t_{name}.csv"][1:]
        new = {row[1]: row for row in map(_fields, filter(str.strip, own))}
        stored = tables.read_table(spark, folder, f"t_{name}").select(*rules.columns).collect()
        old = {r[1]: [str(r[0]), *r[1:]] for r in stored}
        want += [(name, key, "added", None, None, None) for key in new.keys() - old.keys()]
        want += [(name, key, "removed", None, None, None) for key in old.keys() - new.keys()]
        want += [(name, key, "changed", column, a, b) for key in old.keys() & new.keys()
                 for column, a, b in zip(rules.columns, old[key], new[key]) if a != b]
    assert _rows(export_changes_job(spark, folder)) == sorted(want, key=repr)


def _lines(spark, *lines):
    rows = [(i, "t_cities.csv", line) for i, line in enumerate(["id,key,name", *lines])]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def test_every_kind_of_change(spark):
    # Made-up cities: one as it was, one renumbered and renamed, one emptied, one new, one gone.
    old = spark.createDataFrame([(1, "a", "Тула"), (2, "b", "Омск"), (3, "c", None), (4, "d", "Псков")], CITIES)
    new = _lines(spark, "1,a,Тула", "7,b,Омск ", '3,c,""', "5,D,Псков")
    assert _rows(export_changes(new, {"cities": old})) == sorted([
        ("cities", "b", "changed", "city_id", "2", "7"),
        ("cities", "b", "changed", "city_name", "Омск", "Омск "),
        ("cities", "c", "changed", "city_name", None, ""),
        ("cities", "D", "added", None, None, None),
        ("cities", "d", "removed", None, None, None)], key=repr)


@pytest.mark.parametrize("line, reason", [("x,b,Омск", "city_id not a whole number"),
                                          ("2,b", "wrong number of fields"),
                                          ("2,,Омск", "city_key missing"), ("2,a,Омск", "city_key repeated")])
def test_unsound_export_fails(spark, line, reason):
    old = spark.createDataFrame([(1, "a", "Тула")], CITIES)
    with pytest.raises(LoadRejected, match=reason):
        export_changes(_lines(spark, "1,a,Тула", line), {"cities": old})
