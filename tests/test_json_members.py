"""Reading large JSON objects by their members; all documents are made up here."""

import json
import os
import random

import pytest

from cardlake.sources import json_members as pieces
from cardlake.sources.json_members import json_members


@pytest.fixture()
def small_splits(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "300")
    yield
    spark.conf.set(name, before)


def value(rng, depth=0):
    kind = rng.randrange(6 if depth < 3 else 3)
    if kind < 3:
        return [None, rng.choice(['a}b', '{"', "[\\", 'x"}', "é\n", '"data": {', "}}", ""]), 1.5][kind]
    items = [value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return items if kind == 3 else {rng.choice("ab}") + str(i): item for i, item in enumerate(items)}


@pytest.mark.parametrize("indent", [None, 1])
def test_equals_a_json_parser(spark, scratch, small_splits, indent):
    rng = random.Random(5)
    data = {f"K{i}{rng.choice(['', '}', '{'])}": {"v": value(rng), "w": [{"x": i}]} if rng.random() < 0.8 else value(rng) for i in range(200)}
    path = os.path.join(scratch, "doc.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump({"meta": {"data ": {"no": {"a": 1}}, "b": [{}]}, "n": 3, "data": data, "rest": {"K": {"y": {}}}}, file, ensure_ascii=False, indent=indent)
    rows = json_members(spark, path).orderBy("position").collect()
    assert [r.key for r in rows] == list(data)
    for r in rows:
        assert r.value == data[r.key] if isinstance(data[r.key], str) else json.loads(r.value or "null") == data[r.key]


def test_one_object_in_several_files_and_several_objects(spark, scratch):
    parts = ['{"data": {', '"A": {"x": 1}\n, "B": {"y": {}}\n', ',"C": null, "D": {}', "}}\n"]
    for i, text in enumerate([*parts, '{"data": {"E": {"z": "}"}}}', '{"data": {}}', '{"data": {"F": 1}}\n']):
        with open(os.path.join(scratch, f"part-{i}"), "w", encoding="utf-8") as file:
            file.write(text)
    rows = json_members(spark, scratch).orderBy("position").collect()
    assert [(r.key, r.value) for r in rows] == [("A", '{"x":1}'), ("B", '{"y":{}}'), ("C", None), ("D", "{}"), ("E", '{"z":"}"}'), ("F", "1")]


def test_a_broken_member_spoils_no_other(spark, scratch):
    path = os.path.join(scratch, "doc.json")
    with open(path, "w", encoding="utf-8") as file:
        file.write('{"data": {"A": {"x": 1}, "B": {"x": nonsense here}, "C": {"x": 2}}}')
    assert [r.key for r in json_members(spark, path).orderBy("position").collect()] == ["A", "C"]


def test_one_split_is_sorted_in_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK_BITS", 2)
    data = {f"K{i}": {"v": "}{"[i % 2], "w": [{"x": i}]} for i in range(30)}
    path = os.path.join(scratch, "doc.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump({"data": data}, file)
        file.write("\n")
    assert pieces._pieces(spark, path).groupBy(*pieces.SPLIT).count().agg({"count": "max"}).first()[0] == 4
    assert {r.key: json.loads(r.value) for r in json_members(spark, path).collect()} == data
