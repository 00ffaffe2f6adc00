"""Typed mirror tables against plain Python over the same records."""

import datetime as dt
import json
import re

from syncbridge.operators.typed_tables import column_figures, write_typed_tables
from syncbridge.plans import mirror
from syncbridge.sources.tables import read_table
from tests.compare import data_dir

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def is_date(text):
    try:
        return bool(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)) and bool(dt.date.fromisoformat(text))
    except ValueError:
        return False


def plain_figures(records):
    """Type, values and distinct values per entity and field."""
    found = {}
    for entity, properties in records:
        for field, value in json.loads(properties).items():
            if field not in ("Id", "CreatedDate", "LastModifiedDate", "IsDeleted", "attributes"):
                found.setdefault((entity, field), []).extend([] if value is None else [value])
    out = {}
    for key, values in found.items():
        numbers = [isinstance(v, (int, float)) and not isinstance(v, bool) for v in values]
        strings = [isinstance(v, str) for v in values]
        kind, stored = "json", None
        if values and all(isinstance(v, bool) for v in values):
            kind, stored = "boolean", values
        elif any(numbers) and all(n or s and NUMBER.fullmatch(v) for n, s, v in zip(numbers, strings, values)):
            kind, stored = "number", [float(v) for v in values]
        elif all(strings):
            kind, stored = "date" if values and all(map(is_date, values)) else "string", values
        out[key] = (kind, len(values), None if stored is None else len(set(stored)))
    return out


def figures(rows):
    return {(row.entity, row.field): (row.type, row.n_values, row.n_distinct) for row in rows}


def test_whole_mirror(spark):
    folder = data_dir("sf0.001")
    expected = plain_figures(mirror.mirror_feed_replay(spark, folder).select("entity", "properties").collect())
    assert figures(mirror.mirror_typed_tables(spark, folder).collect()) == expected


def test_types_and_names(spark, scratch):
    # Made-up records: mixed types, nulls, names that differ in case or equal a column of the envelope.
    records = [{"Id": "1", "id": "x", "Name": "a", "name": "b", "n": 1, "d": "2024-02-29", "flag": True, "mix": 1, "none": None, "o.p`q": "5"},
               {"Id": "2", "n": "2.50", "d": "2024-03-01", "flag": None, "mix": "one", "o.p`q": "6", "z": -0.0, "text": "2024-02-30"},
               {"Id": "3", "n": "1e0", "d": None, "mix": {"a": [1]}, "z": 0, "text": "2024-02-28"}]
    rows = [("account", row["Id"], None, None, json.dumps(row), None) for row in records] + [("task", "4", None, None, "{}", True)]
    table = spark.createDataFrame(rows, "entity string, id string, created_date timestamp, last_modified_date timestamp, "
                                        "properties string, is_deleted boolean")
    assert write_typed_tables(table, scratch) == ["account", "task"]
    assert figures(column_figures(spark, scratch, ["account", "task"]).collect()) == plain_figures((row[0], row[4]) for row in rows)
    account = {row.id: row.asDict() for row in read_table(spark, scratch, "account").collect()}
    assert account["1"]["Name"] == "a" and account["1"]["name_"] == "b" and account["1"]["id_"] == "x"
    assert [account[i]["n"] for i in "123"] == [1.0, 2.5, 1.0] and account["2"]["d"] == dt.date(2024, 3, 1)
    assert [account[i]["mix"] for i in "123"] == ["1", '"one"', '{"a":[1]}']
    assert read_table(spark, scratch, "task").columns == ["id", "created_date", "last_modified_date", "is_deleted"]


def test_no_records(spark, scratch):
    empty = spark.createDataFrame([], "entity string, id string, created_date timestamp, last_modified_date timestamp, "
                                      "properties string, is_deleted boolean")
    assert column_figures(spark, scratch, write_typed_tables(empty, scratch)).collect() == []
