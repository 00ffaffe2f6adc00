"""Keyed tables: updates cost what they name, can be repeated, and leave other files alone."""

import os

from syncbridge.session import prepare
from syncbridge.sources.keyed import KeyedTable


def make(spark, scratch, buckets=16):
    rows = prepare(spark).createDataFrame([(str(i), i, "old") for i in range(1000)], "id string, n long, state string")
    table = KeyedTable(spark, f"{scratch}/table", ["id"], rows.schema, buckets)
    table.create(rows)
    return table, {str(i): "old" for i in range(1000)}


def states(table, before=None):
    rows = table.read(before).collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: row.state for row in rows}


def size(folder):
    return sum(os.path.getsize(os.path.join(top, name)) for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))


def update(spark, table, ids, state, number):
    table.replace(spark.createDataFrame([(i, 0, state) for i in ids], "id string, n long, state string"), number)


def test_updates_can_be_repeated_and_merged(spark, scratch):
    table, expected = make(spark, scratch)
    for number in range(6):
        table.merge(number, after=2)
        ids = [str(i) for i in range(number, 1005, 97 - number)]
        assert states(table, number) == expected
        update(spark, table, ids, "half-way", number)  # an attempt that is made again with other rows
        update(spark, table, ids, f"v{number}", number)
        expected |= {i: f"v{number}" for i in ids}
        assert states(table) == expected
    table.create(spark.createDataFrame([], table.schema))
    assert states(table) == expected
    assert any(int(name[6:]) % 2 == 0 and int(name[6:]) > 0 for name in os.listdir(table.root))


def test_an_update_reads_and_writes_only_what_it_names(spark, scratch):
    table, _ = make(spark, scratch)
    before = set(table.read().inputFiles())
    keys = spark.createDataFrame([("7",), ("8",), ("new",)], "id string")
    assert sorted(row.id for row in table.named(keys).collect()) == ["7", "8"]
    assert len(table.named(keys).inputFiles()) <= 3
    update(spark, table, ["7", "new"], "changed", 0)
    assert before <= set(table.read().inputFiles())
    assert size(f"{table.root}/order=1") < size(f"{table.root}/order=-2") / 5
    table.merge(1, after=1)
    # Only the buckets of the two rows were written in full; all others are read from the files they had.
    after = set(table.read().inputFiles())
    assert len(before - after) <= 2 and len(after - before) <= 2


def test_an_update_without_success_is_not_seen(spark, scratch):
    table, expected = make(spark, scratch)
    update(spark, table, ["1"], "lost", 0)
    os.rename(f"{table.root}/order=1/_SUCCESS", f"{scratch}/kept")
    assert states(table) == expected
