"""A whole delivery cycle and the masked sandbox copy, against plain Python over the same tables."""

import json
from collections import Counter

import pytest

from syncbridge.functions.sync import DEFAULT_AS_OF
from syncbridge.operators.masking import masked_text
from syncbridge.plans import claims, delivery, failures
from syncbridge.sources.tables import read_lines, read_table
from syncbridge.spec import BUFFERS
from tests.compare import data_dir
from tests.rows import read_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_cycle_marks_escalates_and_records(spark, folder, scratch):
    out = {(row.entity, row.heroku_id): row for row in delivery.run_delivery_cycle(spark, folder, f"{scratch}/out").collect()}
    reports = Counter((row.entity, row.heroku_id) for row in failures.failure_report_ids(spark, folder)
                      .select("entity", "heroku_id", "batch_seq").distinct().collect())
    as_of = DEFAULT_AS_OF.replace(tzinfo=None)
    pending = {(row.entity, row.heroku_id) for row in claims.pending_records(spark, folder).collect()}
    total = 0
    for spec in BUFFERS:
        rows = read_rows(folder, spec.table)
        key = lambda row: tuple(row[part] for part in spec.natural_key)
        picked = {key(row) for row in rows if (spec.entity, row["heroku_id"]) in pending and None not in key(row)}
        for row in rows:
            total += 1
            got, marked = out[spec.entity, row["heroku_id"]], key(row) in picked
            status, synced = row["sync_status"], row["last_synced_date"]
            if marked:
                status = "retry" if status == "retry" else "syncing"
            for _ in range(reports[spec.entity, row["heroku_id"]]):
                status = "failed" if status in ("retry", "failed") else "retry"
            if marked and not reports[spec.entity, row["heroku_id"]]:
                status, synced = "synced", as_of
                late = row["last_modified_date"] is not None and row["last_modified_date"] > as_of
                assert got.pending == late
            assert (got.sync_status, got.last_synced_date, got.delivered) == (status, synced, marked)
        lines = [row.line for row in read_lines(spark, f"{scratch}/out/{spec.entity}.json").orderBy("pos").collect()]
        delivered = json.loads("\n".join(lines))
        expected = {i for (e, i), row in out.items() if e == spec.entity and row.delivered}
        if spec.entity == "orders":  # marked by storefront id, but delivered by order id
            due = {(row["id"], row["shop"]) for row in rows if ("orders", row["heroku_id"]) in pending and row["id"] is not None}
            expected = {row["heroku_id"] for row in rows if (row["id"], row["shop"]) in due}
        assert {row["heroku_id"] for row in delivered} == expected
        assert read_table(spark, f"{scratch}/out", spec.table).columns == list(rows[0])
    assert total == len(out)


def test_sandbox_keeps_links_and_hides_people(spark, folder, scratch):
    delivery.run_sandbox_refresh(spark, folder, f"{scratch}/a", "one secret")
    masks = {}
    for table, email in (("customers", "email"), ("orders", "customer_email")):
        before = {row["heroku_id"]: row for row in read_rows(folder, f"buffer_{table}")}
        after = read_table(spark, f"{scratch}/a", f"sandbox_{table}").collect()
        assert len(after) == len(before)
        for row in after:
            old = before[row.heroku_id]
            assert (row[email] is None) == (old[email] is None)
            assert row.note == (None if old["note"] is None else "x" * len(old["note"]))
            assert (row.shop, row.sync_status) == (old["shop"], old["sync_status"])
            assert masks.setdefault(old[email], row[email]) == row[email]
            if table == "orders" and old["shipping_address"]:
                city = old["shipping_address"]["city"]
                assert row.shipping_address.city == (city and "x" * len(city))
                assert row.shipping_address.country_code == old["shipping_address"]["country_code"]
    assert len(set(masks.values())) == len(masks) and not set(masks.values()) - {None} & set(masks)
    items = [entry for row in read_table(spark, f"{scratch}/a", "sandbox_lineitems").collect() for entry in row.properties or []]
    assert items and all(entry is None or entry.value is None or not entry.value.strip("x") for entry in items)
    again = {row.email for row in delivery.sandbox_refresh(spark, folder, "one secret").collect()}
    other = {row.email for row in delivery.sandbox_refresh(spark, folder, "another secret").collect()}
    assert again == set(masks.values()) and not again & other - {None}


def test_every_character_is_masked_once(spark):
    # Made-up texts: a character beyond 16 bits, a line break, none.
    rows = spark.createDataFrame([("a\U0001F600\nb",), ("",), (None,)], "t string")
    assert [row[0] for row in rows.select(masked_text(rows.t)).collect()] == ["xxxx", "", None]
