"""Moves between sales stages against a plain walk through the history of each record."""

import json
from collections import defaultdict

import pytest

from syncbridge.operators.history import member_flow
from syncbridge.plans import mirror
from tests.compare import data_dir


def plain_flow(states):
    records, out = defaultdict(list), defaultdict(list)
    for row in states:
        stage = json.loads(row.properties).get("StageName")
        if isinstance(stage, str):
            records[row.id].append((row.version, stage, row.last_modified_date, row.valid_to, row.is_deleted))
    for own in records.values():
        stays = []
        for _, stage, time, valid_to, deleted in sorted(own, key=lambda state: state[0]):
            if not stays or stays[-1][0] != stage:
                stays.append((stage, time))
            if valid_to is None and not deleted:
                out[stage, None].append(None)
        for (stage, start), (after, end) in zip(stays, stays[1:]):
            out[stage, after].append((end - start).total_seconds() / 86_400 if start and end else None)
    flow = {}
    for key, days in out.items():
        known = [day for day in days if day is not None]
        flow[key] = (len(days), pytest.approx(sum(known) / len(known)) if known else None)
    return flow


def test_moves_equal_a_plain_walk(spark):
    folder = data_dir("sf0.01")
    states = mirror.mirror_history(spark, folder).where("entity = 'opportunity'")
    expected = plain_flow(states.collect())
    assert len(expected) > 5
    assert {(row[0], row[1]): (row.n, row.mean_days) for row in mirror.opportunity_stage_flow(spark, folder).collect()} == expected
    # The same in chunks of two states, so that most moves cross one.
    assert {(row[0], row[1]): (row.n, row.mean_days) for row in member_flow(states, "StageName", 2).collect()} == expected
