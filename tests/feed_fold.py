"""A sequential, pure-Python application of the change feed: the expected result for replays.

It applies one request at a time exactly as the rules read, with no
vectorisation or clever shortcuts, so the Spark replay can be checked against it.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ENTITIES = {"account", "contact", "opportunity", "task"}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$")


def parse_instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return "bad"
    m = re.match(r"^(.*?)(\.\d+)?(Z|[+-]\d{2}:?\d{2})$", text)
    base, frac, off = m.group(1), m.group(2) or "", m.group(3)
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return "bad"
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    t = t.replace(microsecond=micros)
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        hh, mm = int(off[1:3]), int(off[-2:])
        t = t - sign * dt.timedelta(hours=hh, minutes=mm)
    return t


def flag(value):
    if isinstance(value, bool):
        return value
    if value in ("true", "false"):
        return value == "true"
    return "bad"


def check(entity, method, body):
    if entity not in ENTITIES or method not in ("POST", "DELETE"):
        return "unknown_entity", None
    try:
        arr = json.loads(body)
    except ValueError:
        return "not_json", None
    if not isinstance(arr, list):
        return "not_array", None
    if method == "DELETE":
        return (("bad_element", None) if any(not isinstance(e, str) for e in arr) else (None, arr))
    if any(not isinstance(e, dict) for e in arr):
        return "bad_element", None
    ids = [e.get("Id") for e in arr]
    if any(not isinstance(i, str) or i == "" for i in ids):
        return "missing_id", None
    if len(set(ids)) < len(ids):
        return "duplicate_id", None
    for e in arr:
        for name in ("CreatedDate", "LastModifiedDate"):
            if e.get(name) is not None and parse_instant(e[name]) == "bad":
                return "bad_time", None
    for e in arr:
        if e.get("IsDeleted") is not None and flag(e["IsDeleted"]) == "bad":
            return "bad_flag", None
    return None, arr


def fold(stored_rows, feed_rows, include_deletes=True):
    """Apply ``feed_rows`` (dicts with batch_seq, entity, method, body) to the mirror.

    Returns (mirror, events): mirror maps (entity, id) to a dict of the five
    columns (properties as a dict); events lists (batch_seq, pos, entity, id,
    op) with op in insert, update, stale, delete.
    """
    mirror = {}
    for r in stored_rows:
        props = json.loads(r["properties"])
        mirror[(r["entity"], r["id"])] = dict(created_date=r["created_date"], last_modified_date=r["last_modified_date"],
                                              is_deleted=r["is_deleted"], properties=props)
    events = []
    for b in sorted(feed_rows, key=lambda r: r["batch_seq"]):
        reason, arr = check(b["entity"], b["method"], b["body"])
        if reason is not None:
            continue
        e = b["entity"]
        if b["method"] == "DELETE":
            if not include_deletes:
                continue
            for pos, rid in enumerate(arr):
                row = mirror.get((e, rid))
                if row is not None:
                    row["is_deleted"] = True
                    events.append((b["batch_seq"], pos, e, rid, "delete", row["last_modified_date"]))
            continue
        for pos, rec in enumerate(arr):
            key = (e, rec["Id"])
            created = parse_instant(rec["CreatedDate"]) if rec.get("CreatedDate") is not None else None
            modified = parse_instant(rec["LastModifiedDate"]) if rec.get("LastModifiedDate") is not None else None
            deleted = flag(rec["IsDeleted"]) if rec.get("IsDeleted") is not None else None
            row = mirror.get(key)
            if row is None:
                mirror[key] = dict(created_date=created, last_modified_date=modified, is_deleted=deleted,
                                   properties=dict(rec))
                events.append((b["batch_seq"], pos, e, rec["Id"], "insert", modified))
            elif modified is not None and row["last_modified_date"] is not None and modified >= row["last_modified_date"]:
                row.update(created_date=created, last_modified_date=modified, is_deleted=deleted)
                row["properties"] = {**row["properties"], **rec}
                events.append((b["batch_seq"], pos, e, rec["Id"], "update", modified))
            else:
                events.append((b["batch_seq"], pos, e, rec["Id"], "stale", modified))
    return mirror, events
