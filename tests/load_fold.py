"""Storefront loads applied one request at a time in plain Python: the expected result for upserts."""

from __future__ import annotations

import decimal
import json
import re

from tests.feed_fold import parse_instant

NUMBER_TEXT = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
BAD = object()

KEYS = {"customer": ("shop", "email"), "products": ("shop", "sku"), "orders": ("shop", "shopify_id")}


def _number(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return decimal.Decimal(str(value)) if isinstance(value, float) else decimal.Decimal(value)
    if isinstance(value, str) and NUMBER_TEXT.match(value):
        return decimal.Decimal(value.strip())
    return None


def convert(value, kind):
    """Convert one JSON value to the column kind; None for JSON null, BAD when it cannot."""
    if value is None:
        return None
    name = kind[0]
    if name == "string":
        if isinstance(value, str):
            return value
        if isinstance(value, bool):
            return "true" if value else "false"
        if isinstance(value, (int, float)):
            return value  # compared as a number
        return BAD
    if name in ("int", "bigint"):
        d = _number(value)
        if d is None or d != d.to_integral_value():
            return BAD
        limit = 2 ** 31 if name == "int" else 2 ** 63
        return int(d) if -limit <= int(d) < limit else BAD
    if name == "decimal":
        d = _number(value)
        if d is None:
            return BAD
        q = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return q if len(q.as_tuple().digits) <= kind[1] else BAD
    if name == "timestamp":
        t = parse_instant(value)
        return BAD if t == "bad" else t
    if name == "boolean":
        return value if isinstance(value, bool) else BAD
    if name == "array":
        if not isinstance(value, list):
            return BAD
        out = [convert(v, kind[1]) for v in value]
        return BAD if any(v is BAD for v in out) else out
    if name == "struct":
        if not isinstance(value, dict):
            return BAD
        out = {f: convert(value.get(f), k) for f, k in kind[1]}
        return BAD if any(v is BAD for v in out.values()) else out
    raise ValueError(kind)


def check(entity, body, columns):
    """(reason, rows) for one request; ``columns`` maps column name to kind."""
    try:
        v = json.loads(body)
    except ValueError:
        return "not_json", None
    if entity == "customer":
        if not isinstance(v, dict):
            return "wrong_shape", None
        elems = [v]
    else:
        if not isinstance(v, list) or any(not isinstance(e, dict) for e in v):
            return "wrong_shape", None
        elems = v
    rows = []
    for e in elems:
        row = {c: convert(e.get(c), k) for c, k in columns.items()}
        if any(x is BAD for x in row.values()):
            return "bad_value", None
        rows.append(row)
    if entity != "customer":
        keys = [tuple(r[k] for k in KEYS[entity]) for r in rows]
        keys = [k for k in keys if None not in k]
        if len(set(keys)) < len(keys):
            return "duplicate_key", None
    return None, rows


def fold(entity, table_rows, requests, columns):
    """Apply accepted requests in order. Returns (final rows, outcomes per batch_seq)."""
    key_cols = KEYS[entity]
    rows = [dict(r) for r in table_rows]
    next_id = max(r["heroku_id"] for r in rows) + 1
    outcomes = {}
    for req in sorted(requests, key=lambda r: r["batch_seq"]):
        if req["entity"] != entity:
            continue
        reason, loaded = check(entity, req["body"], columns)
        if reason is not None:
            continue
        n_ins = n_over = 0
        for load in loaded:
            key = tuple(load[k] for k in key_cols)
            hits = [] if None in key else [r for r in rows if tuple(r[k] for k in key_cols) == key]
            if hits:
                for r in hits:
                    r.update({c: v for c, v in load.items() if c != "heroku_id"})
                    r["_load_seq"] = req["batch_seq"]
                n_over += len(hits)
            else:
                new = {c: v for c, v in load.items()}
                new["heroku_id"] = next_id
                new["_load_seq"] = req["batch_seq"]
                next_id += 1
                rows.append(new)
                n_ins += 1
        outcomes[req["batch_seq"]] = (len(loaded), n_ins, n_over)
    return rows, outcomes
