"""Plain-Python versions of the rules, used as brute-force checks on small tables."""

import json
import os
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq

SEOUL = timezone(timedelta(hours=9))


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def parse(text):
    """(True, value) when text is exactly one JSON value, else (False, None)."""
    if text is None or text == "":
        return False, None
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def envelope(value):
    if isinstance(value, dict) and len(value) == 1 and isinstance(next(iter(value.values())), list):
        return next(iter(value.values()))
    if isinstance(value, list):
        return value
    return [value]


def seoul_midnight(ts):
    return ts.astimezone(SEOUL).strftime("%Y-%m-%d") + "T00:00+09:00"


def decode(value):
    """(run_id, entity_id, request_date, dataset) or None for an undecodable message."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    ok, obj = parse(text)
    if not ok or not isinstance(obj, dict):
        return None
    fields = [obj.get(k) for k in ("run_id", "character_name", "date", "data_nm")]
    if not all(isinstance(f, str) for f in fields):
        return None
    d = fields[2]
    if len(d) != 10 or d[4] != "-" or d[7] != "-":
        return None
    try:
        day = datetime.strptime(d, "%Y-%m-%d").date()
    except ValueError:
        return None
    return fields[0], fields[1], day, fields[3]


def parse_bound(text):
    parts = text.split("-")
    if len(parts) != 3 or len(parts[0]) != 4 or not all(p.isascii() and p.isdigit() for p in parts):
        return None
    if not (1 <= len(parts[1]) <= 2 and 1 <= len(parts[2]) <= 2):
        return None
    try:
        return date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None


def plan(params, roster, catalogue):
    """Request rows (run_id, name, entity_id, day, dataset) of all valid triggers, repeats kept."""
    ids = {}
    for r in roster:
        if r["ocid"] is not None:
            ids.setdefault(r["character_name"], set()).add(r["ocid"])
    default = [c["dataset"] for c in catalogue if c["family"] == "backfill"]
    out = []
    for p in params:
        today = p["logical_date"]
        f = p["from_date"] or today.isoformat()
        t = p["to_date"] or today.isoformat()
        fd, td = parse_bound(f), parse_bound(t)
        if fd is None or td is None or fd > td or td > today:
            continue
        datasets = p["data_nm"].split(",") if p["data_nm"] else default
        for name in p["character_name"].split(","):
            if name not in ids:
                continue
            eid = min(ids[name])
            d = fd
            while d <= td:
                for ds in datasets:
                    out.append((p["run_id"], name, eid, d, ds))
                d += timedelta(days=1)
    return out
