"""A plain-Python statement of the feed rules, used to check the Spark jobs
on small tables: every line is parsed with the standard json module and
reduced with dictionaries."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
DOUBLE_FIELDS = ("speed", "speedKMH")
LONG_FIELDS = ("severity", "level", "length", "roadType", "delay", "updateMillis", "pubMillis")
TEXT_FIELDS = ("uuid", "city", "endNode")


def is_blank(text: str) -> bool:
    return text.strip(" \t\r\n\f\v") == ""


def parse_object(text: str):
    def constant(name):
        if name != "NaN":
            raise ValueError(name)
        return math.nan

    try:
        value = json.loads(text, parse_constant=constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_time(value):
    if not isinstance(value, str) or not TIME_RE.match(value):
        return None
    try:
        return dt.datetime.fromisoformat(value.replace("T", " "))
    except ValueError:
        return None


def as_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"[-+.0-9eE ]+|NaN", v):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def as_long(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


def as_text(v):
    return v if isinstance(v, str) else None


def as_identifier(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return as_text(v)


def valid_lines(files, lines, min_bytes=50):
    """files: {path: size}; lines: [(path, line_no, text)] -> kept lines."""
    bad = {p for p, _, t in lines if p.endswith(".json") and not is_blank(t) and parse_object(t) is None}
    keep = {p for p, s in files.items() if p.endswith(".json") and s >= min_bytes and p not in bad}
    return [(p, n, t) for p, n, t in lines if p in keep and not is_blank(t)]


def observations(valid):
    rows = []
    for path, line_no, text in valid:
        obj = parse_object(text)
        t = parse_time(obj.get("tiempo "))
        jams = obj.get("jams")
        if not isinstance(jams, list):
            continue
        for pos, jam in enumerate(jams):
            jam = jam if isinstance(jam, dict) else {}
            row = {"path": path, "line_no": line_no, "jam_pos": pos, "tiempo": t}
            for k in TEXT_FIELDS:
                row[k] = as_identifier(jam.get(k)) if k == "uuid" else as_text(jam.get(k))
            for k in DOUBLE_FIELDS:
                row[k] = as_double(jam.get(k))
            for k in LONG_FIELDS:
                row[k] = as_long(jam.get(k))
            line = jam.get("line")
            pts = line if isinstance(line, list) and line else None
            first = pts[0] if pts else {}
            last = pts[-1] if pts else {}
            first = first if isinstance(first, dict) else {}
            last = last if isinstance(last, dict) else {}
            row.update(x1=as_double(first.get("x")), y1=as_double(first.get("y")),
                       x2=as_double(last.get("x")), y2=as_double(last.get("y")))
            rows.append(row)
    return rows


def lifetimes(obs):
    out = {}
    for r in obs:
        u = r["uuid"]
        if u is None:
            continue
        key = (r["tiempo"] is None, r["tiempo"] or dt.datetime.min, r["path"], r["line_no"], r["jam_pos"])
        cur = out.get(u)
        if cur is None:
            out[u] = {"key": key, "row": r, "tmin": r["tiempo"], "tmax": r["tiempo"]}
            continue
        if key < cur["key"]:
            cur["key"], cur["row"] = key, r
        t = r["tiempo"]
        if t is not None:
            cur["tmin"] = t if cur["tmin"] is None else min(cur["tmin"], t)
            cur["tmax"] = t if cur["tmax"] is None else max(cur["tmax"], t)
    result = {}
    for u, v in out.items():
        row = dict(v["row"])
        row["tiempo_min"], row["tiempo_max"] = v["tmin"], v["tmax"]
        result[u] = row
    return result


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
