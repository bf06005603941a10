"""A plain-Python statement of the landing-line rules, used to check the Spark parser."""

from __future__ import annotations

import datetime as dt
import json
import math
import re


class Number(str):
    """A JSON number as it is written in the line."""


FIELDS = ["ID", "TIMESTAMP", "AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10", "SPEED", "TORQUE"]
_NUM = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$|^\s*(NaN|[+-]?Infinity)\s*$")
_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, str) and _NUM.match(v):
        return float(v.strip())
    return None


def _timestamp(v):
    if not isinstance(v, str) or isinstance(v, Number):
        return None
    m = _TS.match(v.strip())
    if not m:
        return None
    text = v.strip().replace(" ", "T").replace("Z", "+00:00")
    t = dt.datetime.fromisoformat(text)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _text(v):
    if isinstance(v, str):
        return v
    if v is None:
        return None
    return json.dumps(v, separators=(",", ":"))


def parse(line: str, extras=()):
    """Returns None for a blank line, else (fields dict, extras dict, rescued dict or None)."""
    if not line.strip():
        return None
    try:
        obj = json.loads(line.strip(), object_pairs_hook=list, parse_int=Number, parse_float=Number)
    except ValueError:
        obj = None
    if not isinstance(obj, list):
        return {f: None for f in FIELDS}, {e: None for e in extras}, {"_raw": line}
    pairs = obj
    fields, rescued, extra_vals = {}, {}, {e: None for e in extras}
    lower_fields = {f.lower(): f for f in FIELDS}
    lower_extras = {e.lower(): e for e in extras}
    for k, v in pairs:
        lk = k.lower()
        if lk in lower_fields:
            f = lower_fields[lk]
            if f == "TIMESTAMP":
                parsed = _timestamp(v)
            else:
                parsed = _number(v)
            ok = v is None or parsed is not None
            if f not in fields:
                fields[f] = parsed if ok else None
            if not ok:
                rescued[k] = _text(v)
        elif lk in lower_extras:
            if extra_vals[lower_extras[lk]] is None:
                extra_vals[lower_extras[lk]] = _text(v)
        else:
            rescued[k] = _text(v)
    for f in FIELDS:
        fields.setdefault(f, None)
    return fields, extra_vals, (dict(sorted(rescued.items())) if rescued else None)


def same_number(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=0)
