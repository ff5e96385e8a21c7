"""Plain-Python restatements of the loading rules, used as references in tests."""

from __future__ import annotations

import json
import re
from collections import Counter

FIELDS = ["region", "_region_id", "_description", "current_speed", "_last_updt",
          "_west", "_east", "_south", "_north"]
INTEGER = re.compile(r"^[+-]?[0-9]+\Z")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\Z")


def parse_array(payload: bytes):
    """The elements of a strict JSON array payload, or None."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return None
    core = text.strip(" \t\n\r")
    if not (core.startswith("[") and core.endswith("]")):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def record_ok(e) -> bool:
    if not isinstance(e, dict):
        return False
    if not all(isinstance(e.get(k), str) for k in FIELDS):
        return False
    return bool(INTEGER.match(e["_region_id"])) and bool(DECIMAL.match(e["current_speed"]))


def main_row(e) -> tuple:
    return (float(e["current_speed"]), int(e["_region_id"]), e["region"], e["_description"],
            e["_north"] + ", " + e["_west"], e["_south"] + ", " + e["_east"], e["_last_updt"])


def live_rows(payloads) -> Counter:
    out = Counter()
    for p in payloads:
        items = parse_array(p)
        for e in items or []:
            if record_ok(e):
                out[main_row(e)] += 1
    return out


def history_rows(lines) -> tuple[Counter, Counter]:
    """Accepted rows and rejected (file, line_no) keys of ``(file, line_no, line)`` rows."""
    def clean(s):
        if s.startswith("\ufeff"):
            s = s[1:]
        if s.endswith("\r"):
            s = s[:-1]
        return s

    delims = {}
    for f, n, line in lines:
        if n == 0:
            delims[f] = ";" if ";" in clean(line) else ","
    ok, bad = Counter(), Counter()
    for f, n, line in lines:
        text = clean(line)
        if n == 0 or text == "":
            continue
        parts = text.split(delims.get(f, ","))
        good = (len(parts) == 5 and parts[0] != "" and all(INTEGER.match(p) for p in parts[1:4])
                and DECIMAL.match(parts[4]))
        if good:
            ok[(parts[0], int(parts[1]), int(parts[2]), int(parts[3]), float(parts[4]))] += 1
        else:
            bad[(f, n)] += 1
    return ok, bad
