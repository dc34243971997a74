"""Plain-Python reference parsers, used to check the Spark decoders row by row."""

import collections
import csv
import json
import math
import re

MONEY = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
REQUIRED = ["step", *MONEY, "timestamp", "transaction_id"]


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def decode_message(value):
    """(reject_reason, fields) for one topic payload, using Python's json module."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    if any(obj.get(f) is None for f in REQUIRED):
        return "missing_field", None
    if not (_is_int(obj["step"]) and -2**31 <= obj["step"] < 2**31):
        return "bad_type", None
    if not (_is_int(obj["timestamp"]) and -2**63 <= obj["timestamp"] < 2**63):
        return "bad_type", None
    if not isinstance(obj["transaction_id"], str):
        return "bad_type", None
    if any(isinstance(obj[f], bool) or not isinstance(obj[f], (int, float)) for f in MONEY):
        return "bad_type", None
    if any(not math.isfinite(float(obj[f])) for f in MONEY):
        return "not_finite", None
    kind = obj.get("type")
    return None, (obj["step"], kind if isinstance(kind, str) else None, *[float(obj[f]) for f in MONEY],
                  obj["timestamp"], obj["transaction_id"])


NULL_TOKENS = {"", "NA", "NULL", "nan", "NaN", "null", "N/A", "None"}
COLUMNS = [("step", "i"), ("type", "s"), ("amount", "d"), ("nameOrig", "s"), ("oldbalanceOrg", "d"),
           ("newbalanceOrig", "d"), ("nameDest", "s"), ("oldbalanceDest", "d"), ("newbalanceDest", "d"),
           ("isFraud", "i"), ("isFlaggedFraud", "i")]
_WHOLE = re.compile(r"[+-]?[0-9]+\Z")
_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def parse_uploads(rows):
    """{line_id: (reject_reason, values)} for upload lines, using Python's csv module."""
    by_file = collections.defaultdict(list)
    for r in rows:
        by_file[r["file_name"]].append(r)
    out = {}
    for lines in by_file.values():
        lines.sort(key=lambda r: r["line_no"])

        def strip(t):
            return t[:-1] if t.endswith("\r") else t

        header = strip(lines[0]["line"]).removeprefix("﻿")
        names = next(csv.reader([header]))
        for r in lines[1:]:
            text = strip(r["line"])
            if text == "" or text.removeprefix("﻿") == header:
                continue
            cells = next(csv.reader([text]))
            if len(cells) != len(names):
                out[r["line_id"]] = ("field_count", None)
                continue
            values, bad = [], False
            for name, kind in COLUMNS:
                v = cells[names.index(name)] if name in names else None
                v = None if v in NULL_TOKENS else v
                if v is not None and kind == "i":
                    if _WHOLE.match(v) and -2**31 <= int(v) < 2**31:
                        v = int(v)
                    else:
                        bad = True
                elif v is not None and kind == "d":
                    if _DECIMAL.match(v):
                        v = float(v)
                    else:
                        bad = True
                values.append(v)
            out[r["line_id"]] = ("bad_value", None) if bad else (None, tuple(values))
    return out
