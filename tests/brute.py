"""A plain-Python rendering of the cleaning stage, row by row, used as the brute-force reference.

It follows the stage's rules literally with Python's own string, Unicode
and date functions, so it also checks the Spark expressions that stand in
for them (Unicode trimming, accent folding, number and date shapes).
"""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata

import pandas as pd

from enrollmart.schema import (
    DATA_COLUMNS, DATE_COLUMNS, DOUBLE_COLUMNS, INT_COLUMNS, LABEL_COLUMNS, NA_TOKENS, STATIC_COLUMNS, TEXT_COLUMNS,
)

NUMBER = re.compile(r"[ \t]*[+-]?[0-9]+(\.[0-9]+)?[ \t]*")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")
SENTINEL = dt.date(3999, 12, 31)


def na(v):
    return None if v is None or v in NA_TOKENS else v


def to_double(v):
    return float(v.strip(" \t")) if v is not None and NUMBER.fullmatch(v) else None


def to_int(v):
    d = to_double(v)
    return math.trunc(d) if d is not None and abs(d) < 2**31 else None


def to_day(v):
    if v is None or not DAY.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v[:10])
    except ValueError:
        return None


def typed_rows(raw: pd.DataFrame) -> pd.DataFrame:
    out = []
    for rec in raw.to_dict("records"):
        row = {"src_row": int(rec["src_row"])}
        bad_date = False
        for c in DATA_COLUMNS:
            v = na(rec[c])
            if c in INT_COLUMNS:
                v = to_int(v)
            elif c in DOUBLE_COLUMNS:
                v = to_double(v)
            elif c in DATE_COLUMNS:
                parsed = to_day(v)
                bad_date |= v is not None and parsed is None
                v = parsed
            row[c] = v
        row["reject_reason"] = "missing id" if row["student_id"] is None else ("bad date" if bad_date else None)
        out.append(row)
    return pd.DataFrame(out)


def norm_address(v):
    if v is None:
        return None
    s = v.strip().lower().replace("ñ", "n")
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if unicodedata.category(ch) != "Mn")


def norm_text(v):
    s = norm_address(v)
    return None if s is None else re.sub(r"[^a-z0-9\s]", "", s)


def standardize(raw: pd.DataFrame) -> pd.DataFrame:
    typed = typed_rows(raw)
    kept = typed[typed["reject_reason"].isna()].drop(columns=["reject_reason"]).copy()
    kept = kept.astype(object).where(kept.notna(), None)
    rows = kept.sort_values("src_row").to_dict("records")
    for r in rows:
        p = r["phone"]
        if p is not None:
            p = re.sub(r"\.0\Z", "", p)
            r["phone"] = None if p == "nan" else p
        if r["age"] is not None and not 14 <= r["age"] <= 60:
            r["age"] = None
        if r["fee"] is not None and not r["fee"] > 0:
            r["fee"] = None
    groups: dict[str, list[dict]] = {}
    for r in rows:
        groups.setdefault(r["student_id"], []).append(r)
    for members in groups.values():
        for c in STATIC_COLUMNS:
            last = None
            for r in members:
                if r[c] is None:
                    r[c] = last
                else:
                    last = r[c]
            first = next((r[c] for r in members if r[c] is not None), None)
            for r in members:
                if r[c] is None:
                    r[c] = first
    best: dict[tuple, dict] = {}
    for r in rows:
        r["_score"] = sum(r[c] is not None for c in DATA_COLUMNS)
        key = (r["student_id"], r["semester"])
        cur = best.get(key)
        if cur is None or (r["_score"], -r["src_row"]) > (cur["_score"], -cur["src_row"]):
            best[key] = r
    out = []
    for r in best.values():
        row = {"src_row": r["src_row"]}
        for c in DATA_COLUMNS:
            v = r[c]
            if c in LABEL_COLUMNS:
                v = norm_text(v)
            elif c == "address":
                v = norm_address(v)
            if c in TEXT_COLUMNS:
                v = "sin definir" if v is None or v == "" else v
            elif c in DATE_COLUMNS:
                v = SENTINEL if v is None else v
            elif c in INT_COLUMNS:
                v = -1 if v is None else int(v)
            elif c in DOUBLE_COLUMNS:
                v = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
            row[c] = v
        out.append(row)
    return pd.DataFrame(out, columns=["src_row", *DATA_COLUMNS])
