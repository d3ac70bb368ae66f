"""A plain-Python parser of landed CSV lines, written from the ingest rules, to test the Spark parse."""

from __future__ import annotations

import re

COLUMNS = [
    ("TransactionID", "bigint"), ("TransactionDT", "bigint"), ("TransactionAmt", "double"),
    ("ProductCD", "string"), ("card1", "bigint"), ("card2", "double"), ("card3", "double"),
    ("card4", "string"), ("card5", "double"), ("card6", "string"), ("addr1", "double"),
    ("addr2", "double"), ("dist1", "double"), ("dist2", "double"), ("P_emaildomain", "string"),
    ("R_emaildomain", "string"), ("C1", "double"), ("C2", "double"), ("D1", "double"),
    ("M1", "string"), ("M2", "string"), ("M3", "string"),
]
NULLS = {"", "nan", "n/a", "null", "-"}


def tidy(line: str) -> str:
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(line: str) -> list[str]:
    """Split on commas outside double quotes, paired from the left, and drop the quotes."""
    fields, quoted = [""], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += ch
    return fields


def number_text(s: str):
    s = s.strip(" \t")
    if s.lower() in NULLS:
        return None
    if re.fullmatch(r"[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?", s):
        s = s.replace(",", "")
    return s


def to_double(s: str):
    s = number_text(s)
    if s is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def to_long(s: str):
    s = number_text(s)
    if s is None:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", s):
        return int(s)
    m = re.fullmatch(r"([+-]?[0-9]+)\.0*", s)
    return int(m.group(1)) if m else None


def to_text(s: str):
    s = s.strip(" \t")
    return s or None


def parse(lines: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """(good rows, quarantined (file, line_no)) from dicts with file_name, line_no, line, received_at."""
    by_file: dict[str, list[dict]] = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    good, bad = [], []
    for name, rows in by_file.items():
        nonblank = [r for r in rows if tidy(r["line"]).strip() != ""]
        header = min(r["line_no"] for r in nonblank) if nonblank else None
        for r in nonblank:
            if r["line_no"] == header:
                continue
            fields = split(tidy(r["line"]))
            if len(fields) != len(COLUMNS):
                bad.append((name, r["line_no"]))
                continue
            values = []
            for f, (_, kind) in zip(fields, COLUMNS):
                values.append(to_long(f) if kind == "bigint" else to_double(f) if kind == "double" else to_text(f))
            if values[0] is None or values[1] is None:
                bad.append((name, r["line_no"]))
                continue
            good.append(tuple(values) + (name, r["line_no"], r["received_at"]))
    return good, bad
