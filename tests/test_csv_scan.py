"""CSV export parsing compared with a character-by-character parser written by hand."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from trackscope.schema import RAW_FIELDS
from trackscope.sources.csv_lines import HEADER, parse_csv_lines

NULLS = {"", "NA", "N/A", "NaN", "nan", "None", "null"}


def hand_split(text: str):
    """Split one line; None when a quote does not close or stray text follows a closing quote."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append(("q", "".join(buf)))
            if j < n and text[j] != ",":
                return None
            i = j
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append(("u", text[i:j]))
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(("u", ""))
            return fields


def hand_row(text: str):
    parts = hand_split(text)
    if parts is None or len(parts) != len(RAW_FIELDS):
        return None
    out = []
    for (kind, raw), (name, dtype) in zip(parts, RAW_FIELDS):
        if kind == "u" and raw.startswith('"'):
            return None
        if raw in NULLS:
            out.append(None)
            continue
        t = dtype.simpleString()
        if t == "bigint":
            if not re.fullmatch(r"[+-]?[0-9]+", raw):
                return None
            out.append(int(raw))
        elif t == "double":
            if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", raw):
                return None
            out.append(float(raw))
        elif t == "boolean":
            if raw not in ("True", "False", "true", "false", "TRUE", "FALSE"):
                return None
            out.append(raw.lower() == "true")
        else:
            out.append(raw)
    return out


def hand_scan(lines):
    rows, bad = {}, set()
    for file_name, line_no, line in lines:
        text = line.lstrip("﻿").rstrip("\r")
        if line_no == 0 or text.strip() == "" or text == HEADER:
            continue
        row = hand_row(text)
        if row is None:
            bad.add((file_name, line_no))
        else:
            rows[(file_name, line_no)] = row
    return rows, bad


def _check(spark, folder):
    table = pq.read_table(folder + "/track_csv_lines.parquet").to_pylist()
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in table]
    exp_rows, exp_bad = hand_scan(lines)
    scan = parse_csv_lines(spark.read.parquet(folder + "/track_csv_lines.parquet"))
    got = {(r["file_name"], r["line_no"]): list(r)[2:] for r in scan.rows.collect()}
    got_bad = {(r["file_name"], r["line_no"]) for r in scan.quarantine.collect()}
    assert got_bad == exp_bad
    assert got.keys() == exp_rows.keys()
    for k, row in exp_rows.items():
        assert got[k] == row, k


def test_scan_matches_reference_parser(spark, mid_dir, odd_dir):
    _check(spark, mid_dir)
    _check(spark, odd_dir)


def test_edge_lines(spark):
    # Made-up lines for the test: quoting, NA tokens, a bad number, a short line.
    good = '0,a1,"x, ""y"" z",NA,None,5,1000,True,0.5,0.5,1,-5.0,1,0.1,0.1,0.1,0.1,0.1,120.0,4,pop,2020'
    lines = [
        ("f.csv", 0, HEADER),
        ("f.csv", 1, "﻿" + good + "\r"),
        ("f.csv", 2, ""),
        ("f.csv", 3, HEADER),
        ("f.csv", 4, good.replace("1000", "12a")),
        ("f.csv", 5, "1,b2,short"),
        ("f.csv", 6, good.replace('"x, ""y"" z"', '"unclosed')),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    scan = parse_csv_lines(df)
    rows = scan.rows.collect()
    assert len(rows) == 1
    assert rows[0]["artists"] == 'x, "y" z'
    assert rows[0]["album_name"] is None and rows[0]["track_name"] is None
    assert {r["line_no"] for r in scan.quarantine.collect()} == {4, 5, 6}
