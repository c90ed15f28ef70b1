"""Headed CSV export text parsed into typed raw rows, with malformed lines quarantined.

The export is read as lines (``file_name, line_no, line``); every step is a
built-in column expression, so parsing runs inside whole-stage code
generation and scales with the number of lines.  A record never spans
lines.  Fields are comma-separated; a double-quoted field may hold commas,
and ``""`` inside it is one quote.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.schema import RAW_COLUMNS, RAW_FIELDS

# Field texts read as missing in every column.
NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "None", "null"]

# Texts of a boolean field.
TRUE_TOKENS = ["True", "true", "TRUE"]
FALSE_TOKENS = ["False", "false", "FALSE"]

# The export's header: an unnamed row-number column, then the named columns.
HEADER = "," + ",".join(RAW_COLUMNS[1:])

# Possessive runs: the matcher keeps no state per character, so fields may have any length.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_LINE = r"^(," + _FIELD + r")+$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


class CsvScan(NamedTuple):
    """Result of a scan: parsed rows and quarantined lines."""

    rows: DataFrame
    quarantine: DataFrame


def clean_line(line: str | Column = "line") -> Column:
    """Line text without a leading byte-order mark and trailing carriage returns."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r+$", "")


def _convert(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for one field; ``ok`` is false when a present text does not fit ``dtype``."""
    if isinstance(dtype, T.LongType):
        value = F.when(text.rlike(_INTEGER), text.try_cast("long"))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    elif isinstance(dtype, T.BooleanType):
        value = F.when(text.isin(*TRUE_TOKENS), F.lit(True)).when(text.isin(*FALSE_TOKENS), F.lit(False))
    else:
        value = text
    return value, text.isNull() | value.isNotNull()


def parse_csv_lines(lines: DataFrame, fields=RAW_FIELDS, header: str = HEADER) -> CsvScan:
    """Parse export lines into typed rows of ``fields``; quarantine lines that do not parse.

    Line 0 of each file, blank lines and repeated header lines give no row.  A
    field that is empty or one of ``NULL_TOKENS`` is NULL.  A line is
    malformed when its quotes do not close, it has a field count other than
    ``len(fields)``, or a present field does not convert to its column's type
    (integers for long columns, decimal or exponent numbers for doubles,
    True/False for booleans).  Quarantined lines keep ``file_name``,
    ``line_no`` and the original text, with a reason.
    """
    base = lines.select("file_name", "line_no", "line", clean_line("line").alias("text"))
    data = base.where(
        (F.col("line_no") != 0) & (F.trim(F.col("text")) != "") & (F.col("text") != F.lit(header))
    )
    framed = F.concat(F.lit(","), F.col("text"))
    tokens = F.regexp_extract_all(framed, F.lit("," + _FIELD), 1)
    def field_text(t: Column) -> Column:
        unquoted = F.when(t.startswith('"'), F.regexp_replace(F.regexp_replace(t, '^"|"$', ""), '""', '"')).otherwise(t)
        return F.when(~unquoted.isin(*NULL_TOKENS), unquoted)

    split = data.select(
        "file_name",
        "line_no",
        "line",
        framed.rlike(_LINE).alias("well_formed"),
        tokens.alias("tokens"),
    ).select("file_name", "line_no", "line", "well_formed", "tokens", F.transform("tokens", field_text).alias("texts"))
    n = len(fields)
    names = [name for name, _ in fields]
    # Three projections: field texts, typed values, then the checks.  Each
    # conversion is computed once and the generated code stays small.
    texts = split.select(
        "file_name", "line_no", "line", "well_formed", F.size("tokens").alias("n_fields"),
        *[F.get(F.col("texts"), i).alias(f"t{i}") for i in range(n)],
    )
    typed = texts.select(
        "file_name", "line_no", "line", "well_formed", "n_fields",
        *[F.col(f"t{i}") for i in range(n)],
        *[_convert(F.col(f"t{i}"), dtype)[0].alias(name) for i, (name, dtype) in enumerate(fields)],
    )
    types_ok = F.lit(True)
    for i, name in enumerate(names):
        types_ok = types_ok & (F.col(f"t{i}").isNull() | F.col(f"`{name}`").isNotNull())
    shape_ok = F.col("well_formed") & (F.col("n_fields") == n)
    checked = typed.select(
        "file_name",
        "line_no",
        "line",
        F.when(~F.col("well_formed"), F.lit("unbalanced quotes"))
        .when(F.col("n_fields") != n, F.concat(F.lit("expected %d fields, found " % n), F.col("n_fields").cast("string")))
        .when(~types_ok, F.lit("field does not fit its type"))
        .alias("reason"),
        *[F.when(shape_ok, F.col(f"`{name}`")).alias(name) for name in names],
    )
    # The checked row is emitted by a one-row generator.  Filters on its
    # columns then run on the computed values; pushed through plain
    # projections they would be rewritten into the parsing expressions and
    # parse every line again inside the filter.
    checked = checked.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in checked.columns]))))
    rows = checked.where(F.col("reason").isNull()).select("file_name", "line_no", *[name for name, _ in fields])
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return CsvScan(rows, quarantine)
