"""Parsing CSV deliveries from the landing folder, line by line, with declared fields.

Input is a table of lines `(file, line_no, line)`; line 1 of each file is its header.
Fields bind by header name, so a delivery may list its columns in any order; a header
that is not exactly the expected names (in some order) invalidates every line of its
file. Parsing is built-in regular expressions on the JVM:

* a field is either quoted (`"..."`, a doubled quote standing for one quote) or an
  unquoted run without commas and quotes; a line that is not a comma-separated list of
  such fields, such as one with an unclosed quote, is invalid (a record never spans lines);
* a leading byte-order mark (on the header) and one trailing carriage return are removed;
* blank lines give no row;
* an empty unquoted field is NULL, a quoted empty field is the empty string.

Every other line gives exactly one row, valid or not; invalid rows carry NULL data
columns and a `reason`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]|"")*"|[^,"]*)'
LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*\z"
_FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,"]*)'
_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_BOM = "﻿"


@dataclass(frozen=True)
class Delivery:
    """One kind of delivery: its folder, header names and how each field is typed."""
    prefix: str
    fields: tuple[str, ...]
    kinds: tuple[str, ...]   # "id", "rating" or "text" per field


RATINGS = Delivery("landing/ratings/", ("userId", "movieId", "rating", "timestamp"), ("id", "id", "rating", "id"))
MOVIES = Delivery("landing/movies/", ("movieId", "title", "genres"), ("id", "text", "text"))
TAGS = Delivery("landing/tags/", ("userId", "movieId", "tag", "timestamp"), ("id", "id", "text", "id"))


def _strip_line(line: Column, line_no: Column) -> Column:
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when((line_no == 1) & no_cr.startswith(_BOM), no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def _fields(line: Column) -> Column:
    """The unquoted fields of a well-formed line: NULL for an empty unquoted field."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    ).otherwise(F.when(f != "", f)))


def _typed(value: Column, kind: str) -> tuple[Column, Column]:
    """(converted value, ok) for one field."""
    if kind == "id":
        trimmed = F.trim(value, F.lit(" "))
        ok = F.coalesce(trimmed.rlike(_DIGITS), F.lit(False))
        return trimmed.try_cast("bigint"), ok & trimmed.try_cast("bigint").isNotNull()
    if kind == "rating":
        trimmed = F.trim(value, F.lit(" "))
        empty = value.isNull() | (trimmed == "") | (trimmed == "NA")
        ok = empty | F.coalesce(trimmed.rlike(_DECIMAL), F.lit(False))
        return F.when(empty, F.lit(None).cast("double")).otherwise(trimmed.try_cast("double")), ok
    return value, F.lit(True)


def parse_delivery(lines: DataFrame, delivery: Delivery) -> DataFrame:
    """Typed rows of one delivery kind: file, line_no, fields..., valid, reason, line."""
    own = lines.where(F.col("file").startswith(delivery.prefix)).select(
        "file", "line_no", "line", _strip_line(F.col("line"), F.col("line_no")).alias("_text"))
    expected = F.array_sort(F.array(*[F.lit(f) for f in delivery.fields]))
    headers = own.where(F.col("line_no") == 1).select(
        "file",
        F.when(F.col("_text").rlike(LINE_PATTERN), _fields(F.col("_text"))).alias("_names"),
    ).select("file", "_names", F.coalesce(F.array_sort("_names") == expected, F.lit(False)).alias("_header_ok"))
    data = own.where((F.col("line_no") > 1) & ~F.col("_text").rlike(r"^\s*\z"))
    joined = data.join(headers, "file", "left").withColumn(
        "_well_formed", F.col("_text").rlike(LINE_PATTERN)).withColumn(
        "_values", F.when(F.col("_well_formed"), _fields(F.col("_text"))))
    n = len(delivery.fields)
    count_ok = F.coalesce(F.size("_values") == n, F.lit(False))
    converted, checks = [], []
    for name, kind in zip(delivery.fields, delivery.kinds):
        raw = F.element_at("_values", F.array_position("_names", F.lit(name)).cast("int"))
        value, ok = _typed(F.when(count_ok & F.col("_header_ok"), raw), kind)
        converted.append((name, value))
        checks.append((name, ok))
    reason = F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), "bad_header") \
        .when(~F.col("_well_formed"), "malformed_line") \
        .when(~count_ok, "wrong_field_count")
    for name, ok in checks:
        reason = reason.when(~ok, f"bad_{name}")
    staged = joined.select("file", "line_no", "line", reason.alias("reason"),
                           *[value.alias(name) for name, value in converted])
    valid = F.col("reason").isNull()
    return staged.select(
        "file", "line_no",
        *[F.when(valid, F.col(name)).alias(name) for name in delivery.fields],
        valid.alias("valid"), "reason", "line")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    return parse_delivery(lines, RATINGS).withColumn("rating", F.col("rating").cast("double"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    return parse_delivery(lines, MOVIES)


def parse_tag_lines(lines: DataFrame) -> DataFrame:
    return parse_delivery(lines, TAGS)


def write_ingested(parsed: DataFrame, path: str) -> tuple[str, str]:
    """Append valid rows to `<path>/status=valid` and invalid lines with their reason
    to `<path>/status=quarantine` in one pass; returns both paths."""
    (parsed.withColumn("status", F.when(F.col("valid"), "valid").otherwise("quarantine"))
     .write.mode("append").partitionBy("status").parquet(path))
    return f"{path}/status=valid", f"{path}/status=quarantine"


def append_valid_rows(parsed: DataFrame, table_path: str, fields: tuple[str, ...]) -> None:
    """Append the valid rows' data columns to an existing (or new) Parquet table."""
    parsed.where(F.col("valid")).select(*fields).write.mode("append").parquet(table_path)
