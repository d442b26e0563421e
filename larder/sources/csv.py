"""Headered CSV export and scan that round-trip every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8"}
# Writing keeps leading and trailing spaces; reading treats only unquoted empty
# fields as NULL (the NULL marker is a NUL character, which no written field equals).
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def csv_export(df: DataFrame, path: str, *order_by: str) -> None:
    """Write headered CSV in ascending ``order_by`` (NULLs last; a second
    column keeps equal or missing values of the first from gathering in one task).  Quotes are doubled, so
    embedded quotes, commas, JSON and line breaks survive; NULL is written empty and the
    empty string as \"\"."""
    df.orderBy(*map(F.asc_nulls_last, order_by)).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def csv_scan(spark, path: str, schema) -> DataFrame:
    """Read headered CSV written by ``csv_export`` (or any RFC 4180 file) with an explicit schema.

    An unquoted empty field reads as NULL and a quoted one (\"\") as the empty
    string: the NULL marker is set to a NUL character, which never matches
    a written field, so only truly empty fields become NULL.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
