"""Delimited report files: ``;``-separated UTF-8 text with one header line.

Report files written by earlier runs have quirks the readers handle:

* the first file of a set may start with a byte-order mark, which is not part
  of the first column name;
* an empty field is a missing value;
* one file holds free-text messages with an unquoted ``;``, so its data lines
  have more fields than its header.  Reading such a file fails by default;
  ``ragged_tail=True`` keeps the rest of the line, separators included, in the
  last column.

Parsing runs on executors as column expressions (``split`` and casts).  Only
the header line is read on the driver, to name the columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, TimestampNTZType, TimestampType

SEPARATOR = ";"
BOM = "﻿"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Writer and reader options of the dialect: values holding the separator, a
# quote or a line break are quoted (quotes doubled); white space is kept.
DIALECT = {
    "sep": SEPARATOR,
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}
# An empty string is written quoted ("") and NULL as nothing, so the two stay apart.
WRITE_OPTIONS = {**DIALECT, "emptyValue": '""'}
# On reading, only an unquoted empty field is NULL (the marker below never occurs in text).
READ_OPTIONS = {**DIALECT, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def header_fields(header: str) -> list[str]:
    """Column names of a header line, without a leading byte-order mark."""
    return header.lstrip(BOM).rstrip("\r\n").split(SEPARATOR)


def _typed(field: Column, dtype: DataType) -> Column:
    """An empty field is NULL; otherwise the text is cast to the declared type (a bad value fails)."""
    value = F.when(field != "", field)
    if isinstance(dtype, TimestampNTZType):
        return F.to_timestamp_ntz(value, F.lit(TIMESTAMP_FORMAT))
    if isinstance(dtype, StringType):
        return value
    return value.cast(dtype)


def parse_lines(lines: DataFrame, names: list[str], schema: StructType, ragged_tail: bool = False,
                line_col: str = "line", source: str = "file") -> DataFrame:
    """Split data lines into the header's columns, typed by ``schema`` (unlisted columns stay text).

    Without ``ragged_tail`` a line whose field count differs from the header's
    raises an error when the result is computed.  With it, the first n − 1
    fields split on ``;`` and the last column takes the rest of the line.
    """
    n = len(names)
    types = {f.name: f.dataType for f in schema.fields}
    raw = F.col(line_col)
    fields = F.split(raw, SEPARATOR, n if ragged_tail else -1)
    message = F.concat(F.lit(f"{source}: malformed line, expected {n} fields: "), raw)
    checked = F.when(F.size(fields) == n, fields).otherwise(F.raise_error(message))
    parsed = lines.select(checked.alias("_fields"))
    return parsed.select(
        *[_typed(F.col("_fields")[i], types.get(name, StringType())).alias(name) for i, name in enumerate(names)]
    )


def parse_report_file(report_files: DataFrame, file_name: str, schema: StructType,
                      ragged_tail: bool = False, renamed: Mapping[str, str] | None = None) -> DataFrame:
    """Parse one file of a (file_name, line_no, line) table, line 1 being the header.

    A file with no lines is an error, not an empty result.  ``renamed`` maps header names to ours.
    """
    lines = report_files.where(F.col("file_name") == file_name).dropDuplicates(["file_name", "line_no"])
    header = lines.where(F.col("line_no") == 1).select("line").first()
    if header is None:
        raise ValueError(f"{file_name}: no lines")
    names = [(renamed or {}).get(name, name) for name in header_fields(header["line"])]
    data = lines.where(F.col("line_no") > 1)
    return parse_lines(data, names, schema, ragged_tail, source=file_name)


def read_delimited(spark: SparkSession, path: str, schema: StructType, ragged_tail: bool = False,
                   on_error: str = "raise") -> DataFrame:
    """Read a delimited file or folder of part files with a declared schema.

    ``on_error="empty"`` returns an empty table when the path cannot be read at
    planning time (missing or empty); malformed rows still fail when computed.
    Plain files are read by Spark's CSV reader in fail-fast mode (quoted values
    may hold the separator or line breaks); ``ragged_tail`` files are read as
    text and split.
    """
    try:
        if ragged_tail:
            text = spark.read.text(path)
            first = text.first()
            if first is None:
                raise ValueError(f"{path}: no lines")
            header = first["value"]
            names = header_fields(header)
            data = text.where((F.col("value") != header) & (F.regexp_replace("value", f"^{BOM}", "") != header.lstrip(BOM)))
            return parse_lines(data, names, schema, True, line_col="value", source=path)
        return (
            spark.read.options(**READ_OPTIONS)
            .option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .schema(schema)
            .csv(path)
        )
    except Exception:
        if on_error == "empty":
            return spark.createDataFrame([], schema)
        raise


def write_delimited(df: DataFrame, path: str, processed_at: dt.datetime | None = None,
                    mode: str = "overwrite") -> str:
    """Write ``df`` as ``;``-separated text with a header; optionally stamp every row with one run time.

    The stamp is a single literal, so all rows share it, and it is written as
    ``yyyy-MM-dd HH:mm:ss.SSS``.  Overwrite mode makes a rerun leave exactly one
    copy of the result.
    """
    if processed_at is not None:
        df = df.withColumn("processed_at", F.lit(processed_at.replace(microsecond=processed_at.microsecond // 1000 * 1000)).cast(TimestampNTZType()))
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
    return path


def run_time() -> dt.datetime:
    """The current local time, to the millisecond, for stamping a run."""
    now = dt.datetime.now()
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def as_schema(df: DataFrame) -> StructType:
    """The schema of ``df`` with zoned timestamps read back as local ones."""
    return StructType(
        [
            StructField(f.name, TimestampNTZType() if isinstance(f.dataType, TimestampType) else f.dataType, True)
            for f in df.schema.fields
        ]
    )
