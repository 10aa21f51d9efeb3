"""Input checks: is each expected report input present, non-empty and complete?"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ticketlens.sources.delimited import BOM, SEPARATOR

# Report inputs the dashboard expects, with the columns each needs.
EXPECTED_REPORT_FILES: dict[str, tuple[str, ...]] = {
    "segment_profile.csv": ("segment",),
    "peak_hours.csv": ("segment", "hour", "purchases", "hour_rank"),
    "conversion.csv": ("segment", "hour", "gross_tickets"),
    "recommendations.csv": ("segment", "carrier", "opportunity"),
    "route_pairs.csv": ("route", "related_route", "customers"),
    "recommendation_detail.csv": ("segment",),
}

def report_file_status(report_files: DataFrame,
                       expected: Mapping[str, Sequence[str]] = EXPECTED_REPORT_FILES) -> DataFrame:
    """One row per expected file: ``missing``, ``empty``, ``lacking`` or ``ok``, with its data row count.

    Lines are counted per file in one aggregation over the (file_name, line_no,
    line) table; the expected list is a handful of rows and is joined by
    broadcast.  ``lacking`` lists the absent required columns in the given
    order, comma-separated, when the status is ``lacking``.
    """
    spark = report_files.sparkSession
    wanted = spark.createDataFrame(
        [(name, list(cols)) for name, cols in expected.items()],
        StructType([StructField("file_name", StringType()), StructField("required", ArrayType(StringType()))]),
    )
    stats = (
        report_files.dropDuplicates(["file_name", "line_no"])
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("line_no") > 1).alias("data_rows"),
            F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        )
    )
    fields = F.split(F.regexp_replace(F.col("header"), f"^{BOM}", ""), SEPARATOR)
    absent = F.filter(F.col("required"), lambda c: ~F.array_contains(fields, c))
    joined = F.broadcast(wanted).join(stats, "file_name", "left")
    status = (
        F.when(F.coalesce(F.col("lines"), F.lit(0)) == 0, "missing")
        .when(F.col("data_rows") == 0, "empty")
        .when(F.size(absent) > 0, "lacking")
        .otherwise("ok")
    )
    return joined.select(
        "file_name",
        status.alias("status"),
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("rows"),
        F.when(status == "lacking", F.array_join(absent, ",")).alias("lacking"),
    )


def check_tables(tables: Mapping[str, DataFrame | None],
                 required: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Status of in-memory inputs: ``missing`` (None), ``lacking`` (columns absent), ``empty`` or ``ok``.

    Emptiness is tested with a one-row probe (``limit(1)``), not a full count.
    """
    out: dict[str, str] = {}
    for name, df in tables.items():
        if df is None:
            out[name] = "missing"
        elif [c for c in required.get(name, ()) if c not in df.columns]:
            out[name] = "lacking"
        elif not df.limit(1).take(1):
            out[name] = "empty"
        else:
            out[name] = "ok"
    return out


def _expected_values_sql(expected: Mapping[str, Sequence[str]]) -> str:
    rows = ", ".join(
        "('{}', [{}])".format(name, ", ".join(f"'{c}'" for c in cols)) for name, cols in expected.items()
    )
    return f"expected(file_name, required) AS (VALUES {rows})"


REPORT_FILE_STATUS_SQL = f"""
WITH {_expected_values_sql(EXPECTED_REPORT_FILES)},
stats AS (
    SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line_no > 1) AS data_rows,
           max(CASE WHEN line_no = 1 THEN line END) AS header
    FROM (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM report_files)
    GROUP BY file_name),
j AS (
    SELECT e.file_name, s.lines, s.data_rows,
           list_filter(e.required, lambda x: NOT list_contains(
               string_split(regexp_replace(s.header, '^{BOM}', ''), ';'), x)) AS absent
    FROM expected e LEFT JOIN stats s USING (file_name)),
k AS (
    SELECT file_name, data_rows, absent,
           CASE WHEN coalesce(lines, 0) = 0 THEN 'missing' WHEN data_rows = 0 THEN 'empty'
                WHEN len(absent) > 0 THEN 'lacking' ELSE 'ok' END AS status
    FROM j)
SELECT file_name, status, coalesce(data_rows, 0)::BIGINT AS rows,
       CASE WHEN status = 'lacking' THEN array_to_string(absent, ',') END AS lacking
FROM k"""
