"""Parquet tables read in their declared types."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.schemas import TABLES
from ticketlens.session import table_path

# Tables whose columns must all be there; report tables may lack some, and their reports say what follows.
COMPLETE = ("purchases",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared columns that it stores, in their declared types.

    A column that the files lack is absent from the result too, so that checks for it work.  For the
    purchase feed a missing column is an error.
    """
    stored = spark.read.parquet(table_path(data_dir, name))
    declared = TABLES.get(name)
    if declared is None:
        return stored
    types = {f.name: f.dataType for f in stored.schema}
    missing = [f.name for f in declared if f.name not in types]
    if missing and name in COMPLETE:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return stored.select(*[
        F.col(f.name) if types[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in declared if f.name in types
    ])


def read_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table, or None if there is no such path; any other failure is raised."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
