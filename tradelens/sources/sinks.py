"""Writers of result tables.

Writes are parallel: each task writes its own part file, so no output passes
through a single task.  The default mode refuses to replace an existing
folder; pass ``mode="overwrite"`` to replace a table of your own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "lineSep": "\n",
}
# Reading: a bare empty field is NULL.  A quoted empty field is first read as
# a marker character and then turned into the empty string, because the CSV
# reader would otherwise make it NULL too.
_EMPTY_MARK = "\u0001"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, optionally partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write comma-separated part files with a header.

    NULL becomes an empty field, an empty string ``""``; text holding commas,
    quotes or line breaks is quoted with doubled quotes, so `read_csv` with the
    same schema reads every value back unchanged.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a folder written by `write_csv` with the given schema."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    fixes = {c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c))
             for c, t in df.dtypes if t == "string"}
    return df.withColumns(fixes) if fixes else df
