"""CSV folders: the stage outputs and catalogue exports.

Written as UTF-8 with a header row, quotes escaped by doubling and blanks at
the ends of values kept. A NULL is written as an unquoted empty field and the
empty string as ``""``; reading back maps only the unquoted empty field to
NULL, so NULL, ``''`` and the text ``'null'`` stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Marker for NULL when reading; never produced by a quoted value.
_READ_NULL = "\u0001"


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Writes ``df`` as a CSV folder, replacing earlier content by default.

    ``single_file`` gathers the rows into one part file with a shuffle, so
    the work before it keeps its parallelism; leave it off for large data.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads a folder written by :func:`write_csv` with the given schema."""
    return (
        spark.read.options(**_COMMON)
        .option("multiLine", "true")
        .option("nullValue", _READ_NULL)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header row of a CSV folder."""
    return spark.read.options(**_COMMON).option("multiLine", "true").csv(path).columns
