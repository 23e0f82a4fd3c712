"""Writers for results: headerless CSV, single-file CSV and exact text lines.

All writers overwrite their target folder, as a rerun of the same task
should replace its previous output. Values are written as they are: leading
and trailing spaces are kept, and text containing the separator is quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headerless comma-separated text into the folder ``path``.

    ``single_file=True`` merges the (already ordered) result into one part
    file at the sink only; use it for small, final results.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a headerless CSV result written by :func:`write_csv`."""
    return (spark.read.schema(schema)
            .option("header", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column of ``(line_no, line)`` rows, in ``line_no`` order, as one text file."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table, replacing earlier output in ``path``."""
    df.write.mode("overwrite").parquet(path)
