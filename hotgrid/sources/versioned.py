"""A table folder whose versions are committed atomically, without deleting anything.

Each write goes to a new sub-folder ``v=<number>.<attempt>``, where the
attempt part is unique, so no write ever replaces or removes an earlier
folder. Spark's file commit writes ``_SUCCESS`` only after every task has
committed, so a folder without that marker was interrupted and is ignored by
readers. A reader therefore always sees a whole version, the one before a
failed write or the one after it, never a partial one. Files are listed
through the Hadoop file system of the session, so the folder may be on any
shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, folder = _fs_path(spark, path)
    return fs.exists(folder)


def _version_folders(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    """``(number, folder name, committed)`` of every version folder of ``table``."""
    fs, root = _fs_path(spark, table)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        number = name[2:].split(".", 1)[0]
        if name.startswith("v=") and number.isdigit():
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(number), name, committed))
    return sorted(found)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the complete versions of ``table``, ascending."""
    return sorted({number for number, _, committed in _version_folders(spark, table) if committed})


def _latest_committed(spark: SparkSession, table: str) -> str | None:
    committed = [name for _, name, ok in _version_folders(spark, table) if ok]
    return f"{table.rstrip('/')}/{committed[-1]}" if committed else None


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The latest complete version of ``table``; an empty frame of ``schema`` if there is none."""
    path = _latest_committed(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def commit(df: DataFrame, table: str, version: int | None = None) -> int:
    """Write ``df`` as a version of ``table`` and return its number.

    Without ``version`` the number is one past every existing folder, complete
    or not. A stream passes its batch number, so a replayed batch writes the
    same version again; either attempt holds the same rows.
    """
    spark = df.sparkSession
    if version is None:
        folders = _version_folders(spark, table)
        version = (folders[-1][0] + 1) if folders else 1
    path = f"{table.rstrip('/')}/v={version:010d}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return version
