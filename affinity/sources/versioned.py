"""Results that a later run replaces: each is written to a version folder of its own.

A version counts once Spark has marked its folder as complete, so a half-written
one is never seen, a failed write leaves the previous one current, and tables that
are already open keep reading the version they began with.  A folder's name
tells its place in the order and, as a label, what it was made from.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete version folders, oldest first."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/v*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().getName() for mark in found or [])


def current_path(spark: SparkSession, root: str, label: str | None = None) -> str | None:
    """Folder of the newest version, or None if there is none or it has another ``label``."""
    folders = _folders(spark, root)
    if not folders or label not in (None, folders[-1].split("-")[1]):
        return None
    return f"{root}/{folders[-1]}"


def publish_with(spark: SparkSession, root: str, write: Callable[[str], None], label: str = "") -> str:
    """Has ``write`` fill the folder of the next version; returns the folder."""
    folders = _folders(spark, root)
    number = int(folders[-1].split("-")[0][1:]) + 1 if folders else 0
    path = f"{root}/v{number:06d}-{label}-{uuid.uuid4().hex[:8]}"
    write(path)
    return path


def publish(df: DataFrame, root: str, fmt: str = "parquet", label: str = "") -> str:
    """Writes ``df`` as the next version of the table at ``root``; returns its folder."""
    return publish_with(df.sparkSession, root, lambda path: df.write.format(fmt).save(path), label)


def read_current(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The newest version; an empty table before the first one."""
    path = current_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)
