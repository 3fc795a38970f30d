"""Parquet tables that change from one whole version to the next in a single step.

A table of this kind is a folder with

* ``_versions/<number>``: the Parquet files of each version
* ``_claimed/<number>``: an empty file that gives the number to one writer
* ``_published/<number>``: an empty file that makes the version readable

The highest published number is the table.  Its files never change, so a
reader finishes on the version it opened, and a write that fails publishes
nothing.  Earlier versions stay; `old_versions` lists their folders for
whatever job clears storage once no reader needs them.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str):
    """The file system of a path, and the path, as Hadoop objects."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file and its folder; of several callers at once, only one gets True."""
    fs, hpath = _folder(spark, path)
    fs.mkdirs(hpath.getParent())
    if fs.getUri().getScheme() == "file":  # Hadoop looks before it creates here, which lets two callers pass
        try:
            os.close(os.open(hpath.toUri().getPath(), os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        fs.create(hpath, False).close()
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    return True


def numbers(spark: SparkSession, folder: str) -> list[int]:
    """The entries of a folder that are numbers, in increasing order; none without the folder."""
    fs, hpath = _folder(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(name) for name in names if name.isdigit())


def claim_number(spark: SparkSession, folder: str, above: int = 0) -> int:
    """The next free number over those claimed in `folder` and over `above`, for this caller alone."""
    number = max([above, *numbers(spark, folder)]) + 1
    while not create_once(spark, f"{folder}/{number}"):
        number += 1
    return number


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the table now; None when no version was ever published at `path`."""
    published = numbers(spark, f"{path}/_published")
    return f"{path}/_versions/{published[-1]}" if published else None


def old_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of versions before the current one, with those of failed writes among them."""
    published = numbers(spark, f"{path}/_published")
    written = numbers(spark, f"{path}/_versions")
    return [f"{path}/_versions/{n}" for n in written if published and n < published[-1]]


def publish_version(df: DataFrame, path: str) -> int:
    """Write `df` as the next version of the table and make it current in one step.

    `df` may read from the table itself.  When the write fails, the table
    stays as it was and a later call takes a new number.  Of two writers at
    once, the one with the higher number wins, whichever ends first.
    """
    spark = df.sparkSession
    number = claim_number(spark, f"{path}/_claimed")
    df.write.parquet(f"{path}/_versions/{number}")
    create_once(spark, f"{path}/_published/{number}")
    return number
