"""Table and file sources and sinks.

Formats and paths are arguments: Parquet by default; ``delta`` (or any other
format Spark has on its class path) is passed through unchanged.  Only
Parquet and CSV are exercised in this repository's tests.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.events import select_event_fields
from sessionflow.sources.versions import current_version, publish_version

DEFAULT_FORMAT = "parquet"

# Options that keep CSV text exactly as written: quoted fields may hold
# commas and doubled quotes, and no white space is trimmed either way.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv_lines(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Headed UTF-8 CSV files, every column as text, columns named by each file's own header.

    Spark reads all files of one call by the same column order, so files are
    grouped by their header line, read group by group and combined by name.
    Set `multi_line` only for files with line breaks inside quoted fields: it
    stops Spark from splitting a file between tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("enforceSchema", "false")
    if multi_line:
        reader = reader.option("multiLine", "true")
    groups = _files_by_header(spark, paths)
    if len(groups) < 2:
        return reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(reader.csv, groups))


def _files_by_header(spark: SparkSession, paths: str | Sequence[str]) -> list[list[str]]:
    """The files under the paths in groups with the same first line; empty files are left out."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    groups: dict[str, list[str]] = {}
    for uri in spark.read.text(list(paths) if not isinstance(paths, str) else paths).inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        stream = path.getFileSystem(conf).open(path)
        lines = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        )
        header = lines.readLine()
        lines.close()
        if header is not None:
            groups.setdefault(header.lstrip("\ufeff"), []).append(path.toString())
    return list(groups.values())


def read_event_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """The seven event fields of headed event CSV files, found by header name, as text."""
    return select_event_fields(read_csv_lines(spark, paths, multi_line))


def write_csv(df: DataFrame, path: str, mode: str = "error", **options) -> None:
    """Write headed CSV that `read_csv_lines` reads back unchanged; `options` go to Spark's writer."""
    df.write.options(**CSV_OPTIONS | options).mode(mode).csv(path)


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The current contents of a table, also of one that `replace_table` keeps in versions."""
    version = current_version(spark, path.rstrip("/")) if fmt == DEFAULT_FORMAT and "*" not in path else None
    return spark.read.format(fmt).load(version or path)


def overwrite_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace the whole table; rows of the previous contents disappear.

    With Parquet, readers during the write may see an empty or partial table,
    and `df` must not read from `path`; `replace_table` has neither limit.
    """
    df.write.format(fmt).mode("overwrite").save(path)


def append_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Add the rows of `df` to the table, creating it when absent; tables kept in versions are only replaced."""
    if fmt == DEFAULT_FORMAT and current_version(df.sparkSession, path.rstrip("/")):
        raise ValueError(f"{path} is kept in versions: replace it instead")
    df.write.format(fmt).mode("append").save(path)


def replace_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace the whole table in one step; `df` may read from the table itself.

    Readers that use `read_table` see the old table or the new one, whole, and
    a failed write changes nothing.  Parquet tables are kept in versions for
    this (see `sessionflow.sources.versions`); other formats, such as Delta,
    bring an atomic overwrite of their own.
    """
    if fmt == DEFAULT_FORMAT:
        publish_version(df, path.rstrip("/"))
    else:
        overwrite_table(df, path, fmt)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder the calling job made itself (a staging copy), on any file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder, sorted; none when there is no such folder."""
    if not path_exists(spark, folder):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def move_files(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move the data files of one folder into another, with `prefix` before their names.

    Files moved by an earlier call that broke off are no longer in `source`,
    so a repeated call moves the rest and none arrives twice.
    """
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = make(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(make(target))
    for name in list_names(spark, source):
        if not name.startswith(("_", ".")) and not fs.rename(make(f"{source}/{name}"), make(f"{target}/{prefix}{name}")):
            raise RuntimeError(f"could not move {name} from {source} to {target}")
