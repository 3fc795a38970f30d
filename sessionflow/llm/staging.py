"""Tables that an operator writes once and reads several times.

They lie in the shared folder that ``spark.checkpoint.dir`` names, so they
survive lost executors and cut the lineage of what is built on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sessionflow.session import shared_dir


class Stage:
    """One run's own folder of staged Parquet tables.

    `keep` writes a DataFrame and returns it as read back; `drop` deletes the
    files of a table that this run staged and no longer needs.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        self._made = 0

    def path(self, name: str) -> str:
        """A new path on every call."""
        self._made += 1
        return f"{self.root}/{name}-{self._made}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table._staged_at = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = getattr(table, "_staged_at", None)
        if path and path.startswith(self.root + "/"):
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
