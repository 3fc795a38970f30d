"""Keys by which messages of event files are recognised when the files are published again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.codec import encode_events
from sessionflow.operators.events import normalize_events
from sessionflow.session import shared_dir

#: Hashes of repeated lines up to this number are sent to every task; Spark joins more of them as it sees fit.
MOST_BROADCAST = 5_000_000


def keyed_messages(lines: DataFrame, file: str) -> DataFrame:
    """One message (`key`, `value`) per line; `file` names the column with the line's file.

    The key is a hash of the file, the event and a number that counts the
    file's equal lines.  Equal lines can stand for one another, so the keys of
    a file are the same however Spark splits it, while every line has its own.
    Lines without a file count as those of one file.

    Few lines have an equal one.  Their hashes are looked for first, so that
    only these lines are shuffled to be numbered; all others are number 1.
    `lines` must give the same rows each time it is read.
    """
    shared_dir(lines.sparkSession)  # where the hashes are kept
    typed = normalize_events(lines.withColumnRenamed(file, "_file"), keep=("_file",))
    bodies = encode_events(typed, keep=("_file",)).withColumn("_line", F.xxhash64("_file", "value"))
    repeated = bodies.groupBy("_line").count().where("count > 1").select("_line").checkpoint()
    if repeated.count() <= MOST_BROADCAST:
        repeated = F.broadcast(repeated)
    single = bodies.join(repeated, "_line", "left_anti").select("_file", "value", F.lit(1).alias("_number"))
    # different lines of one hash only take a longer way
    equal = bodies.join(repeated, "_line", "left_semi").groupBy("_file", "value").count()
    equal = equal.select("_file", "value", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("_number"))
    place = F.concat_ws("/", F.md5(F.col("_file").cast("binary")), F.md5("value"), "_number")
    return single.unionAll(equal).select(F.unhex(F.md5(place.cast("binary"))).alias("key"), "value")
