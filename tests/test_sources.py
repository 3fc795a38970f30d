from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from sessionflow import cli
from sessionflow.operators.features import features_from_partials, merge_partials, session_features, session_partials
from sessionflow.plans.features import REFRESH_STEPS, choose_buckets, refresh_features
from sessionflow.plans.scoring import score_feature_table
from sessionflow.schemas import MESSAGE_SCHEMA
from sessionflow.session import shared_dir, state_partitions, state_partitions_for, work_dir
from sessionflow.sources.files import overwrite_table, read_event_csv, read_table, replace_table
from sessionflow.sources.messages import publish_messages, read_messages
from sessionflow.sources.versions import claim_number, old_versions
from sessionflow.functions.codec import decode_payload, encode_events
from tests.rows import events_df, feature_dict


def test_overwrite_replaces_and_replace_cleans_up(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(10).withColumnRenamed("id", "x")
    overwrite_table(df, path)
    overwrite_table(df.where("x < 3"), path)
    assert read_table(spark, path).count() == 3
    before = set(os.listdir(shared_dir(spark)))
    replace_table(read_table(spark, path).withColumn("x", F.col("x") * 10), path)
    assert sorted(r[0] for r in read_table(spark, path).collect()) == [0, 10, 20]
    assert not any(n.startswith("staging-") for n in set(os.listdir(shared_dir(spark))) - before)


def test_refresh_builds_then_merges(spark, tmp_path):
    events = events_df(spark)
    first, rest = events.where(F.col("user_id") <= 4), events.where(F.col("user_id") > 4)
    events_path, features_path = str(tmp_path / "events"), str(tmp_path / "features")
    built = refresh_features(spark, events_path, features_path, first)
    assert feature_dict(built) == feature_dict(session_features(first))
    merged = refresh_features(spark, events_path, features_path, rest)
    assert feature_dict(merged) == feature_dict(session_features(events))
    assert read_table(spark, events_path).count() == events.count()


def test_refresh_in_three_arrivals_equals_a_rebuild(spark, tmp_path):
    rows = events_df(spark).collect()
    events_path, features_path = str(tmp_path / "events"), str(tmp_path / "features")
    # Interleaved arrivals, so that sessions (with NaN prices, junk times and
    # repeats among them) span several arrivals.
    for i in range(3):
        arrival = spark.createDataFrame(rows[i::3], events_df(spark).schema)
        out = refresh_features(spark, events_path, features_path, arrival, buckets=4)
    everything = events_df(spark)
    assert out.columns == list(session_features(everything).columns)
    assert out.count() == out.select("user_session").distinct().count()
    assert feature_dict(out) == feature_dict(session_features(everything))


@pytest.mark.parametrize("first", [True, False])
@pytest.mark.parametrize("step", REFRESH_STEPS)
def test_refresh_after_a_break_equals_a_rebuild(spark, tmp_path, step, first):
    def stop(done):
        if done == step:
            raise InterruptedError(done)

    events = events_df(spark).coalesce(2)
    early, late = events.where("user_id <= 4 or price = 3.5"), events.where("not (user_id <= 4 or price = 3.5)")
    paths = str(tmp_path / "events"), str(tmp_path / "features")
    if not first:
        refresh_features(spark, *paths, early, "early", buckets=3)
    arrival = events if first else late
    with pytest.raises(InterruptedError):
        refresh_features(spark, *paths, arrival, "late", buckets=3, on_step=stop)
    for _ in range(2):  # the second repeat finds nothing left to do
        out = refresh_features(spark, *paths, arrival, "late", buckets=3)
        assert feature_dict(out) == feature_dict(session_features(events))
        assert read_table(spark, paths[0]).count() == events.count()


def test_refresh_finishes_the_one_before(spark, tmp_path):
    def stop(done):
        if done == "write state":
            raise InterruptedError(done)

    rows = events_df(spark)
    paths = str(tmp_path / "events"), str(tmp_path / "features")
    with pytest.raises(InterruptedError):
        refresh_features(spark, *paths, rows.where("user_id <= 4"), on_step=stop)
    out = refresh_features(spark, *paths, rows.where("user_id > 4"))
    assert feature_dict(out) == feature_dict(session_features(rows))
    assert feature_dict(refresh_features(spark, *paths, rows.limit(0))) == feature_dict(out)


def test_replace_is_whole_or_not_at_all(spark, tmp_path):
    path = str(tmp_path / "t")
    old, new = spark.range(10), spark.range(1000).repartition(4)
    replace_table(old, path)
    reader = read_table(spark, path)
    broken = new.select(F.when(F.col("id") == 900, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        replace_table(broken, path)
    assert read_table(spark, path).count() == 10
    replace_table(new, path)
    assert (read_table(spark, path).count(), reader.count()) == (1000, 10)
    replace_table(read_table(spark, path).where("id < 5"), path)
    assert read_table(spark, path).count() == 5
    assert len(old_versions(spark, path)) == 3


def test_a_number_goes_to_one_caller(spark, tmp_path):
    folder = str(tmp_path / "claimed")
    with ThreadPoolExecutor(8) as pool:
        found = list(pool.map(lambda _: claim_number(spark, folder), range(40)))
    assert sorted(found) == list(range(1, 41))


def test_partials_merge_like_the_whole(spark):
    events = events_df(spark)
    rows = events.collect()
    a = spark.createDataFrame(rows[:9], events.schema)
    b = spark.createDataFrame(rows[9:], events.schema)
    merged = merge_partials(session_partials(a), session_partials(b))
    assert feature_dict(features_from_partials(merged)) == feature_dict(session_features(events))


def test_file_topic_batch_and_stream_read_the_same_messages(spark, tmp_path):
    topic = str(tmp_path / "topic")
    publish_messages(encode_events(events_df(spark)), topic)
    batch = read_messages(spark, topic)
    assert batch.count() == 20 and batch.where("key IS NOT NULL").count() == 0
    assert {"key", "value", "topic"} <= set(batch.columns) <= set(MESSAGE_SCHEMA.fieldNames())
    out = str(tmp_path / "out")
    q = read_messages(spark, topic, streaming=True).writeStream.format("parquet").option(
        "checkpointLocation", str(tmp_path / "ck")
    ).trigger(availableNow=True).start(out)
    q.awaitTermination()
    assert sorted(map(str, decode_payload(read_table(spark, out)).collect())) == sorted(
        map(str, decode_payload(batch).collect())
    )


def test_state_partitions_are_sized_and_restored(spark, tmp_path):
    path = str(tmp_path / "small")
    spark.range(100).write.parquet(path)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert state_partitions_for(spark, path) == 1
    assert state_partitions_for(spark, path, bytes_per_partition=1) == int(before)
    with state_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert choose_buckets(spark, path) == 1


def test_event_files_are_read_by_their_own_header(spark, tmp_path):
    one, two = tmp_path / "one.csv", tmp_path / "two with space.csv"
    one.write_text("event_time,event_type,product_id,category_id,user_id,user_session,price\nt1,view,1,2,3,A,4.0\n")
    two.write_text("price,user_session,extra,user_id,category_id,product_id,event_type,event_time\n9.0,B,x,8,7,6,cart,t2\n")
    (tmp_path / "empty.csv").write_text("")
    rows = {r["user_session"]: r.asDict() for r in read_event_csv(spark, str(tmp_path)).collect()}
    assert rows["A"]["event_time"] == "t1" and rows["A"]["price"] == "4.0"
    assert rows["B"]["event_time"] == "t2" and rows["B"]["price"] == "9.0" and rows["B"]["event_type"] == "cart"
    assert len(rows) == 2


def test_work_folder_of_a_url_ignores_the_current_folder(spark, tmp_path, monkeypatch):
    before = work_dir(spark, "s3a://bucket/shop")
    monkeypatch.chdir(tmp_path)
    assert work_dir(spark, "s3a://bucket/shop/") == before


def test_cli_moves_event_files_through_a_topic(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("user_session,event_type,price\ns1,view,2.5\n")
    topic, events, state = (str(tmp_path / name) for name in ("topic", "events", "state"))
    assert cli.main(["publish_csv", str(folder), "--to", topic]) == 0
    for _ in range(2):
        assert cli.main(["ingest", topic, "--to", events, "--checkpoint", state]) == 0
    assert [(r["user_session"], r["price"]) for r in spark.read.parquet(events).collect()] == [("s1", 2.5)]
    assert cli.main(["ingest_files", str(folder), "--to", events + "2", "--checkpoint", state + "2"]) == 0
    assert spark.read.parquet(events + "2").count() == 1
