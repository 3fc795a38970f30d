"""Command line: run one job over a data folder and write or show its result.

    python -m sessionflow session_features /data/shop --out /lake/features
    spark-submit --py-files sessionflow.zip sessionflow/cli.py validate_feature_table /data/shop

Without ``--out`` the first rows are shown.  On a cluster, set
``spark.checkpoint.dir`` to a shared folder; the jobs keep their state there.

Jobs that move events read a topic or event files and write to ``--to``:

    python -m sessionflow ingest /topics/shop --to /lake/events --checkpoint /lake/state/events --every "10 seconds"
    python -m sessionflow ingest shop_events --source kafka --option kafka.bootstrap.servers=HOST:9092 --to ...
    python -m sessionflow ingest_files /incoming --to /lake/events --checkpoint /lake/state/files
    python -m sessionflow publish_csv /incoming --to /topics/shop
    python -m sessionflow live_flow /topics/shop --to /lake/live --models /lake/models --every "10 seconds"

With ``--every`` the ingest jobs and the live flow run until they are stopped;
without it they take what is there and end.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sessionflow.plans import activity, events, features, flow, quality, scoring, streams, training
from sessionflow.plans.live import start_live_flow
from sessionflow.sources.messages import FILES, KAFKA, read_messages
from sessionflow.sources.models import load_model
from sessionflow.streaming.ingest import run_until_idle, start_ingest
from sessionflow.streaming.new_files import start_file_ingest

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "normalize_events": events.normalize_events,
    "filter_valid_sessions": events.filter_valid_sessions,
    "parse_event_time": events.parse_event_time,
    "event_field_quality": events.event_field_quality,
    "quarantine_malformed_events": events.quarantine_malformed_events,
    "encode_events_json": events.encode_events_json,
    "decode_events_json": events.decode_events_json,
    "undecodable_messages": events.undecodable_messages,
    "flatten_payload": events.flatten_payload,
    "session_features": features.session_features,
    "session_event_counts": features.session_event_counts,
    "session_total_value": features.session_total_value,
    "session_duration": features.session_duration,
    "session_purchase_label": features.session_purchase_label,
    "pre_purchase_features": features.pre_purchase_features,
    "gap_sessions": features.gap_sessions,
    "build_session_features": features.build_session_features,
    "table_scan": quality.table_scan,
    "feature_row_count": quality.feature_row_count,
    "label_distribution": quality.label_distribution,
    "validate_feature_table": quality.validate_feature_table,
    "feature_preview": quality.feature_preview,
    "assemble_features": training.assemble_features,
    "train_test_split": training.train_test_split,
    "split_label_gate": training.split_label_gate,
    "feature_roc_auc": training.feature_roc_auc,
    "roc_auc_binned": training.roc_auc_binned,
    "train_random_forest": training.train_random_forest,
    "holdout_predictions": training.holdout_predictions,
    "train_purchase_model": training.train_purchase_model,
    "train_pre_purchase_model": training.train_pre_purchase_model,
    "save_and_reload_model": training.save_and_reload_model,
    "tune_forest_hyperparameters": training.tune_forest_hyperparameters,
    "coerce_scoring_input": scoring.coerce_scoring_input,
    "score_feature_table": scoring.score_feature_table,
    "score_request_table": scoring.score_request_table,
    "message_stream_source": streams.message_stream_source,
    "message_sink": streams.message_sink,
    "ingest_event_stream": streams.ingest_event_stream,
    "stream_session_features": streams.stream_session_features,
    "score_request_stream": streams.score_request_stream,
    "live_session_scoring": streams.live_session_scoring,
    "run_batch_flow": flow.run_batch_flow,
    "category_funnel": activity.category_funnel,
    "live_training_examples": activity.live_training_examples,
    "scoring_drift_report": activity.scoring_drift_report,
    "choose_purchase_threshold": activity.choose_purchase_threshold,
    "stream_hourly_activity": activity.stream_hourly_activity,
    "user_history_features": activity.user_history_features,
    "backtest_by_week": training.backtest_by_week,
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    messages = read_messages(spark, args.data_dir, args.source, streaming=True, options=_options(args))
    run_until_idle(start_ingest(messages, args.to, args.checkpoint, trigger=_trigger(args)))


def _live_flow(spark: SparkSession, args: argparse.Namespace) -> None:
    model = load_model(spark, args.models)
    queries = start_live_flow(spark, args.data_dir, args.to, model, _trigger(args), args.source, _options(args))
    if args.every:
        spark.streams.awaitAnyTermination()  # raises the failure of the stream that ended
    for query in queries:
        run_until_idle(query)


def _ingest_files(spark: SparkSession, args: argparse.Namespace) -> None:
    run_until_idle(start_file_ingest(spark, args.data_dir, args.to, args.checkpoint, trigger=_trigger(args)))


def _publish_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    streams.publish_csv_events(spark, args.data_dir, args.to, args.source, _options(args))


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    features.load_csv_events(spark, args.data_dir, args.to)


def _backfill_features(spark: SparkSession, args: argparse.Namespace) -> None:
    features.backfill_features_from_csv(spark, args.data_dir, args.to)


#: Jobs that read a topic or event files and write to a place of their own.
MOVES: dict[str, Callable[[SparkSession, argparse.Namespace], None]] = {
    "ingest": _ingest,
    "ingest_files": _ingest_files,
    "live_flow": _live_flow,
    "publish_csv": _publish_csv,
    "load_csv": _load_csv,
    "backfill_features": _backfill_features,
}


def _trigger(args: argparse.Namespace) -> dict | None:
    return {"processingTime": args.every} if args.every else None


def _options(args: argparse.Namespace) -> dict[str, str]:
    return dict(option.split("=", 1) for option in args.option)


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job on the active or a new session, and write or show the result."""
    parser = argparse.ArgumentParser(prog="sessionflow", description="Run one sessionflow job over a data folder.")
    parser.add_argument("job", choices=sorted(JOBS | MOVES))
    parser.add_argument("data_dir", help="folder of input tables, one Parquet table per name; or a topic, or event files")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--to", help="table or topic that a job moving events writes to")
    parser.add_argument("--checkpoint", help="folder where an ingest job remembers what it has read")
    parser.add_argument("--models", help="folder of model versions that the live flow scores with")
    parser.add_argument("--every", help='keep an ingest job running, with a batch every so often ("10 seconds")')
    parser.add_argument("--source", default=FILES, choices=(FILES, KAFKA), help="kind of topic")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the topic")
    args = parser.parse_args(argv)
    if args.job in MOVES and not args.to:
        parser.error(f"{args.job} needs --to")
    if args.job in ("ingest", "ingest_files") and not args.checkpoint:
        parser.error(f"{args.job} needs --checkpoint")
    if args.job == "live_flow" and not args.models:
        parser.error("live_flow needs --models")
    spark = SparkSession.builder.appName(f"sessionflow-{args.job}").getOrCreate()
    if args.job in MOVES:
        MOVES[args.job](spark, args)
        return 0
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.format(args.format).mode("overwrite").save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
