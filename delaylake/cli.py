"""Command line: run one table-level job, or one task of a standing lake, as a scheduler would.

    python -m delaylake list
    python -m delaylake run station_gold --data s3a://bucket/landed --out s3a://bucket/reports/gold
    python -m delaylake run retrain_station_model --data /landed --run-ts 2026-03-31T02:00:00
    spark-submit --py-files delaylake.zip -m delaylake run refresh_lake --data /landed --show 20
    python -m delaylake refresh --lake /lake --landing /landing --new-only
    python -m delaylake refresh-feeds --lake /lake --landing /feeds
    python -m delaylake ingest --lake /lake --broker host:9092 --topic stations
    python -m delaylake retrain --lake /lake --model /models/station --run-ts 2026-03-31T02:00:00
    python -m delaylake score --csv /exports/features --model /models/route_hour --out /exports/scored

The session comes from ``spark-submit`` (or ``getOrCreate`` locally); jobs write
their layers under ``spark.checkpoint.dir``. ``--out`` writes the job's
result as Parquet; ``--show`` prints its first rows. ``refresh`` takes in new messages and rebuilds silver and gold in
place; ``ingest`` runs until stopped; ``retrain`` and ``score`` use the lake's gold and a saved model.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from delaylake.plans import feature_jobs, feed_jobs, feed_lake, history_jobs, model_jobs, standing_lake, station_jobs, stream_jobs, warehouse_jobs
from delaylake.plans.growing_lake import GrowingLake
from delaylake.plans.retrain import retrain
from delaylake.plans.station import LakePaths
from delaylake.sources.layers import read_layer

_MODULES = (station_jobs, model_jobs, feed_jobs, feature_jobs, warehouse_jobs, stream_jobs, history_jobs)


def _is_job(fn: Callable) -> bool:
    sig = inspect.signature(fn)
    params = list(sig.parameters.values())
    return (
        [p.name for p in params[:2]] == ["spark", "data_dir"]
        and all(p.default is not inspect.Parameter.empty for p in params[2:])
        and sig.return_annotation in ("DataFrame", DataFrame)
    )


def jobs() -> dict[str, Callable]:
    """Every public function of the job modules taking ``(spark, data_dir)`` and returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__ and _is_job(fn):
                found[name] = fn
    return found


def parse_run_ts(text: str) -> dt.datetime:
    """An ISO 8601 instant; a time without an offset is read as UTC."""
    ts = dt.datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def _add_lake_tasks(sub) -> None:
    for name, text in (("refresh", "take in new messages, rebuild silver and gold"), ("ingest", "take in messages until stopped")):
        task = sub.add_parser(name, help=text)
        task.add_argument("--lake", required=True, help="folder of the lake")
        source = task.add_mutually_exclusive_group(required=True)
        source.add_argument("--landing", help="folder where the topic's records land as Parquet files")
        source.add_argument("--broker", help="Kafka bootstrap servers")
        task.add_argument("--topic", help="topic to subscribe to, with --broker")
        if name == "refresh":
            task.add_argument("--new-only", action="store_true", help="read and write only what new messages touch; for a new lake or one begun so")
        if name == "ingest":
            task.add_argument("--compact-minutes", type=float, help="merge bronze's small files this often; for a new lake or one begun so")
    feeds = sub.add_parser("refresh-feeds", help="take in new feed files, bring the route-hour features up to date")
    feeds.add_argument("--lake", required=True, help="folder of the lake")
    feeds.add_argument("--landing", required=True, help="folder with one folder of .pb files for each feed")
    train = sub.add_parser("retrain", help="train the station model on the lake's gold")
    train.add_argument("--lake", required=True, help="folder of the lake")
    train.add_argument("--model", required=True, help="where the model is saved, replacing any earlier one")
    train.add_argument("--run-ts", required=True, help="run time, ISO 8601 (UTC when no offset is given)")
    score = sub.add_parser("score", help="score a feature CSV with a saved route-hour model")
    for option, text in (("--csv", "CSV to score"), ("--model", "saved model"), ("--out", "scored CSV, overwritten")):
        score.add_argument(option, required=True, help=text)


def _run_lake_task(spark, args: argparse.Namespace) -> None:
    if args.command == "score":
        feature_jobs.score_csv(spark, args.csv, args.model, args.out)
    elif args.command == "refresh-feeds":
        feed_lake.refresh(spark, args.landing, args.lake).report.show(truncate=False)
    elif args.command == "retrain":
        gold = read_layer(spark, LakePaths.under(args.lake).gold)
        retrain(gold, args.model, f"{args.lake}/metrics", f"{args.lake}/model_runs", parse_run_ts(args.run_ts)).show(truncate=False)
    else:
        source = {"format": "files", "path": args.landing} if args.landing else {
            "kafka.bootstrap.servers": args.broker, "subscribe": args.topic}
        if args.command == "ingest" and args.compact_minutes:
            standing_lake.ingest_compacted(spark, source, args.lake, args.compact_minutes)
        elif args.command == "ingest":
            standing_lake.ingest(spark, source, args.lake).awaitTermination()
        else:
            result = GrowingLake(spark, args.lake).refresh(source) if args.new_only else standing_lake.refresh(spark, source, args.lake)
            result.report.show(truncate=False)
            result.changes.show(truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="delaylake", description="Run a delaylake job over landed tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the landed tables")
    run.add_argument("--out", help="write the result here as Parquet (overwriting)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--run-ts", help="run time of a training job, ISO 8601 (UTC when no offset is given)")
    _add_lake_tasks(sub)
    args = parser.parse_args(argv)
    if getattr(args, "broker", None) and not args.topic:
        parser.error("--broker needs --topic")
    if args.command not in ("list", "run"):
        from pyspark.sql import SparkSession

        _run_lake_task(SparkSession.builder.appName(f"delaylake-{args.command}").getOrCreate(), args)
        return 0

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `list`")

    from pyspark.sql import SparkSession

    job = registry[args.job]
    kwargs = {}
    if args.run_ts:
        if "run_ts" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no run time")
        kwargs["run_ts"] = parse_run_ts(args.run_ts)
    spark = SparkSession.builder.appName(f"delaylake-{args.job}").getOrCreate()
    result = job(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
