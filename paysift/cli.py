"""Clean, profile and analyse payment logs on Spark. Paths may be URIs of HDFS or an object store."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from paysift.jobs import deliveries, exports, run_history
from paysift.jobs.backfill import BYTES_PER_COMMIT, backfill
from paysift.jobs.cleaning_run import (
    BYTES_PER_GROUP,
    GROUPS_AT_ONCE,
    CleaningRun,
    clean_files,
)
from paysift.jobs.copy_audit import audit_copy
from paysift.jobs.inspection import profile_folder
from paysift.jobs.inventory import build_inventory
from paysift.jobs.pseudonyms import export_pseudonymised
from paysift.jobs.publishing import publish
from paysift.models.backtest import monthly_backtest
from paysift.models.baseline import score_raw_records, train_baseline
from paysift.models.history import compare_with_history
from paysift.models.search import random_search
from paysift.models.trim_effect import train_with_and_without_trim
from paysift.operators.cleaning import Trim
from paysift.operators.parsing import parse_records
from paysift.operators.store_audit import WORKING_STORE
from paysift.plans.catalog import discover_reports
from paysift.sources.storage import Storage
from paysift.sources.tables import read_table, stream_table, write_table
from paysift.sources.text import read_folder
from paysift.sources.transfer import RANGE_BYTES, copy_files
from paysift.streaming import alerts, bursts, latest, monitors, outcomes, scoring
from paysift.streaming.refresh import BYTES_PER_BATCH, refresh_clean_table

_TRAINING_JOBS = {
    "baseline": train_baseline,
    "search": random_search,
    "backtest": monthly_backtest,
    "history": compare_with_history,
}

# Each streaming job, and the tables that it reads.
_STREAMING_JOBS = {
    "defects": (monitors.defect_monitor, ["tx_lines"]),
    "hourly": (monitors.hourly_fraud_totals, ["payments"]),
    "profiles": (monitors.customer_profiles, ["payments"]),
    "latest": (latest.latest_payments, ["payments"]),
    "alerts": (alerts.terminal_alerts, ["payments"]),
    "bursts": (bursts.customer_bursts, ["payments"]),
    "outcomes": (outcomes.score_outcomes, ["payments", "tx_scores"]),
    "scoring": (scoring.fraud_scoring, ["payments"]),
}


def _trim_from_args(args: argparse.Namespace) -> Trim | None:
    return None if args.no_trim else Trim(*args.trim, args.trim_error)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean raw files into a new run-labelled snapshot, or finish a run that stopped."""
    options = {"trim": _trim_from_args(args), "resume": args.resume}
    options |= {
        "bytes_per_group": args.group_bytes,
        "groups_at_once": args.groups_at_once,
    }
    return clean_files(
        spark, args.input, args.files, args.output, args.run_time, **options
    ).report()


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Set a run's report against the rows that its folder, or a published copy of it, holds."""
    return CleaningRun(spark, args.runs, args.run_time).audit()


def _transfer_options(args: argparse.Namespace) -> dict:
    return {"range_bytes": args.range_bytes, "trust_sizes": args.trust_sizes}


def _summarise_by_status(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("status").agg(
        count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes")
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy what a second store still lacks of the runs or of a backfill, with the markers and reports last."""
    return _summarise_by_status(
        publish(
            spark,
            args.source,
            args.destination,
            recheck=args.recheck,
            **_transfer_options(args),
        )
    )


def _pseudonymise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each file's most recent snapshot with keyed tokens in place of all ids."""
    secret = Storage(spark).read_bytes(args.keyfile).rstrip(b"\r\n")
    export_pseudonymised(
        run_history.read_current_records(spark, args.runs), args.output, secret
    )


def _inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the runs' folder into a table, and show which snapshots are complete, unfinished or superseded."""
    return build_inventory(spark, args.runs, args.store, args.listing)


def _current(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store each file's most recent snapshot as one table."""
    write_table(run_history.read_current_records(spark, args.runs), args.output)


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show what the newest run changed in each file's records."""
    return run_history.diff_latest_runs(spark, args.runs)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the raw files that are new since the last refresh to the clean table."""
    refresh_clean_table(
        spark,
        args.input,
        args.table,
        args.progress,
        _trim_from_args(args),
        args.batch_bytes,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage a raw folder, clean each file into its own dataset, and publish the datasets."""
    return backfill(
        spark,
        args.source,
        args.working,
        args.published,
        _trim_from_args(args),
        args.resume,
        args.batch_bytes,
    )


def _read_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    time = lit(args.delivered_at and args.delivered_at.isoformat()).cast(
        "timestamp_ntz"
    )
    return read_folder(spark, args.input).withColumn(deliveries.DELIVERED_AT, time)


def _replace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw files into a clean table, in the place of earlier deliveries of the same files."""
    deliveries.replace_files(_read_deliveries(spark, args), args.table)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge raw files into a table with the latest version of each transaction."""
    deliveries.KeyedTransactions(spark, args.folder).merge(
        _read_deliveries(spark, args)
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the clean records of a raw folder, and its rejected lines with the reason."""
    return (
        exports.quarantine(read_folder(spark, args.input), args.output)
        .rejected.groupBy("reason")
        .count()
    )


def _monthly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild one table of all clean records of a raw folder, stored by month of payment."""
    table = exports.store_by_event_month(
        parse_records(read_folder(spark, args.input)), args.table
    )
    return exports.compute_monthly_totals(table.read())


def _copy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a folder from one store to another byte for byte, whatever it holds."""
    return _summarise_by_status(
        copy_files(spark, args.source, args.destination, **_transfer_options(args))
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a copied folder back and compare it with its source. Files that differ are shown first."""
    return audit_copy(spark, args.source, args.destination).orderBy(
        "matches_source", "relative_path"
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the size, defects, amounts and fraud count of every raw file in a folder."""
    return profile_folder(spark, args.input)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, tune or backtest the baseline, or compare it with the history model, and save the results."""
    return _TRAINING_JOBS[args.method](
        read_table(spark, args.tables, "payments"), args.output
    )


def _trial(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a raw folder with and without the outlier trim, and save both models and their test results."""
    train_with_and_without_trim(
        parse_records(read_folder(spark, args.input)), args.output
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score every clean record of a raw folder with a saved model."""
    score_raw_records(
        parse_records(read_folder(spark, args.input)), args.model, args.output
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a streaming job's table up to date, or keep it so."""
    build, tables = _STREAMING_JOBS[args.job]
    options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    model = {"model_path": args.model} if args.job == "scoring" else {}
    job = build(
        *(stream_table(spark, args.tables, name, **options) for name in tables),
        folder=args.folder,
        **model,
    )
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the named reports over a folder of tables."""
    result = discover_reports()[args.name](spark, args.tables)
    return write_table(result, args.output) if args.output else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paysift", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows of the result to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, trims: bool = False, **paths: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name, meaning in paths.items():
            sub.add_argument(f"--{name}", required=True, help=meaning)
        if trims:
            default = Trim()
            sub.add_argument(
                "--trim",
                nargs=2,
                type=float,
                default=[default.lower, default.upper],
                metavar=("LOWER", "UPPER"),
                help="the quantiles of each file's amounts between which records are kept",
            )
            sub.add_argument(
                "--trim-error",
                type=float,
                default=0.0,
                help="allowed rank error; 0 is exact",
            )
            sub.add_argument(
                "--no-trim", action="store_true", help="keep every clean record"
            )
        return sub

    raw = "folder of raw files"
    tables = "folder of input tables"
    runs = "folder that holds the runs"
    clean = command(_clean, trims=True, input=raw, output=runs)
    clean.add_argument(
        "--files", nargs="+", help="the names to clean; by default all in the folder"
    )
    clean.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="labels the run; a retry must give the same time",
    )
    clean.add_argument(
        "--resume",
        action="store_true",
        help="do nothing, instead of failing, if the run is finished",
    )
    clean.add_argument(
        "--group-bytes",
        type=int,
        default=BYTES_PER_GROUP,
        help="the most input cleaned in one job",
    )
    clean.add_argument(
        "--groups-at-once",
        type=int,
        default=GROUPS_AT_ONCE,
        help="such jobs that run side by side",
    )
    command(_audit, runs=runs).add_argument(
        "--run-time", type=datetime.fromisoformat, required=True
    )
    publishing = command(
        _publish,
        source="output folder of runs or of a backfill",
        destination="folder to publish to",
    )
    publishing.add_argument(
        "--recheck",
        action="store_true",
        help="compare the finished datasets' bytes again too",
    )
    for transfer in (
        publishing,
        command(_copy, source="any folder", destination="folder to copy to"),
    ):
        transfer.add_argument(
            "--range-bytes",
            type=int,
            default=RANGE_BYTES,
            help="the most of a file for one task",
        )
        transfer.add_argument(
            "--trust-sizes",
            action="store_true",
            help="do not reread copies of the right size",
        )
    command(_verify, source="the original folder", destination="its copy")
    command(
        _pseudonymise,
        runs=runs,
        output="folder for the export",
        keyfile="file that holds the secret",
    )
    command(_inventory, runs=runs, listing="the Parquet table to create").add_argument(
        "--store", default=WORKING_STORE, help="the store's name in the listing"
    )
    command(_current, runs=runs, output="the Parquet table to create")
    command(_changes, runs=runs)
    refresh = command(
        _refresh,
        trims=True,
        input=raw,
        table="the clean table",
        progress="folder for saved progress",
    )
    refresh.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_BATCH,
        help="the most input that a stop costs",
    )
    backfilling = command(
        _backfill,
        trims=True,
        source=raw,
        working="folder to stage and clean in",
        published="folder to publish to",
    )
    backfilling.add_argument(
        "--resume",
        action="store_true",
        help="go on after a stop, and keep the finished datasets",
    )
    backfilling.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_COMMIT,
        help="the most that a stop costs",
    )
    for loading in (
        command(_replace, input=raw, table="the clean table"),
        command(
            _merge,
            input=raw,
            folder="folder for the table and the records without an id",
        ),
    ):
        loading.add_argument(
            "--delivered-at",
            type=datetime.fromisoformat,
            help="when the files came again; omit it for the originals",
        )
    command(
        _quarantine,
        input=raw,
        output="new folder for the accepted and the rejected table",
    )
    command(_monthly, input=raw, table="the table to rebuild")
    command(_profile, input=raw)
    command(_train, tables=tables, output="folder for the models").add_argument(
        "method", choices=_TRAINING_JOBS
    )
    command(
        _trial,
        input=raw,
        output="new folder for the records, the models and the report",
    )
    command(
        _score,
        input=raw,
        model="a saved model.json",
        output="the Parquet table to create",
    )

    stream = command(
        _stream, tables=tables, folder="folder for the job's tables and progress"
    )
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("--model", help="a saved model.json, for the scoring job")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )
    stream.add_argument("--batch-bytes", type=int, help="the most input per batch")

    report = command(_report, tables=tables)
    report.add_argument(
        "name", choices=discover_reports(), metavar="name", help="see 'paysift reports'"
    )
    report.add_argument("--output", help="also store the result as a new Parquet table")
    commands.add_parser("reports", help="List the named reports.")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. The master, memory and credentials come from Spark's own configuration."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "reports":
        for name, report in discover_reports().items():
            print(f"{name:34} {inspect.getdoc(report)}")
        return
    if args.command == "stream" and args.job == "scoring" and not args.model:
        parser.error("the scoring job needs --model")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paysift").setLevel(logging.INFO)
    result = args.run(
        SparkSession.builder.appName(f"paysift {args.command}").getOrCreate(), args
    )
    if result is not None:
        result.show(args.show, truncate=False)
