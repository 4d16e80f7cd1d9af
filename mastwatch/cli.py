"""The command line: ``python -m mastwatch <command> --help`` describes each command."""

from __future__ import annotations

import inspect
import re
import uuid
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from mastwatch.functions.times import DAY, HOUR, MINUTE, SECOND
from mastwatch.jobs import ingest, store
from mastwatch.model import (
    DEFAULT_EXCHANGE,
    KEY,
    KINDS,
    LATE_CHANNEL,
    LATENESS,
    RESULT_CHANNEL,
    WINDOW,
)
from mastwatch.operators.aggregates import ALARM_COUNT, Accumulator, Aggregate, mean
from mastwatch.operators.firings import Windowing
from mastwatch.operators.routing import build_standard_bindings
from mastwatch.operators.watermarks import BoundedDelay, LastN, RollingMin, Watermark
from mastwatch.plans.catalog import PLANS
from mastwatch.session import build_session
from mastwatch.sources import files, uploads
from mastwatch.sources.channels import Channel, channel_root
from mastwatch.sources.files import FileFormat
from mastwatch.sources.tables import BINDINGS, STORED_RESULTS
from mastwatch.streaming import alerts, monitoring, results, tables, tenants
from mastwatch.streaming.accounting import LedgerCountingJob
from mastwatch.streaming.bare_lines import TEXT_LINES, build_plain_text_jobs
from mastwatch.streaming.chain import AlertChain
from mastwatch.streaming.changes import ChangeFeedJob
from mastwatch.streaming.counting import (
    CountingJob,
    ProcessingTimeJob,
    RedeliverySafeJob,
    bounded_sum_job,
)
from mastwatch.streaming.job import Source, StreamJob, finish_all, run_jobs_concurrently
from mastwatch.streaming.loading import ArchiveJob, TextIngestJob, UploadLoaderJob

_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}

# The jobs of the ``stream`` command, each with readers of what it needs from the data folder besides its input.
STREAM_JOBS: dict[str, tuple[Callable[..., StreamJob], Sequence[Callable]]] = {
    "alarm-state": (tables.AlarmStateJob, ()),
    "archive": (ArchiveJob, ()),
    "breach-matches": (alerts.BreachMatchJob, ()),
    "critical-alerts": (results.CriticalAlertJob, ()),
    "delta-firings": (alerts.DeltaTriggerJob, ()),
    "failure-bursts": (tables.FailureBurstJob, ()),
    "findings": (results.OnDemandAnalysisJob, (results.table_history,)),
    "hourly-breaches": (tables.HourlyBreachJob, ()),
    "ingestion-time-counts": (tables.IngestionTimeJob, ()),
    "live-counts": (tables.LiveCountJob, ()),
    "redelivery-safe-counts": (RedeliverySafeJob, ()),
    "result-tee": (results.ResultTeeJob, ()),
    "routed": (tenants.RoutedSinkJob, (BINDINGS.read,)),
    "sensor-health": (monitoring.HealthJob, ()),
    "sliding-alerts": (alerts.SlidingAlertJob, ()),
    "tenant-counts": (tenants.TenantCountingJob, (BINDINGS.read,)),
    "throughput": (monitoring.ThroughputJob, ()),
    "window-sums": (bounded_sum_job, ()),
}
# Those of them that can run without a data folder, on the counting jobs' own results.
RESULT_JOBS: dict[str, Callable[..., StreamJob]] = {
    "critical-alerts": results.MessageAlertJob,
    "findings": results.OnDemandAnalysisJob,
    "result-tee": results.ResultTeeJob,
}


def duration(text: str) -> timedelta:
    if not (parts := re.fullmatch(r"(\d+)([smhd])", text)):
        raise ArgumentTypeError(
            f"{text!r} is not a duration such as 30s, 10m, 1h or 2d"
        )
    return int(parts[1]) * _UNITS[parts[2]]


def watermark(text: str) -> Watermark:
    match text.split(":"):
        case ["last", events]:
            return LastN(int(events))
        case ["rolling", events]:
            return RollingMin(int(events))
        case ["bounded", delay]:
            return BoundedDelay(duration(delay))
    raise ArgumentTypeError(
        f"{text!r} is not a watermark such as last:5, rolling:5 or bounded:5m"
    )


def aggregate(text: str) -> Aggregate | Accumulator:
    if not (parts := re.fullmatch(r"(\w+)=(count|sum|min|max|mean)\((.+)\)", text)):
        raise ArgumentTypeError(
            f"{text!r} is not an aggregate such as alarms=count(1) or peak=max(value)"
        )
    return (
        mean(parts[1], parts[3]) if parts[2] == "mean" else Aggregate(*parts.groups())
    )


def file_format(text: str) -> FileFormat:
    name, *options = text.split(",")
    if not all("=" in option for option in options):
        raise ArgumentTypeError(
            f"{text!r} is not a format such as text, parquet or text,compression=gzip"
        )
    return FileFormat(name, dict(option.split("=", 1) for option in options))


def _get_input_source(job: StreamJob, options: Namespace, channel: str) -> Source:
    if options.data:
        return job.input_from(options.data)
    return Channel(job.spark, channel_root(options.output), channel).feed()


def _resolve_job_name(options: Namespace, name: str) -> str:
    """A job is resumed by its name, so one that should start afresh gets a new name."""
    return name if options.checkpointing else f"{name}-{uuid.uuid4().hex[:8]}"


def _run_jobs(
    jobs: Sequence[StreamJob], inputs: Sequence[Source], options: Namespace
) -> None:
    run_jobs_concurrently(jobs, inputs, SECOND if options.follow else None)
    if options.flush:
        finish_all(jobs)


def _load_csv_job_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame, str, str]:
    records = uploads.extract_line_records(
        uploads.read_folder_lines(spark, options.csv)
    )
    if options.bindings:
        bindings = files.read_table(spark, options.bindings)
    else:
        bindings = build_standard_bindings(spark, options.exchange)
    return records, bindings, options.output, options.exchange


def count(spark: SparkSession, options: Namespace) -> None:
    """Run the standard counting jobs side by side. In event time they also record their rate and an hourly ledger."""
    kinds = [kind for kind in KINDS if not options.job or kind.name in options.job]
    jobs = [
        (
            LedgerCountingJob.standard(
                spark,
                options.output,
                kind,
                name=_resolve_job_name(options, kind.channel),
                strict=options.strict,
            )
            if options.event_time
            else ProcessingTimeJob(
                spark,
                options.output,
                [kind],
                options.clock,
                _resolve_job_name(options, f"{kind.name}-clock"),
            )
        )
        for kind in kinds
    ]
    _run_jobs(
        jobs,
        [
            _get_input_source(job, options, kind.channel)
            for job, kind in zip(jobs, kinds)
        ],
        options,
    )


def custom(spark: SparkSession, options: Namespace) -> None:
    """Run your own variant of the event-time counting job."""
    spec = Windowing(
        options.watermark,
        keys=tuple(options.key),
        aggregates=tuple(options.aggregate or [ALARM_COUNT]),
        size=options.window,
        lateness=options.lateness,
    )
    name = _resolve_job_name(options, options.name or f"custom-{options.channel}")
    channels = {
        "result_channel": options.result_channel,
        "late_channel": options.late_channel,
    }
    job = CountingJob(
        spark, options.output, options.channel, spec, name, options.strict, **channels
    )
    _run_jobs([job], [_get_input_source(job, options, options.channel)], options)


def store_results(spark: SparkSession, options: Namespace) -> None:
    """Upsert the result channel into the result store."""
    job = results.ResultStoreJob(spark, options.output)
    if options.data:
        job.load(STORED_RESULTS.read(spark, options.data))
    _run_jobs([job], [_get_input_source(job, options, RESULT_CHANNEL)], options)


def result_changes(spark: SparkSession, options: Namespace) -> None:
    """Turn the result channel into a feed of signed changes, and keep each station's daily totals."""
    job = ChangeFeedJob(spark, options.output)
    if options.data:
        job.load(STORED_RESULTS.read(spark, options.data))
    _run_jobs([job], [_get_input_source(job, options, RESULT_CHANNEL)], options)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run other streaming jobs side by side, on a data folder or the result channel, resuming where they stopped."""
    names = dict.fromkeys(options.jobs)
    if options.data:
        chosen = (STREAM_JOBS[name] for name in names)
        jobs = [
            new(spark, options.output, *(read(spark, options.data) for read in needs))
            for new, needs in chosen
        ]
    elif names.keys() <= RESULT_JOBS.keys():
        jobs = [RESULT_JOBS[name](spark, options.output) for name in names]
    else:
        raise ValueError(
            f"Only these jobs run without --data: {', '.join(RESULT_JOBS)}"
        )
    _run_jobs(
        jobs, [_get_input_source(job, options, RESULT_CHANNEL) for job in jobs], options
    )


def chain(spark: SparkSession, options: Namespace) -> None:
    """Take CSV files from a folder through counting, the store and critical alerts to findings."""
    stages = AlertChain(spark, options.output, from_folder=True)
    lines = uploads.read_folder_lines(spark, options.csv, as_stream=True)
    with uploads.watching_skipped(spark, options.csv):
        if options.follow:
            stages.follow(lines, SECOND)
        else:
            stages.drain(lines, options.flush).show()


def count_lines(spark: SparkSession, options: Namespace) -> None:
    """Run the counting jobs straight on files of bare JSON messages, and deliver bare JSON."""
    jobs = build_plain_text_jobs(
        spark, options.inputs, options.output, options.source, options.sink
    )
    with uploads.watching_skipped(spark, options.inputs):
        _run_jobs(jobs, [job.feed for job in jobs], options)


def watch_csv(spark: SparkSession, options: Namespace) -> None:
    """Load each CSV file that lands in a folder once into a typed alarm table."""
    lines = uploads.read_folder_lines(spark, options.csv, as_stream=True)
    with uploads.watching_skipped(spark, options.csv):
        _run_jobs([UploadLoaderJob(spark, options.output)], [lines], options)


def publish_csv(spark: SparkSession, options: Namespace) -> None:
    """Publish the records of CSV files as JSON to the channels bound to them."""
    ingest.publish_uploads(*_load_csv_job_inputs(spark, options), options.delivery)


def watch_json(spark: SparkSession, options: Namespace) -> None:
    """Publish each text file that lands in a folder once to a channel, a JSON message per line."""
    job = TextIngestJob(spark, options.output, options.channel)
    with uploads.watching_skipped(spark, options.folder):
        _run_jobs(
            [job],
            [uploads.read_folder_lines(spark, options.folder, as_stream=True)],
            options,
        )


def count_csv(spark: SparkSession, options: Namespace) -> None:
    """Publish the complete window counts of a history of CSV files."""
    ingest.count_uploads(*_load_csv_job_inputs(spark, options))


def daily_report(spark: SparkSession, options: Namespace) -> None:
    """Write the daily overview per station."""
    if options.data:
        stored = STORED_RESULTS.read(spark, options.data)
    else:
        stored = results.ResultStoreJob(spark, options.output).for_reports()
    store.write_daily_report(
        stored, options.output, options.first_day, options.last_day
    )


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made plan on a data folder and save what it returns."""
    plan = PLANS[options.plan]
    writes = (
        {"output": f"{options.output}/{options.plan}"}
        if "output" in inspect.signature(plan).parameters
        else {}
    )
    files.save_table(
        plan(spark, options.data, **writes), f"{options.output}/{options.plan}/result"
    ).show(truncate=60)


def _streaming_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--follow",
        action="store_true",
        help="keep running, instead of stopping when caught up",
    )
    command.set_defaults(flush=False)


def _window_options(command: ArgumentParser) -> None:
    _streaming_options(command)
    command.add_argument(
        "--flush",
        action="store_true",
        help="the input is complete: publish open windows too",
    )


def _counting_options(command: ArgumentParser) -> None:
    _window_options(command)
    command.add_argument(
        "--data",
        help="read this folder's message table, not the channels under the output folder",
    )
    command.add_argument(
        "--checkpointing",
        action="store_true",
        help="resume from the last run with this flag",
    )
    command.add_argument(
        "--strict", action="store_true", help="in event time, fail on a bad message"
    )


def _csv_options(command: ArgumentParser) -> None:
    command.add_argument("csv", help="a CSV file, or a folder of them")
    command.add_argument("--exchange", default=DEFAULT_EXCHANGE)
    command.add_argument(
        "--bindings", help="a bindings table; by default those of the standard jobs"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="mastwatch", description="Alarm analytics for base stations."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable, *option_groups: Callable) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.add_argument(
            "--output",
            required=True,
            help="the durable folder for channels, tables and checkpoints",
        )
        added.set_defaults(action=action)
        for add_options in option_groups:
            add_options(added)
        return added

    command = add(count, _counting_options)
    command.add_argument(
        "--job",
        action="append",
        choices=[kind.name for kind in KINDS],
        help="all by default",
    )
    command.add_argument(
        "--event-time",
        action="store_true",
        help="use the alarms' own times, not the job's clock",
    )
    command.add_argument(
        "--clock",
        choices=["received_at"],
        help="a column that stands in for the wall clock",
    )

    command = add(custom, _counting_options)
    command.add_argument("--channel", required=True)
    command.add_argument("--name", help="tells apart several jobs on one channel")
    command.add_argument("--key", nargs="+", default=KEY, choices=[*KEY, "is_active"])
    command.add_argument("--window", type=duration, default=WINDOW)
    command.add_argument("--lateness", type=duration, default=LATENESS)
    command.add_argument(
        "--watermark",
        type=watermark,
        default="last:5",
        help="last:N, rolling:N or bounded:DURATION",
    )
    command.add_argument(
        "--aggregate",
        type=aggregate,
        action="append",
        help="NAME=count|sum|min|max|mean(SQL)",
    )
    command.add_argument("--result-channel", default="custom.output")
    command.add_argument("--late-channel", default=LATE_CHANNEL)

    command = add(stream, _streaming_options)
    command.add_argument(
        "jobs",
        nargs="+",
        choices=STREAM_JOBS,
        metavar="job",
        help=", ".join(STREAM_JOBS),
    )
    command.add_argument(
        "--data",
        help=f"the folder with the tables; optional for {', '.join(RESULT_JOBS)}",
    )

    command = add(count_lines, _window_options)
    command.add_argument("inputs", help="a folder with a subfolder per input channel")
    for option in ("--source", "--sink"):
        command.add_argument(
            option,
            type=file_format,
            default=TEXT_LINES,
            help="FORMAT[,OPTION=VALUE...]",
        )

    for action in (store_results, result_changes):
        add(action, _streaming_options).add_argument(
            "--data", help="read this folder's result tables instead"
        )
    add(chain, _window_options).add_argument("csv", help="the upload folder")
    add(watch_csv, _streaming_options).add_argument("csv", help="the upload folder")
    add(count_csv, _csv_options)
    add(publish_csv, _csv_options).add_argument(
        "--delivery", help="a name; publishing under it again adds nothing"
    )

    command = add(watch_json, _streaming_options)
    command.add_argument("folder")
    command.add_argument("--channel", required=True)

    command = add(daily_report)
    command.add_argument(
        "--data",
        help="read this folder's stored results, not the store under the output folder",
    )
    command.add_argument("--first-day", type=date.fromisoformat)
    command.add_argument("--last-day", type=date.fromisoformat)

    command = add(run)
    command.add_argument("plan", choices=PLANS, metavar="plan", help=", ".join(PLANS))
    command.add_argument("--data", required=True, help="the folder with the tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    options.action(SparkSession.getActiveSession() or build_session(), options)
