"""The command line. The cluster, the topic and the serving table are named by environment variables."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from logweir.catalog import discover_queries
from logweir.functions import times
from logweir.functions.levels import LEVELS
from logweir.jobs import hourly
from logweir.jobs import serving as upkeep
from logweir.jobs.archive import LogArchive
from logweir.operators import panels
from logweir.operators.records import to_readable_messages
from logweir.session import build_session
from logweir.settings import ENV_VARS, Settings, SettingsError
from logweir.sources.database import SqlServingTable
from logweir.sources.log_files import read_log_file_stream
from logweir.sources.serving import FolderServingTable
from logweir.sources.stored import StoredTable
from logweir.sources.tables import RECORD_SCHEMA
from logweir.sources.topics import FolderTopic, UnusableMessages
from logweir.streaming.alerts import WaveAlerts
from logweir.streaming.dashboard import REFRESH_INTERVAL, LiveDashboard
from logweir.streaming.late import LateMessageCapture
from logweir.streaming.live import LiveJob
from logweir.streaming.log_files import MinuteCounts
from logweir.streaming.routing import forward_errors, publish_records
from logweir.streaming.servers import ServerSessions, ServerStatus
from logweir.streaming.sinks import ERROR_POLICIES, await_any

_TRACKERS = {"alerts": WaveAlerts, "sessions": ServerSessions, "status": ServerStatus}


def live(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Count the topic's levels in sliding windows, and send changed windows to the console and serving table."""
    if args.quarantine and args.lead is None:
        raise SettingsError("--quarantine needs --lead")
    job = LiveJob(
        length=args.window,
        slide=args.slide,
        levels=args.levels,
        lateness=args.lateness,
        every=args.every,
        lead=args.lead,
        deduplicate=args.deduplicate,
        on_error=args.on_error,
        console_rows=args.console_rows,
    )
    messages = settings.topic(spark, dict(args.option)).subscribe()
    serving = settings.serving_table(spark, create=True, grace=args.grace)
    queries = []
    if args.quarantine:
        quarantine = FolderTopic(spark, args.quarantine)
        queries.append(
            job.quarantine_future(messages, quarantine, f"{args.checkpoint}/quarantine")
        )
    queries.append(job.append_to(messages, serving, f"{args.checkpoint}/counts"))
    if args.every is None:
        for query in queries:
            query.awaitTermination()
    await_any(queries)


def capture_late(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Count the topic into the serving folder, and store the messages that come too late for a window."""
    capture = LateMessageCapture(
        spark,
        args.folder,
        _create_serving_table(spark, settings, args.grace),
        args.lateness,
    )
    capture.follow(
        settings.topic(spark, dict(args.option)).subscribe(),
        args.checkpoint,
        args.every,
    ).awaitTermination()


def dashboard(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Refresh the timeline and the pie from the serving folder until interrupted, and record what they show."""
    panel_data = LiveDashboard(
        spark,
        args.folder,
        _create_serving_table(spark, settings, args.grace),
        args.span,
        args.limit,
    )
    panel_data.keep_refreshing(Event(), args.every)


def track(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Follow the topic and keep a table of wave alerts, server sessions or server status."""
    limit = {} if args.lateness is None else {"lateness": args.lateness}
    if limit and args.table != "alerts":
        raise SettingsError("only alerts keep windows that --lateness could close")
    messages = settings.topic(spark, dict(args.option)).subscribe()
    tracker = _TRACKERS[args.table](spark, args.folder, grace=args.grace)
    tracker.follow(messages, args.checkpoint, args.every, **limit).awaitTermination()


def publish(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Publish Parquet log records to the topic; with a checkpoint, go on as new files land."""
    reader = spark.readStream if args.checkpoint else spark.read
    records = reader.schema(RECORD_SCHEMA).parquet(args.records)
    topic = settings.topic(spark, dict(args.option))
    if query := publish_records(records, topic, args.checkpoint, args.every):
        query.awaitTermination()


def forward(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Forward the topic's errors to another topic on the same brokers, or to a folder if the topic is one."""
    elsewhere = replace(
        settings,
        **{"topic_name" if settings.brokers else "topic_folder": args.destination},
    )
    source, destination = (
        place.topic(spark, dict(args.option)) for place in (settings, elsewhere)
    )
    forward_errors(
        source.subscribe(), destination, args.checkpoint, args.every
    ).awaitTermination()


def count_files(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Keep a table of level counts per minute from the JSON log files that land in a folder."""
    lines = read_log_file_stream(spark, args.logs, dict(args.option))
    counts = MinuteCounts(spark, args.folder, args.grace)
    counts.follow(lines, args.checkpoint, args.every, args.lateness).awaitTermination()


def replay(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Show what the topic retains, as text."""
    return to_readable_messages(settings.topic(spark, dict(args.option)).replay())


def panel(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Show a dashboard panel's data from the serving table."""
    table = settings.serving_table(spark)
    if isinstance(table, SqlServingTable) and args.name in ("timeline", "distribution"):
        serving = table.read_first(args.limit, args.newest)
    elif isinstance(table, FolderServingTable) and args.name == "recent-timeline":
        serving = table.read_recent(args.span, args.now)
    else:
        serving = table.read()
    if args.name == "timeline":
        return panels.timeline(serving, args.limit, args.now, args.span, args.newest)
    if args.name == "distribution":
        return panels.distribution(serving, args.limit, args.newest)
    if args.name == "recent-timeline":
        return panels.recent_timeline(serving, args.limit, args.now, args.span)
    return panels.current_distribution(serving)


def archive(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Add the topic's new messages to the log archive and its quarantine."""
    messages = settings.topic(spark, dict(args.option)).subscribe()
    LogArchive(spark, args.folder).follow(
        messages, f"{args.folder}/_progress"
    ).awaitTermination()


def load_hourly(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Add the messages that arrived on one finished UTC date to the table of hourly counts."""
    messages = settings.topic(spark, dict(args.option)).replay()
    hourly.load_days(
        hourly.filter_by_arrival_date(messages, args.date.date()),
        hourly.hourly_table(spark, args.folder),
    )


def compact(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Write the serving table's latest revisions, one row per window, to a table in a folder."""
    upkeep.compact(
        settings.serving_table(spark).read(), upkeep.compacted_table(spark, args.folder)
    )


def backfill(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Repair a table of windows, which starts from the serving table if it is new, by recounting the topic."""
    windows = upkeep.bootstrap_window_table(
        settings.serving_table(spark).read(), args.folder
    )
    upkeep.backfill(settings.topic(spark, dict(args.option)), windows)


def expire(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Move old windows from the serving folder to an archive folder."""
    upkeep.expire(
        _create_serving_table(spark, settings).stored,
        FolderServingTable(spark, args.folder).stored,
        args.keep,
    )


def superseded(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """List the files of a table in a folder that earlier runs have replaced, and that may now be deleted."""
    for path in StoredTable(spark, args.folder, schema="").superseded(args.age):
        print(path)


def query(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Run a ready-made query on a data folder; `logweir query --help` lists them."""
    return discover_queries()[args.name](spark, args.data_dir)


def _create_serving_table(
    spark: SparkSession, settings: Settings, grace: int | None = None
) -> FolderServingTable:
    if not settings.serving_folder:
        raise SettingsError(f"set {ENV_VARS['serving_folder']}")
    return FolderServingTable(spark, settings.serving_folder, grace)


def _duration(text: str) -> int:
    try:
        return times.to_seconds(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


def _limit(text: str) -> int | None:
    return None if text == "none" else _duration(text)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets `command` to the function that runs it."""
    topic = argparse.ArgumentParser(add_help=False)
    topic.add_argument(
        "--option",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for the Spark source",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of printing some",
    )
    output.add_argument(
        "--rows", type=int, default=50, help="rows to print (default: 50)"
    )
    folder = argparse.ArgumentParser(add_help=False)
    folder.add_argument(
        "--folder", required=True, help="where the command keeps its table"
    )
    grace = argparse.ArgumentParser(add_help=False)
    grace.add_argument(
        "--grace",
        type=_limit,
        default="1 hour",
        help="keep files that this run replaces so long, or 'none' for good",
    )
    lateness = argparse.ArgumentParser(add_help=False)
    lateness.add_argument(
        "--lateness",
        type=_limit,
        help="drop later logs, which bounds the state (default: none)",
    )

    parser = argparse.ArgumentParser(
        "logweir", description=__doc__, epilog=", ".join(ENV_VARS.values())
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command, *parents: argparse.ArgumentParser, **options
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=text, description=text, **options
        )
        added.set_defaults(command=command)
        return added

    def add_stream(
        command, *parents: argparse.ArgumentParser, every: int, optional: bool = False
    ):
        added = add(command, topic, *parents)
        added.add_argument(
            "--checkpoint",
            required=not optional,
            help="shared folder for the saved progress",
        )
        added.add_argument(
            "--every",
            type=_duration,
            default=every,
            help=f"trigger (default: {every} seconds)",
        )
        added.add_argument(
            "--once",
            dest="every",
            action="store_const",
            help="work off what is waiting, then end",
        )
        return added

    argument = add_stream(live, grace, every=times.TRIGGER_INTERVAL).add_argument
    argument(
        "--window",
        type=_duration,
        default=times.WINDOW_LENGTH,
        help="default: %(default)s seconds",
    )
    argument(
        "--slide",
        type=_duration,
        default=times.WINDOW_SLIDE,
        help="default: %(default)s seconds",
    )
    argument(
        "--lateness",
        type=_limit,
        default=times.WATERMARK_DELAY,
        help="or 'none' (default: %(default)s seconds)",
    )
    argument(
        "--levels",
        nargs="+",
        choices=LEVELS,
        default=LEVELS,
        help="the levels to count (default: all)",
    )
    argument(
        "--lead",
        type=_duration,
        help="set aside messages dated more than this after their arrival",
    )
    argument("--quarantine", help="folder for the messages that --lead sets aside")
    argument("--deduplicate", action="store_true", help="count a resent message once")
    argument(
        "--on-error",
        choices=ERROR_POLICIES,
        default="raise",
        help="what a failed write does (default: raise)",
    )
    argument(
        "--console-rows",
        type=int,
        default=20,
        help="changed windows to print per batch (default: 20)",
    )

    add_stream(
        track, folder, grace, lateness, every=times.TRIGGER_INTERVAL
    ).add_argument("table", choices=_TRACKERS)
    add_stream(publish, every=times.TRIGGER_INTERVAL, optional=True).add_argument(
        "records", help="Parquet log records"
    )
    add_stream(forward, every=times.TRIGGER_INTERVAL).add_argument(
        "destination", help="the topic or folder for the errors"
    )
    add_stream(
        count_files, folder, grace, lateness, every=times.TRIGGER_INTERVAL
    ).add_argument("logs", help="folder to watch")
    add(replay, topic, output)

    argument = add(panel, output).add_argument
    argument(
        "name",
        choices=["timeline", "distribution", "recent-timeline", "current-distribution"],
    )
    argument(
        "--limit",
        type=int,
        default=panels.PANEL_ROWS,
        help="serving rows to take (default: %(default)s)",
    )
    argument(
        "--newest",
        action="store_true",
        help="take the last rows by arrival instead of the first",
    )
    argument(
        "--now",
        type=_instant,
        help="end of the time range, in ISO form (default: the newest window)",
    )
    argument(
        "--span", type=_duration, default=panels.PANEL_SPAN, help="default: %(default)s"
    )

    argument = add(dashboard, folder, grace).add_argument
    argument(
        "--every",
        type=_duration,
        default=REFRESH_INTERVAL,
        help="default: %(default)s seconds",
    )
    argument(
        "--limit",
        type=int,
        default=panels.PANEL_ROWS,
        help="windows to show (default: %(default)s)",
    )
    argument(
        "--span", type=_duration, default=panels.PANEL_SPAN, help="default: %(default)s"
    )

    argument = add_stream(
        capture_late, folder, grace, every=times.TRIGGER_INTERVAL
    ).add_argument
    argument(
        "--lateness",
        type=_duration,
        default=times.WATERMARK_DELAY,
        help="default: %(default)s seconds",
    )

    add(archive, topic, folder)
    add(load_hourly, topic, folder).add_argument(
        "date", type=_instant, help="as YYYY-MM-DD"
    )
    add(compact, folder)
    add(backfill, topic, folder)
    add(expire, folder).add_argument(
        "--keep", type=_duration, default="7 days", help="default: %(default)s"
    )
    add(superseded, folder).add_argument(
        "--age", type=_duration, default="1 day", help="least (default: %(default)s)"
    )

    queries = discover_queries()
    listing = "\n".join(
        f"{name}: {inspect.getdoc(function).splitlines()[0]}"
        for name, function in queries.items()
    )
    argument = add(
        query,
        output,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    ).add_argument
    argument("name", choices=queries, metavar="NAME", help="one of the queries below")
    argument("data_dir", help="the folder that holds the input tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    settings = Settings.from_environment()
    try:
        result = args.command(
            SparkSession.getActiveSession() or build_session(settings.master),
            settings,
            args,
        )
    except SettingsError as error:
        parser.error(str(error))
    except StreamingQueryException as error:
        # An error inside a stream reaches Python only as the text of its traceback.
        if refusal := re.search(rf"{UnusableMessages.__name__}: (.*)", str(error)):
            parser.error(refusal[1])
        raise
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
