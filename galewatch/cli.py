"""The command line: ``python -m galewatch <command>``, or the same through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from galewatch import schemas
from galewatch.analytics.neighbours import NEIGHBOUR_KM
from galewatch.functions.hazards import CORRECTED_HAZARDS, HAZARDS, Order
from galewatch.jobs import backfills, feeds, merges, reconciliation
from galewatch.jobs.corrections import audit_values
from galewatch.jobs.end_to_end import run_alert_pipeline
from galewatch.jobs.replay import replay_quarantine
from galewatch.jobs.response_index import ResponseIndex
from galewatch.jobs.screening import screen_temperatures
from galewatch.models import forecasts
from galewatch.operators.spatial import Neighbourhoods, Places
from galewatch.operators.stations import Period, parse_catalogue
from galewatch.operators.summary import SummaryRules
from galewatch.plans import get_named_queries
from galewatch.session import build_session, materialize
from galewatch.sources.archive import ROWS_PER_FILE, Damage, DayArchive
from galewatch.sources.files import path_exists
from galewatch.sources.inputs import (
    listed,
    read_lines,
    read_path,
    read_response_files,
    stream_files,
)
from galewatch.sources.store import write_table
from galewatch.sources.topics import FolderTopic, KafkaTopic, Topic
from galewatch.streaming.archive import (
    MAINTENANCE_INTERVAL_BATCHES,
    DedupStream,
    TopicArchiveStream,
    get_message_archive,
)
from galewatch.streaming.changes import RiskChangeStream
from galewatch.streaming.conditions import LatestConditionsStream, SilentLocationStream
from galewatch.streaming.expiry import ExpiringRiskStream
from galewatch.streaming.feeds import CityFeedStream, StationFeedStream
from galewatch.streaming.ice import FrostAfterRainStream
from galewatch.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob
from galewatch.streaming.progress import MonitoredRiskStream
from galewatch.streaming.risk import (
    RiskAlertStream,
    RiskSummaryStream,
    create_station_risk_jobs,
    to_console,
)
from galewatch.streaming.throttle import AlertThrottleStream
from galewatch.streaming.windows import (
    FrostSessionStream,
    HourlyRiskStream,
    SlidingGustStream,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_DATETIME_ARG_KWARGS = {"type": datetime.fromisoformat, "metavar": "TIME"}

TOPIC_STREAMS = {
    job.name: job
    for job in (
        TopicArchiveStream,
        DedupStream,
        AlertThrottleStream,
        ExpiringRiskStream,
        HourlyRiskStream,
        SlidingGustStream,
        FrostSessionStream,
        FrostAfterRainStream,
        LatestConditionsStream,
        SilentLocationStream,
    )
}
MERGE_TARGETS = {"archive": merges.ObservationArchive, "summary": merges.StoredSummary}
MODELS = {
    "rain": forecasts.RainModel,
    "frost": forecasts.FrostForecast,
    "temperature": forecasts.TemperatureForecast,
    "humidity": forecasts.HumidityEstimate,
}


def _parse_key_values(lines: Iterable[str]) -> dict[str, str]:
    pairs = (line.partition("=") for line in lines)
    return {key.strip(): value.strip() for key, _, value in pairs}


def read_properties(path: str) -> dict[str, str]:
    """Read ``key=value`` lines. Credentials belong in such a file, not on the command line."""
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return _parse_key_values(
        line for line in lines if line and not line.startswith("#")
    )


def topic_from_args(args: Arguments) -> Topic:
    if not args.kafka:
        return FolderTopic(args.topic, args.batch_limit)
    client = read_properties(args.kafka_properties) if args.kafka_properties else {}
    return KafkaTopic(args.kafka, args.topic, client, args.batch_limit)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _build_summary_rules(args: Arguments) -> SummaryRules:
    hazards = CORRECTED_HAZARDS if args.corrected_bands else HAZARDS
    return SummaryRules(Order(args.order), hazards, args.drop_unlocated)


def _read_responses(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    path = getattr(args, table)
    return (
        read_response_files(spark.read, path, table)
        if args.json_files
        else read_path(spark, path, table)
    )


def _read_list(spark: SparkSession, path: str, table: str, column: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return read_path(spark, path, table)
    return read_lines(spark, path, column)


def _read_watchlist(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.city:
        return listed(spark, "city", args.city)
    return _read_list(spark, args.watchlist, "city_watchlist", "city")


def _read_station_catalogue(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.station:
        return listed(spark, "station_id", args.station)
    return parse_catalogue(
        _read_list(spark, args.catalogue, "station_catalogue", "line")
    )


def _get_lookback_period(args: Arguments) -> Period | None:
    if args.start:
        return Period(args.start, args.end)
    return Period.looking_back(args.run_time) if args.run_time else None


def _run_streams(jobs: Sequence[StreamJob], source: DataFrame, args: Arguments) -> None:
    """Run jobs on one source until they have caught up, or else until one fails or is interrupted."""
    names = [args.name or jobs[0].name, *(job.name for job in jobs[1:])]
    if args.once:
        for job, name in zip(jobs, names):
            job.catch_up(source, name)
        return
    running = [job.start(source, args.interval, name) for job, name in zip(jobs, names)]
    try:
        source.sparkSession.streams.awaitAnyTermination()
    except KeyboardInterrupt:
        print(f"Stopping. The next run resumes from {args.output}.")
    finally:
        for each in running:
            each.stop()


def city_feed(spark: SparkSession, args: Arguments) -> None:
    """Publish the stored polls of the watched cities."""
    responses = _read_responses(spark, args, "city_responses")
    feeds.publish_cities(
        responses, _read_watchlist(spark, args), topic_from_args(args), args.output
    )


def city_stream(spark: SparkSession, args: Arguments) -> None:
    """Publish polls of the watched cities as they land."""
    if args.json_files:
        responses = read_response_files(
            spark.readStream, args.city_responses, "city_responses"
        )
    else:
        responses = stream_files(
            spark, args.city_responses, schemas.TABLE_SCHEMAS["city_responses"]
        )
    _run_streams(
        [
            CityFeedStream(
                args.output, _read_watchlist(spark, args), topic_from_args(args)
            )
        ],
        responses,
        args,
    )


def station_feed(spark: SparkSession, args: Arguments) -> None:
    """Publish the readings in stored multi-station responses."""
    responses = _read_responses(spark, args, "station_responses")
    wanted = _read_station_catalogue(spark, args)
    feeds.publish_stations(
        responses,
        wanted,
        topic_from_args(args),
        args.output,
        _get_lookback_period(args),
        not args.separate_rain,
    )


def indexed_load(spark: SparkSession, args: Arguments) -> None:
    """Publish a period from stored responses, opening only those that an index places in it."""
    index = ResponseIndex(args.output, args.station_responses, args.json_files)
    index.load(
        _read_station_catalogue(spark, args),
        topic_from_args(args),
        _get_lookback_period(args) or Period.looking_back(_utc_now()),
    )


def station_stream(spark: SparkSession, args: Arguments) -> None:
    """Publish the flat export as it lands, holding readings until their station is in the directory."""
    entries = stream_files(
        spark, args.directory, schemas.TABLE_SCHEMAS["station_directory"]
    )
    readings = stream_files(
        spark,
        args.readings,
        schemas.TABLE_SCHEMAS["station_readings"],
        args.batch_limit,
    )
    _run_streams(
        [StationFeedStream(args.output, entries, topic_from_args(args))], readings, args
    )


def station_load(spark: SparkSession, args: Arguments) -> None:
    """Publish a period of the flat export, by default from two hours ago to the end of today."""
    feeds.publish_period(
        read_path(spark, args.readings, "station_readings"),
        read_path(spark, args.directory, "station_directory"),
        _read_station_catalogue(spark, args),
        _get_lookback_period(args) or Period.looking_back(_utc_now()),
        topic_from_args(args),
    )


def station_backfill(spark: SparkSession, args: Arguments) -> None:
    """Store the whole flat export as named, cleaned observations by day."""
    readings = read_path(spark, args.readings, "station_readings")
    backfills.backfill_station_history(
        readings, read_path(spark, args.directory, "station_directory"), args.output
    )


def risk(spark: SparkSession, args: Arguments) -> None:
    """Follow the topic, and keep a table of the current alerts or of the summary behind them."""
    job_class = RiskSummaryStream if args.summary else RiskAlertStream
    job = job_class(
        args.output, _build_summary_rules(args), to_console if args.console else None
    )
    _run_streams([job], topic_from_args(args).stream(spark), args)


def risk_changes(spark: SparkSession, args: Arguments) -> None:
    """Follow the topic, append every change of a level, and notify those that alert."""
    job = RiskChangeStream(args.output, _build_summary_rules(args), args.notify)
    _run_streams([job], topic_from_args(args).stream(spark), args)


def risk_monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep the running summary, and a table of each batch's size, backlog and duration."""
    topic = topic_from_args(args)
    size = None if args.kafka else lambda session: topic.read(session).count()
    job = MonitoredRiskStream(
        args.output, _build_summary_rules(args), topic_size=size, interval=args.interval
    )
    _run_streams([job], topic.stream(spark), args)


def station_risk(spark: SparkSession, args: Arguments) -> None:
    """Follow the flat export, keep the worst levels per listed station and set other readings aside."""
    jobs = create_station_risk_jobs(
        args.output, read_path(spark, args.directory, "station_directory")
    )
    _run_streams(
        jobs,
        stream_files(spark, args.readings, schemas.TABLE_SCHEMAS["station_readings"]),
        args,
    )


def risk_backfill(spark: SparkSession, args: Arguments) -> None:
    """Store the summary and the alerts of an archive of observations."""
    backfills.backfill_risk(
        read_path(spark, args.observations, "observations"),
        args.output,
        _build_summary_rules(args),
    )


def feeds_to_alerts(spark: SparkSession, args: Arguments) -> None:
    """Publish both feeds and turn the topic into alerts, in one run."""
    run_alert_pipeline(
        _read_responses(spark, args, "city_responses"),
        _read_watchlist(spark, args),
        _read_responses(spark, args, "station_responses"),
        _read_station_catalogue(spark, args),
        topic_from_args(args),
        args.output,
        _build_summary_rules(args),
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Follow the topic with one of the other streaming jobs."""
    _run_streams(
        [TOPIC_STREAMS[args.job](args.output)],
        topic_from_args(args).stream(spark),
        args,
    )


def validate(spark: SparkSession, args: Arguments) -> None:
    """Store the topic's sound messages, and quarantine the others with a verdict."""
    backfills.validate_and_quarantine(topic_from_args(args).read(spark), args.output)


def replay(spark: SparkSession, args: Arguments) -> None:
    """Repair the quarantine that `validate` or an earlier replay left in a folder, and publish what is sound."""
    quarantine = backfills.quarantine_table(args.quarantine)
    if not quarantine.exists(spark):
        raise FileNotFoundError(f"there is no quarantine in {args.quarantine}")
    directory = read_path(spark, args.directory, "station_directory")
    repairs = replay_quarantine(
        quarantine.read(spark), directory, topic_from_args(args), args.output
    )
    repairs.groupBy("rejected_as", "verdict").count().orderBy(
        "rejected_as", "verdict"
    ).show(100)


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """Audit an archive of observations against the flat export, and with --topic publish what it lacks."""
    directory = read_path(spark, args.directory, "station_directory")
    inputs = (
        read_path(spark, args.readings, "station_readings"),
        directory,
        _read_station_catalogue(spark, args),
        read_path(spark, args.observations, "observations"),
    )
    lacking = reconciliation.reconcile(*inputs, args.output).reload
    if args.periods:
        write_table(reconciliation.find_feed_outages(*inputs), args.output, "periods")
    if args.values:
        lacking = lacking.unionByName(audit_values(*inputs, args.output).corrections)
    if args.topic:
        reconciliation.publish_readings(
            lacking, directory, topic_from_args(args), args.output
        )


def screen(spark: SparkSession, args: Arguments) -> None:
    """Quarantine faulty temperatures in the flat export, and store the heat and frost alerts that stand."""
    places = Places.of_stations(read_path(spark, args.directory, "station_directory"))
    readings = read_path(spark, args.readings, "station_readings")
    screen_temperatures(
        readings, Neighbourhoods.within(places, NEIGHBOUR_KM), args.output
    )


def archive(spark: SparkSession, args: Arguments) -> None:
    """Land the topic in an archive by day that compacts itself and keeps a number of days."""
    job = TopicArchiveStream(args.output, args.keep_days, args.maintain_every)
    _run_streams([job], topic_from_args(args).stream(spark), args)


def _open_archive(spark: SparkSession, args: Arguments) -> DayArchive:
    messages = get_message_archive(args.archive)
    if not path_exists(spark, messages.path):
        raise FileNotFoundError(f"there is no archive in {args.archive}")
    return messages


def maintain_archive(spark: SparkSession, args: Arguments) -> None:
    """Compact an archive, drop its old days, and print the unused paths of earlier runs for you to delete."""
    for path in _open_archive(spark, args).maintain(
        spark, args.retain_from, args.rows_per_file
    ):
        print(path)


def _report_corrupt_files(damaged: Sequence[Damage], fail: bool = True) -> None:
    for damage in damaged:
        print(*damage, sep="\t")
    if damaged and fail:
        raise SystemExit(
            f"galewatch: {sum(damage.rows for damage in damaged)} messages are in damaged files"
        )


def verify_archive(spark: SparkSession, args: Arguments) -> None:
    """Hold an archive's merged files against its manifest. Print the damaged ones, and fail if there are any."""
    _report_corrupt_files(
        _open_archive(spark, args).verify(spark, args.first_day, args.last_day)
    )


def restore_archive(spark: SparkSession, args: Arguments) -> None:
    """Rebuild an archive's damaged files from the topic. Print those that cannot be, and fail or write them off."""
    stored = _open_archive(spark, args)
    days = (args.first_day, args.last_day)
    left = TopicArchiveStream(args.archive).restore(
        topic_from_args(args).read(spark), *days
    )
    if left and args.write_off:
        left = stored.write_off(spark, *days)
    _report_corrupt_files(left, fail=not args.write_off)


def republish(spark: SparkSession, args: Arguments) -> None:
    """Publish an archive of observations again."""
    feeds.republish_archive(
        read_path(spark, args.observations, "observations"), topic_from_args(args)
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the topic into a stored archive or summary, which --observations loads first."""
    target = MERGE_TARGETS[args.target](args.output)
    if args.observations:
        target.load(read_path(spark, args.observations, "observations"))
    target.merge(topic_from_args(args).read(spark), _utc_now().isoformat())


def merge_readings(spark: SparkSession, args: Arguments) -> None:
    """Merge station responses into the stored readings, which --readings loads first."""
    archive = merges.ReadingArchive(args.output)
    if args.readings:
        archive.load(read_path(spark, args.readings, "station_readings"))
    archive.merge(
        _read_responses(spark, args, "station_responses"), _utc_now().isoformat()
    )


def daily_refresh(spark: SparkSession, args: Arguments) -> None:
    """Redo the days in the table of daily risks that have received observations."""
    observations = read_path(spark, args.observations, "observations")
    print(
        *merges.refresh_daily_risk(observations, args.output, args.since, args.until),
        sep="\n",
    )


def _build_model(spark: SparkSession, args: Arguments) -> forecasts.StationModel:
    if args.kind != "temperature":
        return MODELS[args.kind](args.model)
    return forecasts.TemperatureForecast(
        args.model, read_path(spark, args.directory, "station_directory")
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Learn a model from the readings before a moment, and save it."""
    model = _build_model(spark, args)
    prepared = model.prepare(read_path(spark, args.readings, "station_readings"))
    model.train(materialize(prepared), args.before or _utc_now())


def score(spark: SparkSession, args: Arguments) -> None:
    """Apply a saved model to the readings from a moment on, and store its estimates."""
    if not path_exists(spark, args.model):
        raise FileNotFoundError(f"no model has been trained into {args.model}")
    model = _build_model(spark, args)
    prepared = model.prepare(read_path(spark, args.readings, "station_readings"))
    write_table(model.score(prepared, args.since), args.output, args.kind)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a data folder, and store or show its result."""
    result = get_named_queries()[args.query](spark, args.data)
    if args.output:
        write_table(result, args.output, args.query)
    else:
        result.show(truncate=False)


def _topic_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--topic", required=required, help="a folder, or with --kafka the topic's name"
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    parser.add_argument(
        "--kafka-properties",
        metavar="FILE",
        help="Kafka client properties, such as the login",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most files, or Kafka messages, to read per micro-batch",
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="how often to look for new data",
    )
    parser.add_argument("--once", action="store_true", help="stop after catching up")
    parser.add_argument("--name", help="the streaming query's name")


def _rule_options(parser: argparse.ArgumentParser) -> None:
    orders = [order.value for order in Order]
    parser.add_argument(
        "--order",
        choices=orders,
        default=Order.LEXICAL.value,
        help="how levels compare",
    )
    parser.add_argument(
        "--drop-unlocated",
        action="store_true",
        help="ignore observations without a location",
    )
    parser.add_argument(
        "--corrected-bands",
        action="store_true",
        help="close heat gaps, skip unknown humidity",
    )


def _response_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--json-files",
        action="store_true",
        help="responses are one file each, not a Parquet table",
    )


def _city_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--city-responses", required=True, metavar="PATH")
    choice = parser.add_mutually_exclusive_group(required=True)
    choice.add_argument(
        "--watchlist",
        metavar="PATH",
        help="a text file with one city per line, or a .parquet table",
    )
    choice.add_argument("--city", nargs="+")


def _station_options(parser: argparse.ArgumentParser) -> None:
    choice = parser.add_mutually_exclusive_group(required=True)
    choice.add_argument(
        "--catalogue",
        metavar="PATH",
        help="a file of stations[]=<id>& lines, or a .parquet table",
    )
    choice.add_argument("--station", nargs="+", metavar="ID")


def _period_options(parser: argparse.ArgumentParser) -> None:
    choice = parser.add_mutually_exclusive_group()
    choice.add_argument(
        "--run-time",
        **_DATETIME_ARG_KWARGS,
        help="from two hours before this to the end of its day, in UTC",
    )
    choice.add_argument("--start", **_DATETIME_ARG_KWARGS, help="included")
    parser.add_argument("--end", **_DATETIME_ARG_KWARGS, help="excluded")


def _day_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--first-day", type=date.fromisoformat, default=date.min, metavar="DAY"
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, default=date.max, metavar="DAY"
    )


def _model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("kind", choices=MODELS)
    parser.add_argument(
        "--directory",
        metavar="PATH",
        help="the station directory, needed for temperature",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="galewatch",
        description="Weather feeds, hazard labels and alerts on Spark.",
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(
        dest="command_name", required=True, metavar="command"
    )

    def add(
        command: Command,
        paths: str,
        *options: Callable[[argparse.ArgumentParser], None],
    ):
        purpose = inspect.getdoc(command)
        sub = commands.add_parser(
            command.__name__.replace("_", "-"), help=purpose, description=purpose
        )
        sub.set_defaults(command=command)
        for flag in paths.split():
            sub.add_argument(flag, required=True, metavar="PATH")
        for add_options in options:
            add_options(sub)
        return sub

    publishing = (_response_options, _topic_options)
    add(city_feed, "--output", _city_options, *publishing)
    add(city_stream, "--output", _city_options, *publishing, _stream_options)
    sub = add(
        station_feed,
        "--station-responses --output",
        _station_options,
        _period_options,
        *publishing,
    )
    sub.add_argument(
        "--separate-rain",
        action="store_true",
        help="a missing rain field does not zero the other",
    )
    add(
        indexed_load,
        "--station-responses --output",
        _station_options,
        _period_options,
        *publishing,
    )
    add(
        station_stream,
        "--readings --directory --output",
        _topic_options,
        _stream_options,
    )
    add(
        station_load,
        "--readings --directory",
        _station_options,
        _period_options,
        _topic_options,
    )
    add(station_backfill, "--readings --directory --output")
    sub = add(risk, "--output", _topic_options, _stream_options, _rule_options)
    sub.add_argument(
        "--summary",
        action="store_true",
        help="deliver the summary instead of the alerts",
    )
    sub.add_argument("--console", action="store_true", help="also print each batch")
    sub = add(risk_changes, "--output", _topic_options, _stream_options, _rule_options)
    sub.add_argument(
        "--notify",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="takes a row and a token",
    )
    add(risk_monitor, "--output", _topic_options, _stream_options, _rule_options)
    add(station_risk, "--readings --directory --output", _stream_options)
    add(risk_backfill, "--observations --output", _rule_options)
    add(
        feeds_to_alerts,
        "--station-responses --output",
        _city_options,
        _station_options,
        *publishing,
        _rule_options,
    )
    add(stream, "--output", _topic_options, _stream_options).add_argument(
        "job", choices=TOPIC_STREAMS
    )
    add(validate, "--output", _topic_options)
    add(replay, "--quarantine --directory --output", _topic_options)
    sub = add(
        reconcile, "--readings --directory --observations --output", _station_options
    )
    sub.add_argument(
        "--periods",
        action="store_true",
        help="also store each station's missed periods",
    )
    sub.add_argument(
        "--values",
        action="store_true",
        help="also find values that the provider has corrected since",
    )
    _topic_options(sub, required=False)
    add(screen, "--readings --directory --output")
    sub = add(archive, "--output", _topic_options, _stream_options)
    sub.add_argument(
        "--keep-days",
        type=int,
        required=True,
        help="days of observation to keep before today",
    )
    sub.add_argument(
        "--maintain-every",
        type=int,
        default=MAINTENANCE_INTERVAL_BATCHES,
        metavar="BATCHES",
    )
    sub = add(maintain_archive, "--archive")
    sub.add_argument(
        "--retain-from",
        type=date.fromisoformat,
        required=True,
        metavar="DAY",
        help="first day to keep",
    )
    sub.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    add(verify_archive, "--archive", _day_options)
    sub = add(restore_archive, "--archive", _day_options, _topic_options)
    sub.add_argument(
        "--write-off",
        action="store_true",
        help="give up the files that cannot be rebuilt, for good",
    )
    add(republish, "--observations", _topic_options)
    sub = add(merge, "--output", _topic_options)
    sub.add_argument("target", choices=MERGE_TARGETS)
    sub.add_argument("--observations", metavar="PATH")
    add(merge_readings, "--station-responses --output", _response_options).add_argument(
        "--readings", metavar="PATH"
    )
    sub = add(daily_refresh, "--observations --output")
    sub.add_argument(
        "--since", **_DATETIME_ARG_KWARGS, help="the --until of the previous run"
    )
    sub.add_argument(
        "--until", **_DATETIME_ARG_KWARGS, help="ignore rows that arrived from then on"
    )
    add(train, "--readings --model", _model_options).add_argument(
        "--before", **_DATETIME_ARG_KWARGS, help="by default now"
    )
    add(score, "--readings --model --output", _model_options).add_argument(
        "--since", **_DATETIME_ARG_KWARGS, required=True
    )
    sub = add(query, "--data")
    sub.add_argument(
        "query",
        choices=get_named_queries(),
        metavar="NAME",
        help="see the command `queries`",
    )
    sub.add_argument(
        "--output",
        metavar="PATH",
        help="store the result in a table of its name in this folder",
    )
    commands.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if "start" in args and bool(args.start) != bool(args.end):
        parser.error("--start and --end go together")
    if getattr(args, "kind", None) == "temperature" and not args.directory:
        parser.error("the temperature model needs --directory")
    if args.command is None:
        for name, function in get_named_queries().items():
            print(f"{name:30}{inspect.getdoc(function)}")
        return
    settings = _parse_key_values(args.conf)
    spark = SparkSession.getActiveSession() or build_session(
        f"galewatch {args.command_name}", args.master, settings
    )
    try:
        args.command(spark, args)
    except (FileExistsError, FileNotFoundError, AnalysisException) as problem:
        parser.exit(1, f"galewatch: {problem}\n")
