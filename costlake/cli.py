"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from costlake.functions.times import as_utc
from costlake.operators import responses
from costlake.operators.billing import billed_lines_from_files
from costlake.operators.budgets import LIMIT_FACTOR
from costlake.operators.usage import LOOKBACK_MINUTES
from costlake.plans import ingest, layers, maintenance, refresh, serving
from costlake.plans.lake import Lake
from costlake.queries import all_queries
from costlake.session import build_session
from costlake.sources.database import Database
from costlake.sources.inputs import INPUT_SCHEMAS
from costlake.sources.layers import read_layer
from costlake.sources.star_store import StarStore
from costlake.sources.streams import file_stream, kafka_stream, send_to_kafka
from costlake.sources.tables import Table
from costlake.sources.text_files import (
    read_export_folder,
    read_inventory,
    read_landing_bucket,
    stream_landing_bucket,
)
from costlake.streaming.budgets import BudgetAlerts
from costlake.streaming.job import StreamJob
from costlake.streaming.landing import LandingJob
from costlake.streaming.live_costs import CostTrend, DailyGroupCost
from costlake.streaming.live_sums import LiveForecast
from costlake.streaming.refresh import LakeRefresh
from costlake.streaming.sessions import ActivitySessions
from costlake.streaming.topic import MessageDecoder, Deduplicator, TopicHealth

TOPIC_JOBS = {
    "land": LandingJob,
    "decode": MessageDecoder,
    "dedupe": Deduplicator,
    "health": TopicHealth,
    "trend": CostTrend,
    "group-cost": DailyGroupCost,
    "sessions": ActivitySessions,
    "forecast": LiveForecast,
}

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("costlake").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (ValueError, AnalysisException) as error:
        raise SystemExit(f"costlake: {error}") from error


def _cmd_refresh(spark: SparkSession, args: Namespace) -> None:
    """Load the landed files of a bucket and bring every layer up to date."""
    files = read_landing_bucket(spark, args.bucket)
    inventory = read_inventory(spark, args.inventory) if args.inventory else None
    refresh.hourly_refresh(
        _open_lake(spark, args),
        files,
        args.run_time,
        _build_refresh_options(spark, args),
        inventory,
    )


def _cmd_cleanup(spark: SparkSession, args: Namespace) -> None:
    """List the expired files of a bucket that are not retired yet."""
    files = (
        read_inventory(spark, args.inventory)
        if args.inventory
        else read_landing_bucket(spark, args.bucket)
    )
    _write_or_show(
        maintenance.clean_landing(
            _open_lake(spark, args), files, args.run_time, retire=args.retire_files
        ),
        args,
    )


def _cmd_watch(spark: SparkSession, args: Namespace) -> None:
    """Refresh the lake for each batch of files that lands in a bucket."""
    job = LakeRefresh(
        _open_lake(spark, args), options=_build_refresh_options(spark, args)
    )
    job.start(stream_landing_bucket(spark, args.bucket), args.every).awaitTermination()


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    """Send one Kafka message for each row of a Parquet table of polled responses."""
    cost_responses = _read_input_table(spark, "cost_responses", args.responses)
    send_to_kafka(
        responses.to_messages(responses.classify_responses(cost_responses)),
        args.kafka,
        args.topic,
    )


def _cmd_load_responses(spark: SparkSession, args: Namespace) -> None:
    """Carry a Parquet table of polled responses through every layer."""
    cost_responses = _read_input_table(spark, "cost_responses", args.responses)
    run_date = as_utc(args.run_time).date()
    refresh.load_responses(
        _open_lake(spark, args),
        cost_responses,
        run_date,
        _build_refresh_options(spark, args),
    )


def _cmd_poll(spark: SparkSession, args: Namespace) -> None:
    """Publish one poll over a Parquet table of metered charges, and print the topic folder."""
    lake = _open_lake(spark, args)
    ingest.publish_poll(
        lake,
        _read_input_table(spark, "usage_charges", args.charges),
        args.run_time,
        args.lookback,
    )
    print(lake.polls.folder())


def _cmd_land(spark: SparkSession, args: Namespace) -> None:
    """Write the new messages of the cost topic to the landing area of the lake."""
    refresh.land_messages(
        _open_lake(spark, args), _read_topic_stream(spark, args), args.every
    )


def _cmd_refresh_landed(spark: SparkSession, args: Namespace) -> None:
    """Carry what 'land' has written through every layer."""
    refresh.refresh_landed(
        _open_lake(spark, args),
        as_utc(args.run_time).date(),
        _build_refresh_options(spark, args),
    )


def _cmd_load_topic(spark: SparkSession, args: Namespace) -> None:
    """Run 'land' and then 'refresh-landed'."""
    refresh.land_messages(_open_lake(spark, args), _read_topic_stream(spark, args))
    _cmd_refresh_landed(spark, args)


def _cmd_import_bronze(spark: SparkSession, args: Namespace) -> None:
    """Add the history of a bronze layer that another program wrote."""
    ingest.import_bronze(
        _open_lake(spark, args),
        read_layer(spark, "bronze", args.layer, args.layer_format),
    )


def _cmd_archive(spark: SparkSession, args: Namespace) -> None:
    """Move old intraday snapshots from bronze to the archive."""
    maintenance.archive_old_snapshots(
        _open_lake_with_bronze(spark, args), args.keep_days
    )


def _cmd_closes(spark: SparkSession, args: Namespace) -> None:
    """Apply new and grown ingest days to the table of daily closes."""
    print(
        len(maintenance.catch_up_closes(_open_lake_with_bronze(spark, args))),
        "ingest days applied",
    )


def _cmd_changes(spark: SparkSession, args: Namespace) -> None:
    """Show the changes to gold that refreshes with --publish-changes have made."""
    _write_or_show(
        layers.change_feed(_open_lake(spark, args), args.since_version), args
    )


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of daily billing files, and extend bronze with the days that were never polled."""
    lake = _open_lake(spark, args)
    ingest.load_billing_files(lake, read_export_folder(spark, args.folder))
    print(
        ingest.backfill_bronze(
            lake, billed_lines_from_files(lake.billing.read())
        ).count(),
        "rows added to bronze",
    )


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite bronze with each record once."""
    maintenance.compact_bronze(_open_lake_with_bronze(spark, args))


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Write every resource with its facts as CSV, and print the folder."""
    lake = _open_lake(spark, args)
    _require_table(lake.star)
    serving.export_detail(lake)
    print(lake.detail_export.folder())


def _cmd_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of the lake that are no longer read and may be deleted."""
    for folder in _open_lake(spark, args).superseded():
        print(folder)


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run read-only SQL over the serving tables and reports."""
    lake = _open_lake(spark, args)
    _require_table(lake.star)
    _write_or_show(serving.run_serving_query(lake, args.statement), args)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the cost topic."""
    _run_topic_job(TOPIC_JOBS[args.job](spark, args.location), args)


def _cmd_alerts(spark: SparkSession, args: Namespace) -> None:
    """Keep budget alerts from the cost topic, with limits from a Parquet table of billing lines."""
    _run_topic_job(
        BudgetAlerts(
            spark,
            args.location,
            _read_input_table(spark, "daily_exports", args.exports),
            args.factor,
        ),
        args,
    )


def _run_topic_job(job: StreamJob, args: Namespace) -> None:
    job.start(_read_topic_stream(job.spark, args), args.every).awaitTermination()
    for folder in job.superseded():
        _log.info("No longer read: %s", folder)
    _write_or_show(job.result(), args)


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.database, args.format)


def _open_lake_with_bronze(spark: SparkSession, args: Namespace) -> Lake:
    lake = _open_lake(spark, args)
    lake.bronze.take_over()
    _require_table(lake.bronze)
    return lake


def _require_table(table: Table | StarStore) -> None:
    """Raise if the table was never loaded. Missing tables read as empty, which would hide a mistyped lake path."""
    if not table.version():
        raise ValueError(
            f"{table.location} has never been loaded; check --lake or run a refresh first."
        )


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return kafka_stream(spark, args.kafka, args.topic)
    return file_stream(spark, args.topic, INPUT_SCHEMAS["cost_messages"])


def _read_input_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def _build_refresh_options(
    spark: SparkSession, args: Namespace
) -> refresh.RefreshOptions:
    return refresh.RefreshOptions(
        newest_day_only=args.newest_day_only,
        series_by_name=args.series_by_name,
        stable_keys=args.stable_keys,
        retire_files=args.retire_files,
        publish_changes=args.publish_changes,
        database=Database.configured(spark) if args.copy_to_database else None,
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    lake_opts = ArgumentParser(add_help=False)
    lake_opts.add_argument("--lake", required=True, help="root folder of the lake")
    lake_opts.add_argument(
        "--database", default="costlake", help="catalog database that serves the lake"
    )
    lake_opts.add_argument(
        "--format", default="parquet", help="file format of bronze, silver and gold"
    )

    refresh_opts = ArgumentParser(add_help=False, parents=[lake_opts])
    refresh_opts.add_argument(
        "--newest-day-only",
        action="store_true",
        help="serve only the newest ingest day",
    )
    refresh_opts.add_argument(
        "--series-by-name",
        action="store_true",
        help="one series per name, across groups",
    )
    refresh_opts.add_argument(
        "--stable-keys",
        action="store_true",
        help="keep the keys of the stored dimension",
    )
    refresh_opts.add_argument(
        "--retire-files",
        action="store_true",
        help="retire files that have served their purpose",
    )
    refresh_opts.add_argument(
        "--publish-changes",
        action="store_true",
        help="write changes to gold to the feed",
    )
    refresh_opts.add_argument(
        "--copy-to-database",
        action="store_true",
        help="also load the configured JDBC database",
    )

    bucket_opts = ArgumentParser(add_help=False)
    bucket_opts.add_argument("bucket", help="folder that holds inbound/")
    bucket_opts.add_argument(
        "--inventory", help="Parquet listing by which hidden and empty files expire too"
    )

    time_opts = ArgumentParser(add_help=False)
    time_opts.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )

    trigger_opts = ArgumentParser(add_help=False)
    trigger_opts.add_argument(
        "--every", help="interval such as '5 minutes'; default: stop when drained"
    )

    topic_opts = ArgumentParser(add_help=False)
    topic_opts.add_argument(
        "--topic",
        required=True,
        help="folder of Parquet messages or, with --kafka, a topic name",
    )
    topic_opts.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")

    output_opts = ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="new folder that gets the whole result as Parquet"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="rows to print if there is no --output"
    )

    parser = ArgumentParser(
        prog="costlake", description="Cloud-cost analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _cmd_refresh, refresh_opts, bucket_opts, time_opts)
    add_command(
        "cleanup", _cmd_cleanup, lake_opts, bucket_opts, time_opts, output_opts
    ).add_argument("--retire-files", action="store_true")
    add_command("watch", _cmd_watch, refresh_opts, trigger_opts).add_argument(
        "bucket", help="folder that holds inbound/"
    )
    add_command(
        "load-responses", _cmd_load_responses, refresh_opts, time_opts
    ).add_argument("responses")
    add_command("land", _cmd_land, lake_opts, topic_opts, trigger_opts)
    add_command("refresh-landed", _cmd_refresh_landed, refresh_opts, time_opts)
    add_command("load-topic", _cmd_load_topic, refresh_opts, topic_opts, time_opts)
    add_command("backfill", _cmd_backfill, lake_opts).add_argument("folder")
    add_command("compact", _cmd_compact, lake_opts)
    add_command("archive", _cmd_archive, lake_opts).add_argument(
        "--keep-days", type=int, default=maintenance.KEEP_DAYS
    )
    add_command("closes", _cmd_closes, lake_opts)
    add_command("changes", _cmd_changes, lake_opts, output_opts).add_argument(
        "--since-version", type=int, default=0
    )
    add_command("export", _cmd_export, lake_opts)
    add_command("superseded", _cmd_superseded, lake_opts)
    add_command("sql", _cmd_sql, lake_opts, output_opts).add_argument("statement")

    poll_parser = add_command("poll", _cmd_poll, lake_opts, time_opts)
    poll_parser.add_argument("charges")
    poll_parser.add_argument(
        "--lookback",
        type=int,
        default=LOOKBACK_MINUTES,
        help="minutes before the poll minute",
    )

    import_parser = add_command("import-bronze", _cmd_import_bronze, lake_opts)
    import_parser.add_argument("layer", help="folder with subfolders data_ref=DAY")
    import_parser.add_argument("--layer-format", default="parquet")

    publish_parser = add_command("publish", _cmd_publish)
    publish_parser.add_argument("responses")
    publish_parser.add_argument("topic")
    publish_parser.add_argument(
        "--kafka", required=True, metavar="SERVERS", help="bootstrap servers"
    )

    query_parser = add_command("query", _cmd_query, output_opts)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )

    stream_parser = add_command(
        "stream", _cmd_stream, topic_opts, trigger_opts, output_opts
    )
    stream_parser.add_argument("job", choices=TOPIC_JOBS)
    alerts_parser = add_command(
        "alerts", _cmd_alerts, topic_opts, trigger_opts, output_opts
    )
    alerts_parser.add_argument("exports")
    alerts_parser.add_argument(
        "--factor",
        type=float,
        default=LIMIT_FACTOR,
        help="limit as a multiple of the mean daily bill",
    )
    for job_parser in (stream_parser, alerts_parser):
        job_parser.add_argument(
            "--location",
            required=True,
            help="folder for the job's checkpoint and tables",
        )
    return parser
