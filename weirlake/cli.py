"""Command-line interface. Configure Spark itself through spark-submit or spark-defaults.conf."""

import inspect
import logging
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from weirlake.plans.clients.dead_letters import redrive
from weirlake.plans.clients.ingest import (
    ingest_clients,
    rebuild_clients,
    reprocess_archive,
)
from weirlake.plans.clients.lake import ClientLake
from weirlake.plans.clients.publish import publish_clients
from weirlake.plans.clients.records import TOPIC_PATTERN
from weirlake.plans.index import discover_jobs
from weirlake.plans.live.named import LIVE_TABLES
from weirlake.plans.sales.events import TOPICS
from weirlake.plans.sales.ingest import (
    COMMIT_INTERVAL,
    backfill_days,
    preview,
    restore_trusted,
    run_sales_job,
)
from weirlake.plans.sales.lake import SalesLake
from weirlake.plans.sales.publish import publish_sales
from weirlake.plans.sales.upkeep import compact
from weirlake.plans.shared.mesh import Domain, run_both_domains
from weirlake.plans.shared.privacy import erase_from_lakes, read_erasure_requests
from weirlake.session import build_session
from weirlake.sources.files import BATCH_BYTES
from weirlake.sources.logs import RECORDS_PER_BATCH, Log, open_log
from weirlake.storage.catalog import Database
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import Zone, get_day_partitions
from weirlake.streaming.batches import await_all


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the rows of an outbox table as messages."""
    publish = {"clients": publish_clients, "sales": publish_sales}[args.domain]
    publish(spark.read.parquet(args.outbox), _open_log(spark, args))


def _ingest_clients(spark: SparkSession, args: Namespace) -> None:
    """Process the client messages that have arrived since the last run."""
    lake = _open_client_lake(spark, args)
    if args.first_snapshot and not lake.latest.exists():
        lake.latest.replace(spark.read.parquet(args.first_snapshot))
    options = {
        "topics": args.topics,
        "require_email": args.require_email,
        "keep_new_columns": args.keep_new_columns,
    }
    ingest_clients(
        _open_log(spark, args), lake, args.checkpoint, args.run_time, **options
    )


def _rebuild_clients(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the processed zone, dead letters and snapshot by replaying the full log."""
    log = _open_log(spark, args)
    lake = _open_client_lake(spark, args)
    rebuild_clients(
        log, lake, args.run_time, topics=args.topics, require_email=args.require_email
    )


def _reprocess_clients(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the processed zone, dead letters and snapshot by replaying the raw zone."""
    reprocess_archive(_open_client_lake(spark, args), require_email=args.require_email)


def _redrive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Revalidate dead-letter records and move the valid ones to the processed zone."""
    return (
        redrive(_open_client_lake(spark, args))
        .groupBy("source_topic", "outcome")
        .count()
    )


def _ingest_sales(spark: SparkSession, args: Namespace) -> None:
    """Stream the sales topics into the raw and trusted tables."""
    run_sales_job(
        _open_log(spark, args),
        _open_database(spark, args),
        args.checkpoint,
        _get_trigger_interval(args),
        _get_topics(args),
    )


def _ingest_clients_and_sales(spark: SparkSession, args: Namespace) -> None:
    """Drain both logs from the ingest-clients and ingest-sales checkpoints, then publish the client overview."""
    clients = Domain(
        _open_log(spark, args, args.client_log),
        _open_client_lake(spark, args),
        args.client_checkpoint,
    )
    sales = Domain(
        _open_log(spark, args, args.sale_log),
        _set_up_sales_lake(spark, args),
        args.sale_checkpoint,
    )
    run_both_domains(clients, sales, Snapshot(spark, args.overview))


def _maintain_live_table(spark: SparkSession, args: Namespace) -> None:
    """Stream updates from one log into a live table."""
    start_query = LIVE_TABLES[args.table](_open_log(spark, args), args.root)
    await_all([start_query(args.checkpoint, _get_trigger_interval(args))])


def _backfill_sales(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range in both sales tables from the log, overwriting those partitions."""
    backfill_days(
        _open_log(spark, args),
        _set_up_sales_lake(spark, args),
        args.first_day,
        args.last_day,
        _get_topics(args),
    )


def _restore_sales(spark: SparkSession, args: Namespace) -> None:
    """Restore a date range in the trusted table from the raw table, overwriting those partitions."""
    restore_trusted(
        _set_up_sales_lake(spark, args),
        get_day_partitions(args.first_day, args.last_day),
    )


def _preview_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first events of each partition of a sales topic."""
    return preview(
        _open_log(spark, args), args.action, topics=_get_topics(args)
    ).orderBy("partition_no", "log_offset")


def _compact_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files and deduplicate redelivered rows in the trusted table for a date range."""
    return compact(
        _open_file_sales_lake(spark, args).trusted,
        get_day_partitions(args.first_day, args.last_day),
    ).orderBy("event_day")


def _erase_deleted_clients(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase clients with a delete event from the client stores and both sales tables."""
    return erase_from_lakes(
        read_erasure_requests(_open_log(spark, args)),
        _open_client_lake(spark, args),
        _open_file_sales_lake(spark, args),
    )


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a job on a directory of exported tables; use `list` to see the available jobs."""
    result_df = discover_jobs()[args.job](spark, args.data_dir)
    return result_df.write.parquet(args.output) if args.output else result_df


def _open_log(spark: SparkSession, args: Namespace, address: str | None = None) -> Log:
    return open_log(
        spark,
        address or args.log,
        dict(args.broker_option),
        args.batch_bytes,
        args.batch_records,
    )


def _open_client_lake(spark: SparkSession, args: Namespace) -> ClientLake:
    return ClientLake.at(
        spark, args.clients_root, args.snapshot_name, args.kept_versions
    )


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    return Database(
        spark,
        args.database,
        args.sales_root,
        args.catalog,
        args.format,
        dict(args.table_property),
    )


def _set_up_sales_lake(spark: SparkSession, args: Namespace) -> SalesLake:
    return SalesLake.set_up(_open_database(spark, args))


def _open_file_sales_lake(spark: SparkSession, args: Namespace) -> SalesLake:
    lake = _set_up_sales_lake(spark, args)
    if not isinstance(lake.trusted, Zone):
        raise SystemExit(
            f"{args.command} works on Parquet and ORC tables; other formats have their own procedures"
        )
    return lake


def _get_trigger_interval(args: Namespace) -> timedelta | None:
    return None if args.once else timedelta(seconds=args.every)


def _get_topics(args: Namespace) -> dict[str, str]:
    return {action: getattr(args, f"{action}_topic") for action in TOPICS}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    reader_options, checkpoint_options, trigger_options = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    reader_options.add_argument(
        "--broker-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    reader_options.add_argument(
        "--batch-records",
        type=int,
        default=RECORDS_PER_BATCH,
        help="per batch from a broker",
    )
    reader_options.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="per batch from files"
    )
    log_options = ArgumentParser(add_help=False, parents=[reader_options])
    log_options.add_argument(
        "--log",
        required=True,
        help="a folder of Parquet envelopes, or kafka://host:port",
    )
    checkpoint_options.add_argument(
        "--checkpoint", required=True, help="a durable folder that only this job uses"
    )
    trigger_options.add_argument(
        "--every",
        type=float,
        default=COMMIT_INTERVAL.total_seconds(),
        help="seconds between commits",
    )
    trigger_options.add_argument(
        "--once", action="store_true", help="stop when the log is drained"
    )

    client_options, ingest_options, validation_options = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    client_options.add_argument(
        "--clients-root", required=True, help="the folder that holds the client zones"
    )
    client_options.add_argument(
        "--snapshot-name",
        help="a catalog view that follows the snapshot, for other domains",
    )
    client_options.add_argument(
        "--kept-versions",
        type=int,
        default=2,
        help="snapshot versions that stay readable",
    )
    ingest_options.add_argument(
        "--topics",
        type=re.compile,
        default=TOPIC_PATTERN,
        help="a pattern for whole topic names",
    )
    ingest_options.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="stamp rows with this UTC time instead of now",
    )
    validation_options.add_argument(
        "--require-email", action="store_true", help="reject messages without an email"
    )

    sales_options, topic_options, date_range_options = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    sales_options.add_argument(
        "--sales-root", required=True, help="the folder that holds the sales tables"
    )
    sales_options.add_argument("--catalog", default="spark_catalog")
    sales_options.add_argument("--database", default="sales")
    sales_options.add_argument(
        "--format", default="parquet", help="the format of tables that do not exist yet"
    )
    sales_options.add_argument(
        "--table-property",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    for action, topic in TOPICS.items():
        topic_options.add_argument(f"--{action}-topic", default=topic)
    for name in ("--first-day", "--last-day"):
        date_range_options.add_argument(name, type=date.fromisoformat, required=True)

    parser = ArgumentParser(
        prog="weirlake", description="Turn event logs into lake tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="Name the jobs that run on a folder of exported tables."
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its first rows",
    )
    publish_parser = add_command("publish", _publish, log_options)
    publish_parser.add_argument("domain", choices=["clients", "sales"])
    publish_parser.add_argument(
        "--outbox", required=True, help="a Parquet table of pending events"
    )
    ingest_clients_parser = add_command(
        "ingest-clients",
        _ingest_clients,
        log_options,
        client_options,
        checkpoint_options,
        ingest_options,
        validation_options,
    )
    ingest_clients_parser.add_argument(
        "--first-snapshot",
        help="a plain Parquet snapshot to start from if the lake has none",
    )
    ingest_clients_parser.add_argument(
        "--keep-new-columns",
        action="store_true",
        help="widen a snapshot that has fewer columns",
    )
    add_command(
        "rebuild-clients",
        _rebuild_clients,
        log_options,
        client_options,
        ingest_options,
        validation_options,
    )
    add_command(
        "reprocess-clients", _reprocess_clients, client_options, validation_options
    )
    add_command("redrive", _redrive, client_options)
    add_command(
        "ingest-sales",
        _ingest_sales,
        log_options,
        sales_options,
        checkpoint_options,
        trigger_options,
        topic_options,
    )
    ingest_both_parser = add_command(
        "ingest-both",
        _ingest_clients_and_sales,
        reader_options,
        client_options,
        sales_options,
    )
    for name in (
        "--client-log",
        "--client-checkpoint",
        "--sale-log",
        "--sale-checkpoint",
        "--overview",
    ):
        ingest_both_parser.add_argument(name, required=True)
    follow_parser = add_command(
        "follow", _maintain_live_table, log_options, checkpoint_options, trigger_options
    )
    follow_parser.add_argument("table", choices=LIVE_TABLES)
    follow_parser.add_argument(
        "--root", required=True, help="the folder that holds this table"
    )
    add_command(
        "backfill-sales",
        _backfill_sales,
        log_options,
        sales_options,
        date_range_options,
        topic_options,
    )
    add_command("restore-sales", _restore_sales, sales_options, date_range_options)
    add_command(
        "preview-sales", _preview_sales, log_options, topic_options
    ).add_argument("--action", choices=TOPICS, default="create")
    add_command("compact-sales", _compact_sales, sales_options, date_range_options)
    add_command(
        "erase", _erase_deleted_clients, log_options, client_options, sales_options
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("weirlake").setLevel(logging.INFO)
    result_df = args.handler(SparkSession.getActiveSession() or build_session(), args)
    if result_df is not None:
        result_df.show(50, truncate=40)
