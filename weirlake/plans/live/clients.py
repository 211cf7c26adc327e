"""Live tables of client activity: purchase sessions and sign-up conversions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirlake.functions.times import interval_literal, to_utc_ntz
from weirlake.operators.layouts import align_to_schema
from weirlake.operators.rules import accepted
from weirlake.operators.sessions import START, Sessionizer, week_number
from weirlake.operators.skew import find_hot_keys, lookup_join, lookup_join_for_batch
from weirlake.plans.clients.records import TOPIC_PATTERN, check, parse_messages
from weirlake.plans.sales.events import topics_for_action, purchases, stream_events
from weirlake.sources.exports import exported_log, exported_stream, exported_table
from weirlake.sources.logs import Log
from weirlake.storage.scratch import new_scratch_path
from weirlake.streaming.batches import MicroBatch, cached, for_each_batch
from weirlake.streaming.tables import KeyedTable, id_range_bucket

PURCHASE_SESSIONS = Sessionizer(
    "client_id", timedelta(minutes=30), ("purchases", "revenue")
)
CONVERSION_PERIOD = timedelta(hours=72)

SESSION_FIELDS = {
    "client_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "purchases": "bigint",
    "revenue": "double",
}
ACTIVITY_FIELDS = {
    "client_id": "bigint",
    "is_signup": "boolean",
    "broker_time": "timestamp",
    "sale_id": "bigint",
}
CONVERSION_FIELDS = {
    "client_id": "bigint",
    "signed_up_at": "timestamp",
    "first_sale_at": "timestamp",
    "early_sales": "bigint",
}


class SessionTable:
    """Purchase sessions per client, partitioned by week. A late-arriving purchase can merge two sessions."""

    def __init__(self, spark: SparkSession, path: str):
        week = week_number(F.col(START))
        sessionize = PURCHASE_SESSIONS.within_weeks
        self._weeks = KeyedTable(
            spark, path, "client_id", week, SESSION_FIELDS, SESSION_FIELDS, sessionize
        )

    def read(self) -> DataFrame:
        return PURCHASE_SESSIONS.across_weeks(self._weeks.read())

    def absorb(self, batch: MicroBatch) -> None:
        metrics = {"purchases": F.lit(1), "revenue": F.coalesce("price", F.lit(0.0))}
        self._weeks.apply(
            PURCHASE_SESSIONS.spans(batch.rows, "timestamp", metrics), batch.name
        )


def start_sessions(
    events: DataFrame,
    table: SessionTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that updates the session table from a stream of typed sales events."""
    return for_each_batch(
        purchases(events).select("client_id", "timestamp", "price"),
        table.absorb,
        checkpoint,
        every,
    )


def _within_conversion_period() -> Column:
    return to_utc_ntz(F.col("broker_time")) <= to_utc_ntz(
        F.col("signed_up_at")
    ) + interval_literal(CONVERSION_PERIOD)


def conversions(activity: DataFrame) -> DataFrame:
    """Aggregate each signed-up client's sales within the conversion period after their first sign-up."""
    broker_time = F.col("broker_time")
    signups = (
        activity.filter("is_signup")
        .groupBy("client_id")
        .agg(F.min(broker_time).alias("signed_up_at"))
    )
    is_early_sale = (
        ~F.col("is_signup")
        & (broker_time >= F.col("signed_up_at"))
        & _within_conversion_period()
    )
    return (
        lookup_join(activity, signups, find_hot_keys(activity, "client_id"), "inner")
        .groupBy("client_id", "signed_up_at")
        .agg(
            F.min(F.when(is_early_sale, broker_time)).alias("first_sale_at"),
            F.count_distinct(F.when(is_early_sale, F.col("sale_id"))).alias(
                "early_sales"
            ),
        )
    )


def conversion_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of new clients and their early sales. Its journal retains sales that arrive before the sign-up."""
    return KeyedTable(
        spark,
        path,
        "client_id",
        id_range_bucket("client_id"),
        ACTIVITY_FIELDS,
        CONVERSION_FIELDS,
        conversions,
    )


def start_conversions(
    client_log: Log,
    sale_log: Log,
    known_clients: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Update conversions from both logs. `known_clients` is a static table of clients whose sign-up predates the logs."""
    known_df = known_clients.select("client_id", F.lit(True).alias("is_known"))

    def process_batch(batch: MicroBatch) -> None:
        clients = known_df.unionByName(
            table.read().select("client_id", "signed_up_at"), allowMissingColumns=True
        )
        # A sign-up time can only move earlier, so events after the client's conversion period are safe to drop.
        is_eligible = F.col("is_known").isNull() & (
            F.col("signed_up_at").isNull() | _within_conversion_period()
        )
        with cached(batch.rows) as activity:
            table.apply(
                lookup_join_for_batch(activity, clients, "client_id").filter(
                    is_eligible
                ),
                batch.name,
            )

    valid_messages = accepted(check(parse_messages(client_log.stream(TOPIC_PATTERN))))
    signups = valid_messages.withColumns(
        {"is_signup": F.lit(True), "broker_time": F.col("kafka_timestamp")}
    )
    sales = stream_events(sale_log, topics_for_action("create")).withColumn(
        "is_signup", F.lit(False)
    )
    events = align_to_schema(signups, ACTIVITY_FIELDS).unionByName(
        align_to_schema(sales, ACTIVITY_FIELDS)
    )
    return for_each_batch(
        events.filter(F.col("client_id").isNotNull()), process_batch, checkpoint, every
    )


def stream_purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale history and return the resulting purchase sessions."""
    root = new_scratch_path(spark)
    table = SessionTable(spark, f"{root}/sessions")
    start_sessions(
        exported_stream(spark, data_dir, "sale_history"), table, f"{root}/checkpoint"
    ).awaitTermination()
    return table.read()


def stream_signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs and return new clients with their purchase metrics for the three days after sign-up."""
    root = new_scratch_path(spark)
    table = conversion_table(spark, f"{root}/conversions")
    logs = (exported_log(spark, data_dir, name) for name in ("client_log", "sale_log"))
    known_clients = exported_table(spark, data_dir, "client_snapshot")
    start_conversions(
        *logs, known_clients, table, f"{root}/checkpoint"
    ).awaitTermination()
    return table.read()
