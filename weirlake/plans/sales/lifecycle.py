"""Sale lifecycle analytics over create, update and delete events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirlake.functions.amounts import to_money
from weirlake.functions.times import MICROS_PER_HOUR, micros_between, month_start
from weirlake.operators.medians import exact_median
from weirlake.operators.running import count_before, previous, with_running_measures
from weirlake.operators.skew import find_hot_keys
from weirlake.plans.sales.events import EVENT_FIELDS, is_type
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize, replace_snapshot

STATE_FIELDS = {
    "sale_id": "bigint",
    "client_id": "bigint",
    "price": "double",
    "items": "int",
    "created_at": "timestamp_ntz",
    "status": "string",
    "cancelled_at": "timestamp_ntz",
    "reason": "string",
    "updates_applied": "bigint",
}

# Sort a sale's events by timestamp, then by type (create, update, delete). The remaining columns are tiebreakers.
_EVENT_ORDER = (
    "timestamp",
    "type_rank",
    "event_id",
    "client_id",
    "price",
    "items",
    "changed_field",
    "new_value",
    "reason",
)


def _with_type_rank(events: DataFrame) -> DataFrame:
    rank = F.when(is_type("CREATE"), 0).when(is_type("UPDATE"), 1).otherwise(2)
    return events.filter(F.col("sale_id").isNotNull()).select(
        *EVENT_FIELDS, rank.alias("type_rank")
    )


def _updated_value(field: str, pattern: str) -> Column:
    """Return the `new_value` string of an update to `field` if it fully matches `pattern`, otherwise null."""
    is_match = (
        is_type("UPDATE")
        & (F.col("changed_field") == field)
        & F.col("new_value").rlike(rf"\A{pattern}\z")
    )
    return F.when(is_match, F.col("new_value"))


def _new_price() -> Column:
    return _updated_value("price", r"-?[0-9]+(\.[0-9]+)?")


def _new_items() -> Column:
    return _updated_value("items", "[0-9]{1,9}")


def filter_state_events(events: DataFrame) -> DataFrame:
    """Return the events that can affect a sale's current state."""
    affects_state = (
        is_type("CREATE", "DELETE")
        | _new_price().isNotNull()
        | _new_items().isNotNull()
    )
    return events.filter(F.col("sale_id").isNotNull() & affects_state).select(
        *EVENT_FIELDS
    )


def current_state(events: DataFrame) -> DataFrame:
    """Compute each sale's state by applying events from its latest create through the next delete, if any."""
    is_create = is_type("CREATE")
    is_update = is_type("UPDATE")
    is_delete = is_type("DELETE")
    sequenced = with_running_measures(
        _with_type_rank(filter_state_events(events)),
        find_hot_keys(events, "sale_id"),
        _EVENT_ORDER,
        {"step": count_before(), "is_open": previous(F.when(~is_update, is_create))},
        distinct=True,
    )

    def step_when(condition: Column) -> Column:
        return F.when(condition, F.col("step"))

    def steps_after_create(condition: Column) -> Column:
        return F.max(step_when(condition)) - F.max(step_when(is_create))

    def latest_value(name: str, new_value: Column) -> Column:
        value = F.when(is_create, F.col(name)).otherwise(
            new_value.cast(EVENT_FIELDS[name])
        )
        return F.max_by(value, step_when(is_create | new_value.isNotNull())).alias(name)

    # Only updates occur between a create and its last applied update, so their step difference is the update count.
    applied_events = sequenced.filter(is_create | F.col("is_open"))
    is_cancelled = steps_after_create(is_delete) > 0
    return applied_events.groupBy("sale_id").agg(
        F.max_by("client_id", step_when(is_create)).alias("client_id"),
        latest_value("price", _new_price()),
        latest_value("items", _new_items()),
        F.max_by("timestamp", step_when(is_create)).alias("created_at"),
        F.when(is_cancelled, "cancelled").otherwise("active").alias("status"),
        F.when(is_cancelled, F.max_by("timestamp", step_when(is_delete))).alias(
            "cancelled_at"
        ),
        F.when(is_cancelled, F.max_by("reason", step_when(is_delete))).alias("reason"),
        F.greatest(steps_after_create(is_update), F.lit(0)).alias("updates_applied"),
    )


def find_price_changes(events: DataFrame) -> DataFrame:
    """Return each price update with the previous price and the time elapsed since that price was set."""
    price = F.when(is_type("CREATE"), F.col("price")).otherwise(
        _new_price().cast("double")
    )
    price_events = (
        _with_type_rank(events)
        .withColumn("new_price", price)
        .filter(F.col("new_price").isNotNull())
    )
    sequenced = with_running_measures(
        price_events,
        find_hot_keys(events, "sale_id"),
        ["timestamp", "type_rank", "event_id", "new_price"],
        {
            "earlier_changes": count_before(is_type("UPDATE")),
            "before": previous(F.struct("timestamp", "new_price")),
        },
        distinct=True,
    )
    return sequenced.filter(is_type("UPDATE")).select(
        "sale_id",
        (F.col("earlier_changes") + 1).alias("change_no"),
        "event_id",
        F.col("timestamp").alias("changed_at"),
        F.col("before.new_price").alias("old_price"),
        "new_price",
        F.floor(
            micros_between(F.col("before.timestamp"), F.col("timestamp")) / 1000
        ).alias("ms_since_previous"),
    )


def build_revenue_ledger(events: DataFrame) -> DataFrame:
    """Compute daily changes in open sale value from creates, price updates and deletes, with a running balance."""
    zero = to_money(F.lit(0))
    sale_value = (
        F.when(is_type("CREATE"), F.coalesce(to_money(F.col("price")), zero))
        .when(is_type("DELETE"), zero)
        .otherwise(to_money(_new_price()))
    )
    sequenced = with_running_measures(
        _with_type_rank(events)
        .filter(F.col("timestamp").isNotNull())
        .withColumn("worth", sale_value),
        find_hot_keys(events, "sale_id"),
        _EVENT_ORDER,
        {
            "is_open": previous(F.when(~is_type("UPDATE"), is_type("CREATE"))),
            "last_worth": previous(F.col("worth")),
        },
        distinct=True,
    )
    # A closed sale has zero value and ignores updates, so only a create can change its value.
    change = F.when(F.col("is_open"), F.col("worth") - F.col("last_worth")).when(
        is_type("CREATE"), F.col("worth")
    )
    accounts = {"booked": "CREATE", "repriced": "UPDATE", "cancelled": "DELETE"}
    daily_changes = sequenced.groupBy(
        F.col("timestamp").cast("date").alias("event_day")
    ).agg(
        *(
            F.coalesce(F.sum(F.when(is_type(event_type), change)), zero).alias(name)
            for name, event_type in accounts.items()
        )
    )
    # The unpartitioned window is safe because it sorts only one row per calendar day.
    balance = F.sum(F.col("booked") + F.col("repriced") + F.col("cancelled")).over(
        Window.orderBy("event_day")
    )
    return daily_changes.withColumn("balance", balance)


def find_lifecycle_anomalies(events: DataFrame) -> DataFrame:
    """Find sales with zero or multiple creates, multiple deletes, or events before creation or after deletion."""
    is_create = is_type("CREATE")
    is_delete = is_type("DELETE")
    event_time = F.col("timestamp")
    # On timestamp ties, creates sort first and deletes last, so both the before and after checks are strict.
    sequenced = with_running_measures(
        _with_type_rank(events),
        find_hot_keys(events, "sale_id"),
        _EVENT_ORDER,
        {
            "created": previous(F.when(is_create, event_time)),
            "deleted": previous(F.when(is_delete, event_time)),
        },
        distinct=True,
    )
    before_create_count = F.count_if(
        ~is_create & event_time.isNotNull() & F.col("created").isNull()
    )
    sales = sequenced.groupBy("sale_id").agg(
        F.count_if(is_create).alias("creates"),
        F.count_if(is_type("UPDATE")).alias("updates"),
        F.count_if(is_delete).alias("deletes"),
        F.when(F.bool_or(is_create & event_time.isNotNull()), before_create_count)
        .otherwise(0)
        .alias("before_create"),
        F.count_if(~is_delete & F.col("deleted").isNotNull()).alias("after_delete"),
    )
    return sales.filter(
        "creates != 1 OR deletes > 1 OR before_create > 0 OR after_delete > 0"
    )


def summarize_cancellations(events: DataFrame) -> DataFrame:
    """Count cancellations by month and reason, with the exact median hours from creation to cancellation."""
    lifecycle_events = events.filter(is_type("CREATE", "DELETE")).dropna(
        subset=["sale_id", "timestamp"]
    )
    sales = lifecycle_events.groupBy("sale_id").agg(
        F.min(F.when(is_type("CREATE"), F.col("timestamp"))).alias("created_at"),
        F.min(
            F.when(is_type("DELETE"), F.struct("timestamp", "event_id", "reason"))
        ).alias("cancel"),
    )
    micros_to_cancel = micros_between(F.col("created_at"), F.col("cancel.timestamp"))
    cancellations = sales.filter(F.col("cancel").isNotNull()).select(
        month_start(F.col("cancel.timestamp")).alias("cancel_month"),
        F.coalesce(
            F.nullif(F.lower(F.trim("cancel.reason")), F.lit("")), F.lit("unknown")
        ).alias("reason_key"),
        F.when(micros_to_cancel >= 0, micros_to_cancel).alias("waited"),
    )
    keys = ["cancel_month", "reason_key"]
    frequencies = materialize(
        cancellations.groupBy(*keys, "waited").agg(F.count("*").alias("sales"))
    )
    counts = frequencies.groupBy(*keys).agg(
        F.sum("sales").alias("cancellations"),
        F.sum(F.when(F.col("waited").isNotNull(), F.col("sales")).otherwise(0)).alias(
            "matched"
        ),
    )
    medians = exact_median(
        frequencies, keys, "waited", "sales", slice_width=MICROS_PER_HOUR
    )
    return counts.join(
        medians.select(
            *keys, (F.col("median") / MICROS_PER_HOUR).alias("median_hours")
        ),
        keys,
        "left",
    )


def sales_current_state(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Build the curated table with the current price, items and status of each sale in the sale history."""
    return replace_snapshot(
        current_state(exported_table(spark, data_dir, "sale_history")), output_path
    )


def sales_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change in the sale history, with the previous price."""
    return find_price_changes(exported_table(spark, data_dir, "sale_history"))


def sales_revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily booked, repriced and cancelled amounts from the sale history, with a running balance."""
    return build_revenue_ledger(exported_table(spark, data_dir, "sale_history"))


def sales_lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose event history violates the create, update, delete lifecycle."""
    return find_lifecycle_anomalies(exported_table(spark, data_dir, "sale_history"))


def sales_cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancellation reasons and time to cancellation in the sale history, by month."""
    return summarize_cancellations(exported_table(spark, data_dir, "sale_history"))
