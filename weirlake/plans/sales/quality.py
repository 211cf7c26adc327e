"""Data quality checks and profiling for the trusted table, which the sales job loads without validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.text import is_non_empty
from weirlake.functions.times import epoch_micros
from weirlake.operators.rules import REASON, Rule, accepted, filter_rejected, validate
from weirlake.plans.sales.events import (
    DAY_FIELDS,
    EVENT_FIELDS,
    TRUSTED_FIELDS,
    is_type,
    with_event_day,
)
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import new_scratch_path
from weirlake.storage.zones import Zone

REJECTED_FIELDS = {**EVENT_FIELDS, REASON: "string", **DAY_FIELDS}

_PROFILE_VALUE_FIELDS = {"text": "string", "real": "double", "whole": "bigint"}


def sales_rules() -> list[Rule]:
    """Return the validation rules for a typed event, in evaluation order."""
    not_create = ~is_type("CREATE")
    not_update = ~is_type("UPDATE")
    return [
        Rule("invalid_event_id", is_non_empty(F.col("event_id"))),
        Rule("invalid_sale_id", F.col("sale_id").isNotNull()),
        Rule("invalid_timestamp", F.col("timestamp").isNotNull()),
        Rule("invalid_client_id", not_create | F.col("client_id").isNotNull()),
        Rule("invalid_price", not_create | (F.col("price") > 0), null_fails=True),
        Rule("invalid_items", not_create | (F.col("items") >= 1), null_fails=True),
        Rule(
            "invalid_change",
            not_update
            | (F.col("changed_field").isNotNull() & F.col("new_value").isNotNull()),
        ),
    ]


def split_by_validity(
    events: DataFrame,
    clean_zone: Zone,
    dead_letter_zone: Zone,
    batch_name: str = "history",
) -> None:
    """Append events to the clean or dead-letter zone, once per batch name. Reading twice is cheaper than caching."""
    validated = validate(with_event_day(events), sales_rules())
    run_concurrently(
        events.sparkSession,
        lambda: clean_zone.append(accepted(validated), batch_name),
        lambda: dead_letter_zone.append(filter_rejected(validated), batch_name),
    )


def _to_profile_value(name: str, dtype: str) -> Column:
    """Convert a column's value to a struct whose schema is shared by all columns, keeping distinct values distinct."""
    value = epoch_micros(F.col(name)) if dtype == "timestamp_ntz" else F.col(name)
    target = {"string": "text", "double": "real"}.get(dtype, "whole")
    fields = (
        F.lit(value if field == target else None).cast(sql_type).alias(field)
        for field, sql_type in _PROFILE_VALUE_FIELDS.items()
    )
    return F.struct(F.lit(name).alias("column_name"), *fields)


def profile_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Compute row, null and exact distinct counts and min/max of each non-grouping column per group, in one scan.

    Supports string, integer, double and timestamp_ntz columns. Min and max are reported as lengths
    for strings and as epoch milliseconds for timestamps.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name != group_col}
    unpivoted = df.select(
        group_col,
        F.inline(
            F.array(*(_to_profile_value(name, dtype) for name, dtype in dtypes.items()))
        ),
    )
    value_counts = unpivoted.groupBy(
        group_col, "column_name", *_PROFILE_VALUE_FIELDS
    ).agg(F.count("*").alias("rows"))
    is_timestamp = F.col("column_name").isin(
        [name for name, dtype in dtypes.items() if dtype == "timestamp_ntz"]
    )
    numeric_value = F.coalesce(
        F.length("text"),
        F.col("real"),
        F.col("whole") / F.when(is_timestamp, 1000).otherwise(1),
    )
    return value_counts.groupBy(group_col, "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(numeric_value.isNull(), F.col("rows")).otherwise(0)).alias(
            "null_count"
        ),
        F.count(numeric_value).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def sales_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sale history into clean and rejected events and return the dead-letter rows."""
    root = new_scratch_path(spark)
    clean_zone = Zone(spark, f"{root}/clean", TRUSTED_FIELDS)
    dead_letter_zone = Zone(
        spark, f"{root}/dlq", REJECTED_FIELDS, partition_by=("year", "month")
    )
    split_by_validity(
        exported_table(spark, data_dir, "sale_history"), clean_zone, dead_letter_zone
    )
    return dead_letter_zone.read().drop(*DAY_FIELDS)


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each column of the sale history, by event type."""
    return profile_columns(
        exported_table(spark, data_dir, "sale_history"), "event_type"
    )
