"""Analyze rejected client messages and redrive those that pass validation after a fix."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirlake.functions.payloads import variant_string_or_null
from weirlake.functions.times import utc_date
from weirlake.operators.merges import find_new_rows
from weirlake.operators.messages import parse_lenient
from weirlake.operators.rules import REASON, first_failure_reason, filter_rejected
from weirlake.operators.skew import prefilter_by_batch_keys
from weirlake.plans.clients.lake import ClientLake
from weirlake.plans.clients.records import (
    EVENT_COLUMNS,
    EXPORT_RUN_TIME,
    MESSAGE_FIELDS,
    check,
    client_rules,
    read_exported_messages,
    normalize,
    to_processed_rows,
    with_day_partition,
)
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize, new_scratch_path
from weirlake.storage.zones import unshuffled


def summarize_rule_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages per topic and combination of rule results, with default and email-required outcomes."""
    email_valid, client_id_valid, name_valid = (rule.passes for rule in client_rules())
    rule_results = {
        "email_check": F.when(email_valid, "pass")
        .when(~email_valid, "fail")
        .otherwise("unknown"),
        "id_ok": client_id_valid,
        "name_ok": name_valid,
    }
    outcomes = {
        "outcome": F.coalesce(first_failure_reason(client_rules()), F.lit("accepted")),
        "strict_outcome": F.coalesce(
            first_failure_reason(client_rules(require_email=True)), F.lit("accepted")
        ),
    }
    validated = normalize(messages).withColumns({**rule_results, **outcomes})
    counts = validated.groupBy("source_topic", *rule_results, *outcomes).agg(
        F.count("*").alias("messages")
    )
    return counts.select("source_topic", *rule_results, "messages", *outcomes)


def backlog(dead_letters: DataFrame) -> DataFrame:
    """Count total and first-time rejections per day, topic and reason, with the cumulative backlog."""
    group_cols = ["source_topic", REASON]
    with_reject_day = dead_letters.withColumn(
        "reject_day", utc_date(F.col("processed_at"))
    )
    daily_counts = with_reject_day.groupBy("reject_day", *group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("client_id").alias("client_count"),
    )
    first_rejections = with_reject_day.groupBy(*group_cols, "value").agg(
        F.min("reject_day").alias("reject_day")
    )
    new_counts = first_rejections.groupBy("reject_day", *group_cols).agg(
        F.count("*").alias("new_messages")
    )
    running_total = F.sum("new_messages").over(
        Window.partitionBy(*group_cols).orderBy("reject_day")
    )
    return (
        daily_counts.join(new_counts, ["reject_day", *group_cols], "left")
        .fillna({"new_messages": 0})
        .select(
            "reject_day",
            *group_cols,
            "row_count",
            "new_messages",
            running_total.alias("backlog"),
            "client_count"
        )
    )


def revalidate(dead_letters: DataFrame) -> DataFrame:
    """Reparse and validate each `value`, also accepting a client id sent as a string of digits."""
    parsed = parse_lenient(dead_letters, {**MESSAGE_FIELDS, "client_id": "variant"})
    raw_id = F.col("client_id")
    is_integer = (F.schema_of_variant(raw_id) == "BIGINT") | variant_string_or_null(
        raw_id
    ).rlike(r"\A[0-9]+\z")
    client_id = F.when(is_integer, raw_id.cast("string").try_cast("int").cast("long"))
    return check(
        parsed.withColumn("client_id", client_id).withColumnRenamed(
            "timestamp", "event_timestamp"
        )
    )


def _revalidate_dead_letters(dead_letters: DataFrame) -> DataFrame:
    return revalidate(dead_letters.select(F.struct("*").alias("letter"), "value"))


def redrive(lake: ClientLake, run_time: datetime | None = None) -> DataFrame:
    """Move dead letters that are now valid to the processed zone and return each distinct message's outcome.

    Recovered events are appended only if missing from the processed zone, and before their dead letters are
    deleted, so the job is safe to interrupt and rerun. Only day partitions with a recovered message are
    rewritten. The snapshot is not updated: a stale event would overwrite newer data by being processed last.
    """
    lake.dead_letters.recover()
    dlq = lake.dead_letters.read()
    revalidated = materialize(
        revalidate(
            dlq.groupBy("source_topic", "value").agg(F.count("*").alias("copies"))
        )
    )
    recovered = to_processed_rows(revalidated, run_time or datetime.now(UTC))
    existing = prefilter_by_batch_keys(
        lake.processed.read().select(*EVENT_COLUMNS), recovered, "client_id"
    ).distinct()
    lake.processed.append(find_new_rows(recovered, existing, EVENT_COLUMNS))
    days = lake.dead_letters.partitions_of(
        _revalidate_dead_letters(dlq).filter(F.col(REASON).isNull()).select("letter.*")
    )
    lake.dead_letters.rewrite(
        lambda df: filter_rejected(_revalidate_dead_letters(df)).select("letter.*"),
        days,
        unshuffled,
    )
    return revalidated.select(
        "source_topic",
        "value",
        "copies",
        "event_id",
        "client_id",
        F.col("clean_name").alias("name"),
        F.col("clean_email").alias("email"),
        F.coalesce(REASON, F.lit("recovered")).alias("outcome"),
    )


def client_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation results per rule for the client log, and the impact of requiring an email."""
    return summarize_rule_outcomes(read_exported_messages(spark, data_dir))


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the growth of the dead-letter zone, distinguishing new failures from replayed ones."""
    return backlog(exported_table(spark, data_dir, "client_rejects"))


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive a scratch copy of the dead-letter zone and return the outcomes."""
    lake = ClientLake.at(spark, new_scratch_path(spark))
    lake.dead_letters.append(
        with_day_partition(exported_table(spark, data_dir, "client_rejects"))
    )
    return redrive(lake, EXPORT_RUN_TIME)
