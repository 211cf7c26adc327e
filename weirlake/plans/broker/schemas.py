"""Detect drift between message payloads and their topics' declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.payloads import field_types, parse_tagged_fields
from weirlake.operators.messages import decode, unpack_struct
from weirlake.plans.broker.logs import read_exported_envelopes
from weirlake.sources.exports import exported_table


def _count_schema_signatures(envelopes: DataFrame) -> DataFrame:
    """Count messages per topic and typed field list. Topics have few distinct lists, so the shuffle is small."""
    tagged = decode(envelopes).withColumn("tagged", parse_tagged_fields(F.col("value")))
    typed = unpack_struct(
        tagged, F.struct(field_types(F.col("value"), F.col("tagged")).alias("fields"))
    )
    return (
        typed.filter(F.col("fields").isNotNull())
        .groupBy("topic", "fields")
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def _deduplicate_fields(fields: Column) -> Column:
    reversed_fields = F.reverse(fields)
    return F.filter(
        reversed_fields,
        lambda field, i: F.array_position(reversed_fields["name"], field["name"])
        == i + 1,
    )


def detect_schema_drift(envelopes: DataFrame, declared_fields: DataFrame) -> DataFrame:
    """Count messages per topic, field and observed type, and compare with (topic, field_name, json_type) rows."""
    expected = declared_fields.groupBy("topic").agg(
        F.collect_set("field_name").alias("expected")
    )
    absent_names = F.array_except(
        F.coalesce("expected", F.array()), F.col("fields.name")
    )
    missing = F.transform(
        absent_names,
        lambda name: F.struct(name.alias("name"), F.lit("missing").alias("json_type")),
    )
    observed_fields = (
        _count_schema_signatures(envelopes)
        .join(expected, "topic", "left")
        .select(
            "*",
            F.inline(F.concat(_deduplicate_fields(F.col("fields")), missing)).alias(
                "field_name", "seen_type"
            ),
        )
        .groupBy("topic", "field_name", "seen_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    observed_type = F.col("seen_type")
    declared_type = F.col("json_type")
    drift_status = (
        F.when(declared_type.isNull(), "undeclared")
        .when(observed_type.isin("null", "missing"), "absent")
        .when(
            (observed_type == declared_type)
            | ((observed_type == "integer") & (declared_type == "number")),
            "ok",
        )
        .otherwise("mistyped")
    )
    return observed_fields.join(
        declared_fields, ["topic", "field_name"], "left"
    ).select(
        "topic",
        "field_name",
        "seen_type",
        drift_status.alias("verdict"),
        "messages",
        "first_seen",
        "last_seen",
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in both logs against the fields declared by their producers."""
    envelopes = read_exported_envelopes(spark, data_dir, subscribed_only=False)
    return detect_schema_drift(
        envelopes, exported_table(spark, data_dir, "topic_fields")
    )
