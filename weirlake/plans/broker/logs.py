"""Read the client and sales logs as a single DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.operators.layouts import union_all
from weirlake.plans.clients import records
from weirlake.plans.sales import events
from weirlake.sources.exports import exported_log
from weirlake.sources.logs import is_subscribed

SUBSCRIPTIONS = {
    "client_log": records.TOPIC_PATTERN,
    "sale_log": tuple(events.TOPICS.values()),
}


def read_exported_envelopes(
    spark: SparkSession, data_dir: str, *, subscribed_only: bool
) -> DataFrame:
    """Union both logs, adding `log_name` and a `subscribed` flag for topics that the domain's job consumes."""
    return union_all(
        exported_log(spark, data_dir, log_name)
        .read(topics if subscribed_only else None)
        .withColumns(
            {
                "log_name": F.lit(log_name),
                "subscribed": is_subscribed(F.col("topic"), topics),
            }
        )
        for log_name, topics in SUBSCRIPTIONS.items()
    )
