from pyspark.sql import functions as F

from weirlake.llm.corpus import join_group_results


def test_join_spreads_skewed_group_across_partitions(spark, at_scale):
    skewed_df = spark.range(0, 2400, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS `group`"
    )
    group_results_df = skewed_df.select(
        "group", (F.col("group") + 1).alias("outcome")
    ).distinct()
    joined_df = join_group_results(skewed_df, group_results_df, "group").filter(
        F.col("outcome") == F.col("group") + 1
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2400
    assert max(partition_sizes) < 400
