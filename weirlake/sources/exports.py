"""Readers for both domains' exported logs and tables, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from weirlake.sources.files import stream_files
from weirlake.sources.logs import FileLog


def exported_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exported_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(
        spark,
        f"{data_dir}/{name}.parquet",
        exported_table(spark, data_dir, name).schema,
    )


def exported_log(spark: SparkSession, data_dir: str, name: str) -> FileLog:
    return FileLog(spark, f"{data_dir}/{name}.parquet")
