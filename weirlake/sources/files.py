"""Streaming source for Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirlake.storage.paths import StoragePath

# Default micro-batch size when processing a backlog. Limits how much data is cached and reprocessed on retry.
BATCH_BYTES = 8 << 30


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a single Parquet file, or the files in a directory as they arrive."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    source = StoragePath(spark, path)
    if not source.is_file():
        return reader.parquet(path)
    # Spark only streams directories and glob paths. A glob path always works but floods the log with stack traces,
    # so use pathGlobFilter on the parent unless partition discovery could mistake its subdirectories for partitions.
    parent_dir, file_name = source.absolute().rsplit("/", 1)
    if StoragePath(spark, parent_dir).find("*/*"):
        return reader.parquet(f"{parent_dir}/{{{file_name}}}")
    return reader.option("pathGlobFilter", file_name).parquet(parent_dir)
