"""Helpers for building small test inputs and comparing results."""

import json
import math
import uuid
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from weirlake.sources.logs import ENVELOPE_FIELDS, FileLog

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def write_table(path, fields, records):
    """Write dicts to a single Parquet file. Missing keys become nulls."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in fields.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df):
    """Collect a DataFrame's rows as dicts, converting timezone-aware timestamps to UTC."""
    return [_normalize_to_utc(row) for row in df.toArrow().to_pylist()]


def _normalize_to_utc(row):
    return {
        name: value.astimezone(UTC) if getattr(value, "tzinfo", None) else value
        for name, value in row.items()
    }


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    row_tuples = (
        tuple(row.values()) for row in rows(df.select(*columns) if columns else df)
    )
    return sorted(row_tuples, key=_sort_key)


def _sort_key(values):
    non_float_keys = [
        (value is not None, value) for value in values if not isinstance(value, float)
    ]
    return (
        [value is not None for value in values],
        non_float_keys,
        [value for value in values if isinstance(value, float)],
    )


def query_duckdb(data_dir, statement):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return [
            _normalize_to_utc(row)
            for row in connection.sql(statement).to_arrow_table().to_pylist()
        ]


def assert_rows_equal(actual, expected):
    """Assert that rows and columns match, ignoring order and allowing for floating-point rounding."""
    actual, expected = (
        rows(dataset) if isinstance(dataset, DataFrame) else list(dataset)
        for dataset in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    columns = list(expected[0])
    sorted_datasets = (
        sorted(dataset, key=lambda row: _sort_key([row[name] for name in columns]))
        for dataset in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_datasets):
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in columns
        ), f"{actual_row} instead of {expected_row}"


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-13, abs_tol=1e-7)
    return actual == expected


def get_file_mtimes(directory):
    """Return the modification time of every file under the directory, including hidden files."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def simulate_executor_loss(spark):
    """Simulate executor loss by discarding shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.sc().env().executorId()
    )
    for rdd_id in list(java_context.getPersistentRDDs().keySet()):
        java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)


class FileLogProducer:
    """Test producer that appends messages to a file-backed log."""

    def __init__(self, spark, log_dir):
        self.log = FileLog(spark, str(log_dir))
        self._offset = 0
        Path(log_dir).mkdir(parents=True)

    def send(self, topic, *values, at=NEW_YEAR):
        """Append one message per value. Dicts are serialized as JSON; bytes and None are sent unchanged."""
        records = []
        for value in values:
            self._offset += 1
            payload = json.dumps(value).encode() if isinstance(value, dict) else value
            position = {"topic": topic, "partition_no": 0, "log_offset": self._offset}
            records.append({**position, "value": payload, "timestamp": at})
        self.add(records)

    def add(self, records):
        """Write records to a hidden file, then rename it so a running stream never reads a partial file."""
        temp_path = Path(self.log.path, f".{uuid.uuid4().hex}.parquet")
        write_table(temp_path, ENVELOPE_FIELDS, records)
        temp_path.rename(temp_path.with_name(temp_path.name[1:]))
