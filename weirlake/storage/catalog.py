"""Day-partitioned tables in a Spark catalog."""

import logging
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.payloads import Fields, to_ddl
from weirlake.storage.paths import StoragePath
from weirlake.storage.zones import DAY_COLUMNS, Layout, Partition, Zone

FILE_FORMATS = ("parquet", "orc")

_log = logging.getLogger(__name__)


def _quote_identifier(name: str) -> str:
    return (
        name
        if re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII)
        else "`" + name.replace("`", "``") + "`"
    )


def _quote_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


@dataclass(frozen=True, kw_only=True)
class FileTable(Zone):
    """A zone exposed as a catalog table. New partitions are registered on write."""

    name: str

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        return (
            self.spark.table(self.name)
            if partitions is None
            else super().read(partitions)
        )

    def register_partitions(self) -> None:
        """Register all partitions found under the table location with the catalog."""
        self._register(self.partitions())
        self.spark.catalog.refreshTable(self.name)

    def _move_in(self, staging: StoragePath, files: list[str]) -> None:
        # Register partitions first, because a retry no longer sees the files that were already moved.
        self._register({self._partition(file) for file in files})
        super()._move_in(staging, files)
        self.spark.catalog.refreshTable(self.name)

    def _overwrite(
        self, df: DataFrame, partitions: Iterable[Partition], layout: Layout | None
    ) -> None:
        super()._overwrite(df, partitions, layout)
        self.register_partitions()

    def _register(self, partitions: Iterable[Partition]) -> None:
        specs = [
            ", ".join(
                f"`{name}` = {_quote_literal(value)}"
                for name, value in zip(self.partition_by, partition)
            )
            for partition in partitions
        ]
        if specs:
            clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")


@dataclass(frozen=True)
class TransactionalTable:
    """A table in a format with built-in atomic commits, such as Iceberg or Delta."""

    spark: SparkSession
    name: str
    table_format: str

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        return df if partitions is None else df.filter(self._is_in(partitions))

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append `df` in a single commit. `batch` is unused because an interrupted write commits nothing."""
        df.select(*self.read().columns).write.insertInto(self.name)

    def replace(self, df: DataFrame, partitions: Iterable[Partition]) -> None:
        """Overwrite the given partitions with `df` in a single commit."""
        df.select(*self.read().columns).writeTo(self.name).overwrite(
            self._is_in(partitions)
        )

    @staticmethod
    def _is_in(partitions: Iterable[Partition]) -> Column:
        predicates = (
            reduce(
                and_,
                (
                    F.col(name).eqNullSafe(F.lit(value).cast("int"))
                    for name, value in zip(DAY_COLUMNS, day)
                ),
            )
            for day in partitions
        )
        return reduce(or_, predicates, F.lit(False))


Table = FileTable | TransactionalTable


@dataclass(frozen=True)
class Database:
    """A domain's database. All names are fully qualified, so the session's current database is ignored."""

    spark: SparkSession
    name: str
    location: str
    catalog: str = "spark_catalog"
    table_format: str = "parquet"
    table_properties: Mapping[str, str] = field(default_factory=dict)

    def qualify(self, *names: str) -> str:
        """Return the fully qualified name of the database or one of its tables."""
        return ".".join(
            _quote_identifier(part) for part in (self.catalog, self.name, *names)
        )

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.qualify()} LOCATION {self._folder()}"
        )

    def create_table(self, name: str, fields: Fields) -> Table:
        """Create the table if it does not exist and return it. A new file table registers any existing partitions."""
        is_new = not self.spark.catalog.tableExists(self.qualify(name))
        properties = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in self.table_properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualify(name)} ({to_ddl(fields)}) USING {_quote_identifier(self.table_format)}"
            f" PARTITIONED BY ({', '.join(DAY_COLUMNS)}) LOCATION {self._folder(name)}"
            + (f" TBLPROPERTIES ({properties})" if properties else "")
        )
        table = self._open(self.qualify(name), fields)
        if is_new and isinstance(table, FileTable):
            table.register_partitions()
        return table

    def _folder(self, *names: str) -> str:
        """Return an absolute location as a SQL literal. A relative one would resolve under Spark's warehouse directory."""
        return _quote_literal(
            "/".join([StoragePath(self.spark, self.location).absolute(), *names])
        )

    def _open(self, table: str, fields: Fields) -> Table:
        """Load the table using the format and location in the catalog, which may predate the current settings."""
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        table_format = metadata["Provider"].lower()
        if table_format in FILE_FORMATS:
            return FileTable(
                self.spark,
                metadata["Location"],
                fields,
                file_format=table_format,
                name=table,
            )
        return TransactionalTable(self.spark, table, table_format)

    def drop_definitions(self, names: Iterable[str]) -> None:
        """Drop the tables. Non-empty managed tables are renamed instead, as dropping them would delete their data."""
        catalog = self.spark.catalog
        for name in (name for name in names if catalog.tableExists(self.qualify(name))):
            table = self.qualify(name)
            if (
                catalog.getTable(table).tableType == "MANAGED"
                and not self.spark.table(table).isEmpty()
            ):
                backup_table = ".".join(
                    map(
                        _quote_identifier,
                        (self.name, f"retired_{name}_{uuid.uuid4().hex[:8]}"),
                    )
                )
                self.spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
                _log.warning("%s held rows, which are now in %s", table, backup_table)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def describe(self) -> DataFrame:
        """Return one row of schema metadata per table column, including the table's row count."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.qualify()}").collect()
        names = [row.tableName for row in tables if not row.isTemporary]
        return reduce(DataFrame.unionByName, map(self._describe_table, names))

    def _describe_table(self, name: str) -> DataFrame:
        columns = [
            F.struct(
                F.lit(column.name).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(column.dataType.lower()).alias("data_type"),
                F.lit(column.isPartition).alias("is_partition"),
            )
            for ordinal, column in enumerate(
                self.spark.catalog.listColumns(self.qualify(name)), start=1
            )
        ]
        row_count_df = self.spark.table(self.qualify(name)).agg(
            F.count("*").alias("row_count")
        )
        return row_count_df.select(
            F.lit(name).alias("table_name"), F.inline(F.array(*columns)), "row_count"
        )
