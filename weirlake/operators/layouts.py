"""Schema alignment and unions for DataFrames with different schemas."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirlake.functions.payloads import Fields


def align_to_schema(df: DataFrame, fields: Fields) -> DataFrame:
    """Select and cast the given fields, filling missing columns with typed nulls."""
    columns = set(df.columns)
    return df.select(
        *(
            (F.col(name) if name in columns else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in fields.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_schema_evolution(
    existing: DataFrame, incoming: DataFrame, keep_new_columns: bool = False
) -> DataFrame:
    """Union existing and incoming rows by column name.

    If `incoming` has every existing column, its extra columns are dropped to keep the schema stable for
    readers, unless `keep_new_columns` is set. Otherwise, missing columns on either side are filled with nulls.
    """
    if not keep_new_columns and set(existing.columns) <= set(incoming.columns):
        return existing.unionByName(incoming.select(*existing.columns))
    return existing.unionByName(incoming, allowMissingColumns=True)
