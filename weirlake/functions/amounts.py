"""Column expressions for sums and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def to_money(amount: Column) -> Column:
    """Cast a number or numeric string to decimal(38,2) so sums are exact, rounding half away from zero."""
    return amount.cast("decimal(38,2)")
