"""Ordered validation rules and filters for accepted and rejected rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "invalid_reason"


class Rule(NamedTuple):
    """A validation predicate and its failure reason. A null result passes unless `null_fails` is set."""

    reason: str
    passes: Column
    null_fails: bool = False

    @property
    def fails(self) -> Column:
        return F.coalesce(~self.passes, F.lit(self.null_fails))


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason for the first rule a row fails, or null if all rules pass."""
    return F.coalesce(*(F.when(rule.fails, rule.reason) for rule in rules))


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add an `invalid_reason` column, which is null for valid rows."""
    return df.withColumn(REASON, first_failure_reason(rules))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col(REASON).isNull()).drop(REASON)


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col(REASON).isNotNull())
