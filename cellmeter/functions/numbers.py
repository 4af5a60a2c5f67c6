"""Strict numeric parsing. Input is not trimmed, and invalid values yield null instead of raising."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_INTEGER_TYPE = "decimal(38,0)"
"""Type for integer arithmetic that may overflow a bigint."""

INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)"


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint; null if malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a number as ``data_type``, rounding half up; null if malformed or out of range."""
    # Check the magnitude as a double first: a decimal cast would expand a huge exponent to all its digits.
    magnitude = F.abs(text.try_cast("double"))
    exact_value = text.try_cast(data_type)
    bounded_value = F.when(magnitude < 1e-40, F.lit(0).cast(data_type)).when(
        magnitude < 1e40, exact_value
    )
    return F.when(text.rlike(rf"{_DECIMAL_PATTERN}\z"), exact_value).when(
        text.rlike(rf"{_DECIMAL_PATTERN}[eE][+-]?\d+\z"), bounded_value
    )


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < float("inf")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.nvl(value, F.lit(0))


def filter_within_bigint(df: DataFrame, total_cols: Collection[str]) -> DataFrame:
    """Keep rows whose ``EXACT_INTEGER_TYPE`` totals all fit in a bigint, and downcast those columns."""
    return df.filter(_all_fit_bigint(total_cols)).withColumns(
        {name: F.col(name).try_cast("bigint") for name in total_cols}
    )


def filter_bigint_overflow(df: DataFrame, total_cols: Collection[str]) -> DataFrame:
    """Return the rows that ``filter_within_bigint`` drops, with their exact totals and a ``reject_reason``."""
    return df.filter(~_all_fit_bigint(total_cols)).withColumn(
        "reject_reason", F.lit("total_overflow")
    )


def _all_fit_bigint(total_cols: Collection[str]) -> Column:
    return F.expr(
        " AND ".join(
            f"isnull({name}) = isnull(try_cast({name} AS bigint))"
            for name in total_cols
        )
    )
