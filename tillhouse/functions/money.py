"""Exact monetary arithmetic. Amounts use decimal types in all computations and stored tables."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 if there are no non-null values."""
    return total(when(condition, col(amount) if isinstance(amount, str) else amount))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two amounts or counts, rounding the exact quotient half away from zero. Division by zero returns null.

    Decimal division already rounds its result, which can cause double rounding errors near a tie. Integer
    division to one extra digit only truncates, so the final rounding uses the correct digit.
    """
    scaled_numerator = numerator.cast("decimal(30,2)") * 10 ** (scale + 1)
    scaled_quotient = call_function(
        "div", scaled_numerator, nullif(denominator.cast("decimal(30,2)"), lit(0))
    )
    return F.round(scaled_quotient * lit(Decimal(1).scaleb(-scale - 1)), scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double, for tools that expect floating-point numbers."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
