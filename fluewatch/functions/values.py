"""Parse raw reading values into exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal sums do not depend on row order, so results are exactly reproducible.
VALUE_TYPE = "decimal(24,6)"
SUM_TYPE = "decimal(38,6)"

# Fast path: nearly all readings match this pattern, and every match fits in VALUE_TYPE.
_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,17}+(?:\.[0-9]*+)?+\z"
_ANY_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_reading_value(text: Column) -> Column:
    """Parse `text` as a decimal rounded to six places. Return null if it is non-numeric or its magnitude is >= 1e18.

    The patterns reject input that a plain cast would accept, such as tabs and non-ASCII digits. Checking
    the magnitude as a double first stops the decimal cast from expanding an exponent like 1e-99999999.
    """
    decimal_value = text.try_cast(VALUE_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    fallback = F.when(magnitude < 1e-7, F.lit(0).cast(VALUE_TYPE)).when(
        magnitude <= 1e18, decimal_value
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), decimal_value).when(
        text.rlike(_ANY_NUMBER_PATTERN), fallback
    )


def is_valid_value(text: Column) -> Column:
    """Return whether `parse_reading_value` would be non-null, skipping the cast for plain numbers."""
    return text.isNotNull() & (
        text.rlike(_PLAIN_NUMBER_PATTERN) | parse_reading_value(text).isNotNull()
    )


def safe_mean(total: Column, count: Column) -> Column:
    """Cast an exact sum to double and divide it by `count`. Return null if the count is zero."""
    return F.try_divide(total.cast("double"), count)
