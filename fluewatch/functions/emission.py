"""The emission formula and exact decimal arithmetic on its results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# emission = concentration * flow / EMISSION_DIVISOR, rounded to EMISSION_DECIMAL_PLACES.
EMISSION_DIVISOR = 1000
EMISSION_DECIMAL_PLACES = 4


def emission_rate(concentration: Column, flow: Column) -> Column:
    """Return concentration * flow / 1000, rounded to four decimal places, or null if either input is null.

    Scaling, applying `rint` and scaling back resolves near-ties on the binary value. Spark's other rounding
    functions use the decimal representation and occasionally differ in the last digit. Adding zero
    normalizes -0.0 to 0.0.
    """
    scale = 10**EMISSION_DECIMAL_PLACES
    return F.rint(concentration * flow / EMISSION_DIVISOR * scale) / scale + 0.0


def to_emission_decimal(emission: Column | str) -> Column:
    """Cast an emission to a decimal with four decimal places."""
    column = F.col(emission) if isinstance(emission, str) else emission
    return column.try_cast(f"decimal(38,{EMISSION_DECIMAL_PLACES})")


def exact_sum(emission: Column | str) -> Column:
    """Sum emissions as decimals to avoid floating-point drift, and return the aggregate as a double."""
    return F.try_sum(to_emission_decimal(emission)).cast("double")
