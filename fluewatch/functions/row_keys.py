"""Key-value store row keys: a signal ID concatenated with a timestamp, by default ten digits of epoch seconds."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fluewatch.functions.clock import epoch_micros

TIME_DIGITS = 10
# The cell (family:qualifier) that stores the reading value.
VALUE_CELL = "f1:val"

# Number of fractional-second digits for each time unit.
_FRACTION_DIGITS_BY_UNIT = {"s": 0, "ms": 3, "us": 6}


@dataclass(frozen=True, order=True)
class TimeSuffix:
    """Format of a row key's timestamp suffix: its digit count and epoch time unit (s, ms or us)."""

    time_digits: int = TIME_DIGITS
    time_unit: str = "s"

    def __post_init__(self) -> None:
        if (
            self.time_unit not in _FRACTION_DIGITS_BY_UNIT
            or not 1
            <= self.time_digits
            <= 12 + _FRACTION_DIGITS_BY_UNIT[self.time_unit]
        ):
            raise ValueError(
                f"{self.time_digits} digits of {self.time_unit} name no time"
            )

    @classmethod
    def parse(cls, text: str) -> "TimeSuffix":
        """Parse a command-line value such as `13ms`."""
        digits = text.rstrip("mus")
        return cls(int(digits), text[len(digits) :])

    @property
    def micros_per_unit(self) -> int:
        return 10 ** (6 - _FRACTION_DIGITS_BY_UNIT[self.time_unit])

    def units(self, ts: Column | str) -> Column:
        """Convert `ts` to whole time units since the epoch."""
        return {"s": F.unix_seconds, "ms": F.unix_millis, "us": F.unix_micros}[
            self.time_unit
        ](ts)

    def key_range(
        self, signal_no: str, start: datetime | None, stop: datetime | None
    ) -> tuple[bytes, bytes]:
        """Return the inclusive row key bounds that cover a sensor's readings in [start, stop)."""
        max_value = 10**self.time_digits - 1
        lower = 0 if start is None else epoch_micros(start) // self.micros_per_unit
        upper = (
            max_value
            if stop is None
            else (epoch_micros(stop) - 1) // self.micros_per_unit
        )
        return tuple(
            f"{signal_no}{min(max(bound, 0), max_value):0{self.time_digits}d}".encode()
            for bound in (lower, upper)
        )


SECONDS_SUFFIX = TimeSuffix()
MILLISECONDS_SUFFIX = TimeSuffix(13, "ms")


def encode_key(
    signal_no: Column | str, ts: Column | str, suffix: TimeSuffix = SECONDS_SUFFIX
) -> Column:
    return F.concat(signal_no, suffix.units(ts).cast("string"))


def is_encodable(ts: Column | str, suffix: TimeSuffix = SECONDS_SUFFIX) -> Column:
    """Return whether the epoch value of `ts` has exactly the number of digits that decoding expects."""
    return suffix.units(ts).between(
        10 ** (suffix.time_digits - 1), 10**suffix.time_digits - 1
    )


def get_value_cell() -> Column:
    return F.try_element_at("cells", F.lit(VALUE_CELL))


def try_decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(raw_bytes.cast("string"))


def _extract_time_digits(row_key: Column, suffix: TimeSuffix) -> Column:
    return F.substring(row_key, -suffix.time_digits, suffix.time_digits).cast("string")


def is_valid_row_key(row_key: Column, suffix: TimeSuffix = SECONDS_SUFFIX) -> Column:
    return (
        (F.length(row_key) > suffix.time_digits)
        & _extract_time_digits(row_key, suffix).rlike(
            rf"\A[0-9]{{{suffix.time_digits}}}\z"
        )
        & F.is_valid_utf8(row_key.cast("string"))
    )


def key_signal(row_key: Column, suffix: TimeSuffix = SECONDS_SUFFIX) -> Column:
    """Extract the signal ID from a valid row key."""
    return row_key.substr(F.lit(1), F.length(row_key) - suffix.time_digits).cast(
        "string"
    )


def key_time(row_key: Column, suffix: TimeSuffix = SECONDS_SUFFIX) -> Column:
    """Extract the timestamp from a valid row key."""
    return F.timestamp_micros(
        _extract_time_digits(row_key, suffix).try_cast("long") * suffix.micros_per_unit
    )


def lexicographic_floor_second(text: Column) -> Column:
    """Return the largest ten-digit number that sorts lexicographically at or before `text`.

    Range scans compare keys as strings, so this is the epoch second at which a scan reaches a key ending in `text`.
    """
    digits = F.regexp_extract(text, rf"\A[0-9]{{0,{TIME_DIGITS}}}", 0)
    lower = F.rpad(digits, TIME_DIGITS, "0")
    upper = F.rpad(digits, TIME_DIGITS, "9")
    return F.when(upper <= text, upper.cast("long")).otherwise(lower.cast("long") - 1)
