"""Time arithmetic on epoch numbers, so that neither the machine's nor the session's zone matters."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _since_epoch(moment: datetime) -> timedelta:
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone, so it names no instant")
    return moment - _EPOCH


def epoch_seconds(moment: datetime) -> int:
    return _since_epoch(moment) // timedelta(seconds=1)


def epoch_micros(moment: datetime) -> int:
    return _since_epoch(moment) // timedelta(microseconds=1)


def from_epoch(seconds: int) -> datetime:
    return _EPOCH + timedelta(seconds=seconds)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal. Times without a zone are refused."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def in_time_range(ts: str, start: datetime | None, stop: datetime | None) -> Column:
    """Whether `ts` lies from `start` up to but excluding `stop`; None leaves that end open."""
    inside = F.col(ts).isNotNull()
    if start is not None:
        inside &= F.col(ts) >= timestamp_literal(start)
    if stop is not None:
        inside &= F.col(ts) < timestamp_literal(stop)
    return inside


def is_valid_at(moment: Column) -> Column:
    """Whether `moment` lies from `valid_from` up to but excluding `valid_to`; a null bound is open."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return started & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def period_index(ts: Column | str, seconds: int) -> Column:
    """How many whole periods of this length lie between the epoch and `ts`."""
    return F.floor(F.unix_seconds(ts) / seconds)


def floor_time(ts: Column | str, seconds: int) -> Column:
    return F.timestamp_seconds(period_index(ts, seconds) * seconds)


def utc_hour(ts: Column | str) -> Column:
    return floor_time(ts, SECONDS_PER_HOUR)


def ceil_hour(ts: Column | str) -> Column:
    """The first full UTC hour at or after `ts`."""
    return utc_hour(
        F.timestamp_micros(
            F.unix_micros(ts) + (SECONDS_PER_HOUR * MICROS_PER_SECOND - 1)
        )
    )


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_index(ts, SECONDS_PER_DAY).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    return F.pmod(period_index(ts, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def local_date(ts: Column | str, time_zone: str) -> Column:
    return utc_date(F.from_utc_timestamp(ts, time_zone))


def local_hour_of_day(ts: Column | str, time_zone: str) -> Column:
    return utc_hour_of_day(F.from_utc_timestamp(ts, time_zone))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """`ts` moved by elapsed time. An interval of a day would follow the session's daylight saving."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    return micros_between(earlier, later) / MICROS_PER_SECOND


@dataclass(frozen=True)
class ReportClock:
    """Which clock hours the reports cover.

    By default an hour's readings are taken up to but excluding HH:59:59, which keeps new figures
    comparable with those from key-range scans that stop there.
    """

    time_zone: str = "UTC"
    include_last_second: bool = False

    def __post_init__(self) -> None:
        ZoneInfo(self.time_zone)

    @property
    def counted_seconds(self) -> int:
        return SECONDS_PER_HOUR if self.include_last_second else SECONDS_PER_HOUR - 1

    def _second_of_hour(self, ts: Column | str) -> Column:
        wall_time = (
            ts if self.time_zone == "UTC" else F.from_utc_timestamp(ts, self.time_zone)
        )
        return F.pmod(F.unix_seconds(wall_time), F.lit(SECONDS_PER_HOUR))

    def hour_start(self, ts: Column | str) -> Column:
        """The instant at which the clock hour holding `ts` began."""
        return F.timestamp_seconds(F.unix_seconds(ts) - self._second_of_hour(ts))

    def counts(self, ts: Column | str) -> Column:
        """Whether a reading at `ts` counts towards its hour."""
        return self._second_of_hour(ts) < self.counted_seconds

    def deadline(self, ts: Column | str, grace_seconds: int = 0) -> Column:
        """When the clock hour of `ts` closes. A reading that arrives then or later is late."""
        return add_seconds(self.hour_start(ts), SECONDS_PER_HOUR + grace_seconds)

    def previous_hour(self, ts: Column | str) -> Column:
        """The start of the hour that a run at `ts` reports."""
        return self.hour_start(add_seconds(self.hour_start(ts), -1))

    def hour_holding(self, moment: datetime) -> datetime:
        """`hour_start` for a single moment, such as a job's argument."""
        seconds = epoch_seconds(moment)
        wall_time = moment.astimezone(ZoneInfo(self.time_zone))
        return from_epoch(
            seconds - wall_time.minute * SECONDS_PER_MINUTE - wall_time.second
        )

    def hour_before(self, moment: datetime) -> datetime:
        """`previous_hour` for a single moment."""
        return self.hour_holding(self.hour_holding(moment) - timedelta(seconds=1))


DEFAULT_CLOCK = ReportClock()
