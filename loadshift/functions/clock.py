"""Timestamp parsing and calendar expressions.

Timestamps are stored as ``timestamp_ntz`` in UTC. Results do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadshift.schemas import TIME

LOCAL_TIME_ZONE = "Europe/Amsterdam"
HOURS_PER_DAY = 24
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_HOUR = 3600
_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def time_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a naive datetime, or for midnight on a date."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` elapsed hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, returning null for invalid input.

    Seconds, fractional seconds and the offset are optional; a missing offset means UTC. Input is validated
    with a regex first because Spark's cast also accepts padded strings, bare dates and time zone names.
    """
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    suffix_length = F.when(has_offset, 6).when(text.endswith("Z"), 1).otherwise(0)
    local_time = F.substring(text, 1, F.length(text) - suffix_length).try_cast(
        "timestamp_ntz"
    )
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    offset = F.when(has_offset, sign * minutes).otherwise(0)
    return F.when(
        text.rlike(_ISO_TIME), local_time - F.expr("INTERVAL 1 MINUTE") * offset
    )


def epoch_hour(time: Column) -> Column:
    """Return whole hours since the Unix epoch, so time offsets can use integer arithmetic."""
    return F.unix_date(time.cast("date")).cast("long") * HOURS_PER_DAY + F.hour(time)


def epoch_hour_to_timestamp(hours_since_epoch: Column) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return time_literal(_EPOCH) + hours(hours_since_epoch)


def epoch_hour_to_datetime(hours_since_epoch: int) -> datetime:
    """Convert an integer epoch hour to a naive UTC datetime, like :func:`epoch_hour_to_timestamp`."""
    return _EPOCH + timedelta(hours=hours_since_epoch)


def truncate_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return epoch_hour_to_timestamp(epoch_hour(time))


def weekday_name(weekday: Column) -> Column:
    """Return the full English name of a weekday (Monday = 0)."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)


class LocalClock:
    """Local time fields for a whole UTC hour. Local time repeats when DST ends, so no field is a unique key.

    Fields are derived from a single conversion using integer arithmetic. This costs a third as much as
    ``convert_timezone``, which looks up the time zone for every row.
    """

    def __init__(
        self, time_zone: Column | str = LOCAL_TIME_ZONE, time: Column | None = None
    ):
        instant = F.timestamp_seconds(
            epoch_hour(F.col(TIME) if time is None else time) * _SECONDS_PER_HOUR
        )
        self._seconds = F.unix_seconds(F.from_utc_timestamp(instant, F.lit(time_zone)))

    @property
    def time(self) -> Column:
        return time_literal(_EPOCH) + F.expr("INTERVAL 1 SECOND") * self._seconds

    @property
    def hour(self) -> Column:
        return F.pmod(
            F.floor(self._seconds / _SECONDS_PER_HOUR), F.lit(HOURS_PER_DAY)
        ).cast("int")

    @property
    def day_number(self) -> Column:
        """The local date as days since the Unix epoch."""
        return F.floor(self._seconds / (_SECONDS_PER_HOUR * HOURS_PER_DAY)).cast("int")

    @property
    def date(self) -> Column:
        return F.date_from_unix_date(self.day_number)

    @property
    def weekday(self) -> Column:
        """The local day of the week (Monday = 0)."""
        return F.pmod(self.day_number + _EPOCH.weekday(), F.lit(len(WEEKDAYS)))

    def calendar(self) -> dict[str, Column]:
        """Return the local timestamp, date, hour and weekday name columns for ``withColumns``."""
        return {
            "timestamp_local": self.time,
            "date_local": self.date,
            "hour_local": self.hour,
            "weekday_name_local": weekday_name(self.weekday),
        }


def candidate_utc_hours(
    local_date: Column, local_hour: Column, time_zone: str = LOCAL_TIME_ZONE
) -> Column:
    """Return three consecutive epoch hours covering every UTC hour that starts in the given local hour.

    Normally one candidate matches. Two match in a DST overlap, and none match in a DST gap.
    """
    local_time = F.timestamp_seconds(
        (F.unix_date(local_date).cast("long") * HOURS_PER_DAY + local_hour)
        * _SECONDS_PER_HOUR
    )
    first_hour = F.floor(
        F.unix_seconds(F.to_utc_timestamp(local_time, time_zone)) / _SECONDS_PER_HOUR
    )
    return F.sequence(first_hour, first_hour + 2)
