"""Calendar labels, dates and times derived from the integer columns of a flight record."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English labels for months 1 to 12 and for weekdays 1 to 7.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MINUTES_PER_DAY = 1440


def month_label(name: str = "month") -> Column:
    """Map 1 to 12 to ``Jan`` to ``Dec``, and any other value to null."""
    return _lookup_label(name, MONTH_NAMES)


def weekday_label(name: str = "dayofweek") -> Column:
    """Map 1 to 7 to ``Monday`` to ``Sunday``, and any other value to null."""
    return _lookup_label(name, WEEKDAY_NAMES)


def is_valid_month() -> Column:
    """Check that the typed ``month`` column is between 1 and 12."""
    return F.col("month").isin(*range(1, 13))


def flight_date() -> Column:
    """Build a date from typed ``year``, ``month`` and ``dayofmonth`` columns; null if invalid."""
    return F.expr(
        """CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND dayofmonth >= 1 THEN
            CASE WHEN dayofmonth <= 28 OR dayofmonth <= day(last_day(make_date(year, month, 1)))
                THEN make_date(year, month, dayofmonth)
            END
        END"""
    )


def is_valid_time(name: str) -> Column:
    """Check that an integer is a valid hhmm time between 0000 and 2359."""
    return F.col(name).between(0, 2359) & (F.col(name) % 100 < 60)


def hour_of_day(name: str) -> Column:
    """Extract the hour from an integer hhmm time."""
    return F.floor(F.col(name) / 100).cast("int")


def minute_of_day(name: str) -> Column:
    """Convert an integer hhmm time to minutes since midnight."""
    return hour_of_day(name) * 60 + F.col(name) % 100


def epoch_minutes_to_day(name: str) -> Column:
    """Convert minutes since the Unix epoch to whole days since the epoch."""
    return F.floor(F.col(name) / MINUTES_PER_DAY)


def epoch_minutes_to_timestamp(name: str) -> Column:
    """Convert minutes since the Unix epoch to a timestamp without time zone."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {name} * INTERVAL 1 MINUTE")


def _lookup_label(name: str, labels: Sequence[str]) -> Column:
    code = F.col(name)
    label_array = F.array(*(F.lit(label) for label in labels))
    return F.when(
        code.between(1, len(labels)), F.element_at(label_array, code.cast("int"))
    )
