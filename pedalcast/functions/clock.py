"""Time-zone-independent expressions for dates, hour labels and hour indexes.

Weather sheets label their hours ``H01`` to ``H24``. An *hour index* (``tick`` in schemas) counts
hours since 1970-01-01, where label ``HNN`` is NN hours after the start of its date. ``H24`` and the
next day's ``H00`` therefore share an index, and ``H01`` has the next one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcast.functions.text import matches

HOURS_PER_DAY = 24


def date_from_parts(year: Column, month: Column | str, day: Column | str) -> Column:
    """Build a date from its parts, or null if it is invalid or outside the years 1 to 9999."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1, 9999), midnight.cast("date"))


def parse_date(text: Column | str) -> Column:
    """Parse a ``d/M/yyyy`` date, with or without leading zeros."""
    day = F.substring_index(text, "/", 1)
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    date_parts = (part.try_cast("int") for part in (year, month, day))
    return F.when(
        matches(text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"), date_from_parts(*date_parts)
    )


def time_label(time: Column) -> Column:
    """Prefix the first two characters of a time with ``H``. An unpadded ``9:05`` gives ``H9:``."""
    return F.concat(F.lit("H"), F.substring(time, 1, 2))


def hour_label(hour: Column) -> Column:
    """Format an hour from 0 to 24 as an ``HNN`` label."""
    labels = ", ".join(f"'H{number:02}'" for number in range(HOURS_PER_DAY + 1))
    return F.get(F.expr(f"array({labels})"), hour)


def labelled_hour(label: Column) -> Column:
    """Parse the hour from a label, or return null unless it is exactly ``H00`` to ``H24``."""
    return F.when(
        label.rlike(r"\AH(?:[01][0-9]|2[0-4])\z"), label.substr(2, 2).try_cast("int")
    )


def leading_hour(label: Column) -> Column:
    """Parse an hour from 0 to 24 from a label's prefix (``H9:`` gives 9), or return null."""
    hour = F.regexp_extract(label, r"\AH([0-9]{1,2})", 1).try_cast("int")
    return F.when(hour <= HOURS_PER_DAY, hour)


def hour_bit(hour: Column) -> Column:
    """Return the bit that represents ``hour`` in an hour bitmask."""
    return F.call_function("shiftleft", F.lit(1), hour)


def hour_bitmask(flags_col: str) -> Column:
    """Build a bitmask of the hours 1 to 24 that are true or non-zero in an array of 24 flags."""
    hours = range(1, HOURS_PER_DAY + 1)
    bits = (f"IF(boolean({flags_col}[{hour - 1}]), {1 << hour}, 0)" for hour in hours)
    return F.expr(" | ".join(bits))


def to_hour_index(date: Column | str, hour: Column | int) -> Column:
    """Return the hour index for ``hour`` hours after the start of ``date``."""
    return F.unix_date(date).cast("long") * HOURS_PER_DAY + hour


def hours_since_day_start(date: Column | str, hour_index: Column) -> Column:
    """Return the number of hours from the start of ``date`` to ``hour_index``."""
    return (hour_index - to_hour_index(date, 0)).cast("int")


def hour_index_to_timestamp(hour_index: Column) -> Column:
    """Convert an hour index to a timestamp without time zone."""
    return F.timestamp_add(
        "HOUR", hour_index, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
