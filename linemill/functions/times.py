"""Column expressions for timezone-naive timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, expr, format_string, trunc, when

MINUTES_PER_DAY = 1440

# Matches month/day/year hour:minute at the start of a field.
_TIMESTAMP_PATTERN = r"^[ \t]*([0-9]{1,4}/[0-9]{1,4}/[0-9]{1,4} +[0-9]{1,4}:[0-9]{1,4})"
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_LAST_MINUTE = date.max.toordinal() * MINUTES_PER_DAY - 1


def parse_timestamp(name: str, noon_as_midnight: bool = False) -> Column:
    """Leniently parse a string column as ``month/day/year hour:minute``.

    Zero padding is optional, trailing text is ignored, out-of-range fields roll over (``2/30``,
    ``24:00``) and the year is taken literally. Returns null for any other format or for a result
    outside the years 1 to 9999. If ``noon_as_midnight`` is set, hour 12 is parsed as 0, as on a
    12-hour clock without AM or PM.
    """
    matched = f"regexp_extract(`{name}`, r'{_TIMESTAMP_PATTERN}', 1)"

    def extract(*splits: tuple[str, int]) -> str:
        field_expr = f"if({matched} = '', null, {matched})"
        for separator, count in splits:
            field_expr = f"substring_index({field_expr}, '{separator}', {count})"
        return f"int({field_expr})"

    month = extract(("/", 1))
    day = extract(("/", 2), ("/", -1))
    year = extract((" ", 1), ("/", -1))
    hour = extract((":", 1), (" ", -1))
    minute = extract((":", -1))
    if noon_as_midnight:
        hour = f"if({hour} = 12, 0, {hour})"
    month_start = f"add_months(make_date({year}, 1, 1), {month} - 1)"
    days = f"bigint(datediff({month_start}, DATE '0001-01-01') + {day} - 1)"
    minutes = f"(({days} * 24 + {hour}) * 60 + {minute})"
    # Both uses of minutes here are unconditional, so subexpression elimination covers all three.
    in_range = f"least({minutes}, {_LAST_MINUTE} - {minutes}) >= 0"
    return expr(f"{_ORIGIN} + cast(if({in_range}, {minutes}, null) AS INTERVAL MINUTE)")


def to_minute_number(name: str) -> Column:
    """Convert a timestamp column to minutes since 0001-01-01 00:00."""
    return expr(f"bigint(cast(`{name}` - {_ORIGIN} AS INTERVAL MINUTE))")


def from_minute_number(name: str) -> Column:
    """Convert a minute number back to a timestamp; the inverse of :func:`to_minute_number`."""
    return expr(f"timestampadd(MINUTE, `{name}`, {_ORIGIN})")


def minutes_between(start: str, end: str) -> Column:
    """Return whole minutes between two timestamp columns; negative if ``end`` is earlier."""
    return expr(f"bigint(cast(`{end}` - `{start}` AS INTERVAL MINUTE))")


def day_of(name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(name).cast("date")


def month_of(name: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return trunc(day_of(name), "month")


def format_twelve_hour(name: str) -> Column:
    """Format a timestamp column as ``MM/dd/yyyy hh:mm`` with hours 01 to 12, preserving nulls."""
    clock_hour = (F.hour(name) + 11) % 12 + 1
    parts = F.month(name), dayofmonth(name), F.year(name), clock_hour, F.minute(name)
    return when(
        col(name).isNotNull(), format_string("%02d/%02d/%04d %02d:%02d", *parts)
    )
