"""Date expressions that do not depend on the session's time zone or date parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_export_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd or dd-MM-yyyy string as a date, returning null if it is invalid."""
    iso_text = F.concat(text.substr(7, 4), text.substr(3, 4), text.substr(1, 2))
    is_day_first = text.rlike(r"\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z")
    return F.coalesce(
        parse_iso_date(text), F.when(is_day_first, iso_text.try_cast("date"))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before `date`."""
    return F.date_sub(date, F.weekday(date))


def explode_date_range(date: Column, start_offset: int, end_offset: int) -> Column:
    """Generate one row per date from `start_offset` to `end_offset` days after `date`, inclusive."""
    return F.explode(
        F.sequence(F.date_add(date, start_offset), F.date_add(date, end_offset))
    )
