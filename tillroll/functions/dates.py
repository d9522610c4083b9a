"""Parsing the day-first invoice time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/M/yyyy H:mm: one or two digits for day, month and hour, two for minutes.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def day_first_time(text: Column) -> Column:
    """The zone-less time a d/M/yyyy H:mm text names, or null if it names none.

    Out-of-range parts (31 February, hour 24) give null rather than rolling
    over, so the result is only ever a real calendar time.
    """
    day_part = F.substring_index(text, " ", 1)
    time_part = F.substring_index(text, " ", -1)
    day = F.substring_index(day_part, "/", 1)
    month = F.substring_index(F.substring_index(day_part, "/", 2), "/", -1)
    year = F.substring_index(day_part, "/", -1)
    hour = F.substring_index(time_part, ":", 1)
    minute = F.substring_index(time_part, ":", -1)
    built = F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                     hour.cast("int"), minute.cast("int"), F.lit(0))
    # The pattern check comes first, so the parts are only read from
    # well-formed text.
    return F.when(text.rlike(DAY_FIRST_PATTERN), built)


def parse_invoice_date(text: Column) -> Column:
    """Parse invoice time text strictly: null stays null, a bad text fails the job."""
    parsed = day_first_time(text)
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("invoice_date is not a real d/M/yyyy H:mm time: "), text)))
    )
