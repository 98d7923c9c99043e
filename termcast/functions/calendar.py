"""Academic calendar helpers. An academic year runs from July to June and is identified by its start year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termcast.functions.values import as_column, map_values

# Start month of each term, in academic year order.
TERM_START_MONTHS = {"independence": 7, "festivals": 10, "republic": 1, "colors": 4}
TERM_LABELS = tuple(TERM_START_MONTHS)
FIRST_MONTH = TERM_START_MONTHS[TERM_LABELS[0]]
MONTHS_PER_TERM = 3
FIRST_YEAR, LAST_YEAR = 1900, 9998

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = rf"\A{DATE_PATTERN} \d{{2}}:\d{{2}}:\d{{2}}\z"


def term_start(year: Column | str, label: Column | str) -> Column:
    """Return the term's start date, or null for an unknown label or an out-of-range year."""
    year = as_column(year)
    month = map_values(label, TERM_START_MONTHS)
    calendar_year = year + (month < FIRST_MONTH).cast("int")
    return F.when(
        year.between(FIRST_YEAR, LAST_YEAR),
        F.make_date(calendar_year.cast("int"), month, F.lit(1)),
    )


def academic_year(date: Column | str) -> Column:
    return (F.year(date) - (F.month(date) < FIRST_MONTH).cast("int")).cast("bigint")


def term_label_from_date(date: Column | str) -> Column:
    """Return the label of the three-month term that contains `date`."""
    start_month = (F.quarter(date) - 1) * MONTHS_PER_TERM + 1
    return map_values(
        start_month, {month: label for label, month in TERM_START_MONTHS.items()}
    )


def next_term_label(label: Column | str) -> Column:
    """Return the label of the next term, wrapping around at the end of the academic year."""
    return map_values(label, dict(zip(TERM_LABELS, TERM_LABELS[1:] + TERM_LABELS[:1])))


def quarter_number(date: Column | str) -> Column:
    """Return the number of calendar quarters since year 0, so consecutive terms differ by one."""
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_start(quarter: Column) -> Column:
    """Return the start date of the quarter with the given `quarter_number`."""
    return F.make_date(
        F.floor(quarter / 4).cast("int"),
        F.pmod(quarter, F.lit(4)) * MONTHS_PER_TERM + 1,
        F.lit(1),
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss. Avoids `date_format`, which shifts `timestamp_ntz` values in DST gaps."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def parse_timestamp(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss string as `timestamp_ntz`, returning null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))
