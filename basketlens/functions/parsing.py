"""Parsing of raw text columns into typed values.

The shop's files arrive with every measure stored as text, some of it
malformed.  These helpers turn text into typed columns with built-in
expressions only (no Python UDFs), returning NULL instead of raising for text
that does not parse, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text is a plain decimal number with optional sign and surrounding
# white space: '12', '-1', ' 163.99 ', '.5', '2.'.  Exponents, thousands
# separators and words such as 'NaN' are not decimal text.  The only time
# layout read is 'yyyy-MM-dd HH:mm:ss'.


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Text without white space at either end."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")




def is_decimal_text(c: Column | str) -> Column:
    """True where the text is a plain decimal number (blanks around allowed).

    A character-set test (digits, sign, point, white space) screens out
    exponents, separators and words without a regular expression; the cast
    that follows rejects what is still malformed ('1-2', '.', '1 2').
    """
    c = _col(c)
    only_number_chars = F.translate(c, "0123456789.+- \t\n\r", "") == ""
    return F.coalesce(only_number_chars & c.try_cast("double").isNotNull(), F.lit(False))


def decimal_text(c: Column | str) -> Column:
    """Decimal text to double; anything else (including NULL) to NULL."""
    c = _col(c)
    return F.when(F.translate(c, "0123456789.+- \t\n\r", "") == "", c.try_cast("double"))


def integer_part(c: Column | str, type_: str = "int") -> Column:
    """Integer part of a decimal number ('12.7' -> 12, '-1.5' -> -1), else NULL.

    Goes through an exact decimal so that no float rounding can change the
    integer part; values outside the target type become NULL.
    """
    c = _col(c)
    return F.when(
        F.translate(c, "0123456789.+- \t\n\r", "") == "",
        c.try_cast("decimal(38,18)").try_cast(type_),
    )


def strict_timestamp(c: Column | str, width: int | None = None) -> Column:
    """Zone-free timestamp from 'yyyy-MM-dd HH:mm:ss' text, else NULL.

    With ``width`` the text is first cut to that many characters, which lets a
    trailing zone label such as ' UTC' pass without a zone conversion.
    Impossible calendar dates ('2019-11-31') and other layouts give NULL.
    The layout is checked by length and separator positions (no regular
    expression); the cast then rejects anything that is not a valid time.
    """
    c = _col(c)
    text = F.substring(c, 1, width) if width else c
    layout = (
        (F.length(text) == 19)
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & (F.substring(text, 11, 1) == " ")
        & (F.substring(text, 14, 1) == ":")
        & (F.substring(text, 17, 1) == ":")
        & (F.translate(text, "0123456789", "") == "-- ::")
    )
    return F.when(F.coalesce(layout, F.lit(False)), text.try_cast("timestamp_ntz"))


def event_timestamp(c: Column | str = "event_time") -> Column:
    """Clickstream event time: the first 19 characters, read as wall clock."""
    return strict_timestamp(c, 19)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a double half-up to ``digits`` decimals.

    Rounds through a decimal(38,10) so that the result follows the decimal
    digits of the value (1.005 -> 1.01) and absorbs the last-bit noise of
    floating point sums, which otherwise depends on summation order.
    """
    c = _col(c)
    return F.round(c.try_cast("decimal(38,10)"), digits).try_cast("double")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: Column | str) -> Column:
    """Monday on or before the date of a timestamp or date."""
    return F.date_trunc("week", _col(ts)).cast("date")


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free wall-clock time.

    Differences of these values are exact wall-clock durations whatever the
    session time zone (no daylight-saving shifts), because they are built
    from the date and clock fields rather than through a zone conversion.
    """
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86_400_000_000
        + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000
        + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    )


def wall_clock_instant(ts: Column | str) -> Column:
    """Zone-free wall-clock time as the instant with the same UTC reading.

    Streaming watermarks need an instant (TIMESTAMP); reading the wall clock
    as UTC keeps hour windows on wall-clock hours.  Built from the date and
    the clock fields, so the session time zone plays no part.
    """
    return F.timestamp_micros(wall_clock_micros(ts))


def instant_wall_clock(ts: Column | str) -> Column:
    """Inverse of ``wall_clock_instant``: the instant's UTC reading, zone-free."""
    micros = F.unix_micros(_col(ts))
    day_micros = F.lit(86_400_000_000)
    days = F.floor(micros / day_micros).cast("int")
    rest = micros - days.cast("bigint") * day_micros
    date = F.date_from_unix_date(days)
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(rest / 3_600_000_000).cast("int"),
        F.floor((rest % 3_600_000_000) / 60_000_000).cast("int"),
        ((rest % 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)"),
    )
