"""Date and timestamp parsing that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text: yyyy-MM-dd, alone or followed by a space or 'T' and anything (\z: end of text).
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\z)"
# A timestamp text: 'yyyy-MM-dd HH:mm:ss' and a UTC offset written +hh:mm or -hh:mm.
OFFSET_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"


# White-space characters stripped around dates: blank, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.trim(c, F.lit(WHITESPACE))


def leading_date(c: Column) -> Column:
    """The calendar date a text starts with, or NULL.

    Valid texts, after stripping surrounding white space, begin with a real
    ``yyyy-MM-dd`` date and either end there or continue with a space or 'T'.
    ``'2021'``, ``'04/03/2021'``, ``'2021-02-31'`` and ``'n/a'`` give NULL.
    """
    t = strip_whitespace(c)
    return F.when(
        t.rlike(DATE_PREFIX_PATTERN),
        F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"),
    )


def date_epoch_seconds(d: Column) -> Column:
    """Epoch second of midnight UTC at the start of date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(86400)


def offset_timestamp_epoch_seconds(c: Column) -> Column:
    """Epoch seconds of 'yyyy-MM-dd HH:mm:ss+hh:mm' text, honouring its offset.

    Any other form, an impossible date or time, NULL or '' gives NULL. The
    offset is parsed, so the answer is the same in every session time zone.
    """
    return F.when(
        c.rlike(OFFSET_TIMESTAMP_PATTERN),
        F.unix_seconds(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ssXXX"))),
    )


def local_microseconds(c: Column) -> Column:
    """Microseconds of a zoneless timestamp's clock time since 1970, so that
    differences follow the local clock in every session time zone."""
    clock = F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60)
    seconds = F.unix_date(c.cast("date")).cast("long") * F.lit(86400) + clock
    return seconds * F.lit(1_000_000) + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
