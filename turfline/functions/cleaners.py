"""Column cleaners: small `Column -> Column` expressions that turn the scraped
text into typed values.

All of them are built-in Spark expressions, so they fuse into whole-stage
code generation and never move rows into Python. Error policy: a NULL input
gives NULL; malformed text fails the job when ``strict`` (the default, relying
on ANSI casts and ``raise_error``) and becomes NULL otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The scraped tables write "not recorded" as this marker.
MISSING = "--"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_sentinel(c: Column | str, fill: str | None = "0") -> Column:
    """A value exactly equal to the missing marker becomes ``fill``; others are kept."""
    c = _col(c)
    return F.when(c == F.lit(MISSING), F.lit(fill)).otherwise(c)


def fill_sentinel_or_null(c: Column | str, fill: str = "0") -> Column:
    """As :func:`fill_sentinel`, and NULL becomes ``fill`` too."""
    return F.coalesce(fill_sentinel(c, fill), F.lit(fill))


def strip_marker(c: Column | str, marker: str = "T") -> Column:
    """Removes every ``marker`` (the touchdown flag on longest-play values)."""
    return F.replace(_col(c), F.lit(marker), F.lit(""))


def strip_thousands(c: Column | str) -> Column:
    """Removes thousands separators: ``'1,358'`` -> ``'1358'``."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def _cast(c: Column, type_name: str, strict: bool) -> Column:
    c = F.trim(c)
    return c.cast(type_name) if strict else c.try_cast(type_name)


def to_long(c: Column | str, strict: bool = True) -> Column:
    """Text to bigint; surrounding spaces are ignored."""
    return _cast(_col(c), "bigint", strict)


def to_double(c: Column | str, strict: bool = True) -> Column:
    """Text to double; surrounding spaces are ignored."""
    return _cast(_col(c), "double", strict)


def normalize_experience(c: Column | str, full_number: bool = False) -> Column:
    """``'3 Seasons'`` -> ``'3 Season(s)'``.

    Takes the text before the first space, removes every ``'st'`` and keeps the
    first character (a space if nothing is left), so ``'12th season'`` gives
    ``'1 Season(s)'`` and ``'Rookie'`` gives ``'R Season(s)'``. With
    ``full_number`` all leading digits are kept and other text is left alone.
    """
    c = _col(c)
    token = F.replace(F.substring_index(c, " ", 1), F.lit("st"), F.lit(""))
    if full_number:
        digits = F.regexp_extract(c, r"^(\d+)", 1)
        return F.when(digits != "", F.concat(digits, F.lit(" Season(s)"))).otherwise(c)
    return F.concat(F.rpad(token, 1, " "), F.lit(" Season(s)"))


def split_year_range(c: Column | str, strict: bool = True) -> tuple[Column, Column]:
    """``'1998 - 2005'`` -> (1998, 2005); NULL gives (NULL, NULL).

    A value without ``' - '`` fails the job when ``strict``.
    """
    c = _col(c)
    parts = F.split(c, " - ")
    start, end = to_long(F.get(parts, 0), strict), to_long(F.get(parts, 1), strict)
    if strict:
        bad = F.raise_error(F.concat(F.lit("year range without ' - ': "), c))
        ok = F.contains(c, F.lit(" - "))
        start = F.when(c.isNull(), F.lit(None)).when(ok, start).otherwise(bad)
        end = F.when(c.isNull(), F.lit(None)).when(ok, end).otherwise(bad)
    return start.cast("bigint"), end.cast("bigint")


def parse_us_date(c: Column | str, strict: bool = True) -> Column:
    """``'M/D/YYYY'`` -> date.

    NULL when the year part is not exactly four characters (``'1/5/80'``) or
    the day is empty (``'6//1961'``). Text without two slashes, or an impossible
    date, fails the job when ``strict`` and gives NULL otherwise.
    """
    c = _col(c)
    parts = F.split(c, "/")
    year, day = F.get(parts, 2), F.get(parts, 1)
    parsed = F.to_date(c, "M/d/yyyy") if strict else F.try_to_date(c, "M/d/yyyy")
    shape_ok = F.size(parts) == 3
    out = (F.when(c.isNull(), F.lit(None))
           .when(shape_ok & ((F.length(year) != 4) | (day == "")), F.lit(None)))
    if strict:
        out = out.when(~shape_ok, F.raise_error(F.concat(F.lit("not a M/D/YYYY date: "), c)))
    else:
        out = out.when(~shape_ok, F.lit(None))
    return out.otherwise(parsed).cast("date")


def compose_date(year: Column | str, month_day: Column | str,
                 rollover_months: int = 0, strict: bool = True) -> Column:
    """Dates a ``'MM/DD'`` game by the row's season year.

    With ``rollover_months=2`` games in January and February get the next
    calendar year, as a season runs into the following winter. NULL in either
    input gives NULL.
    """
    year, month_day = _col(year), _col(month_day)
    if rollover_months:
        month = F.substring_index(month_day, "/", 1).cast("int")
        year = F.when(month <= rollover_months, year + 1).otherwise(year)
    text = F.concat(year.cast("string"), F.lit("/"), month_day)
    return F.to_date(text, "yyyy/M/d") if strict else F.try_to_date(text, "yyyy/M/d")


def split_location(c: Column | str, trim: bool = False,
                   strict: bool = True) -> tuple[Column, Column]:
    """``'Austin, TX'`` -> (``'Austin'``, ``' TX'``): the first two comma parts.

    Parts are kept untrimmed unless ``trim``; a third part is dropped. NULL
    gives (NULL, NULL); text without a comma fails the job when ``strict``.
    """
    c = _col(c)
    parts = F.split(c, ",")
    city, state = F.get(parts, 0), F.get(parts, 1)
    if trim:
        city, state = F.trim(city), F.trim(state)
    if strict:
        state = F.when(c.isNull() | F.contains(c, F.lit(",")), state).otherwise(
            F.raise_error(F.concat(F.lit("location without a comma: "), c)))
    return city, state.cast("string")


def standardize_date(c: Column | str, formats: tuple[str, ...] = ("M/d/yyyy",)) -> Column:
    """Text in any of ``formats`` to a date, NULL when none fits."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def date_to_string(c: Column | str) -> Column:
    """A date as ``'YYYY-MM-DD'`` text."""
    return _col(c).cast("string")


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded once, half away from zero, in whole numbers.

    ``total`` is a sum of ten-thousandths and ``count`` a number of rows, so no intermediate
    result is rounded and neither has a practical limit.
    """
    total, count = total.cast("decimal(38,0)"), count.cast("decimal(38,0)")
    unit = 10 ** (4 - scale)
    size = F.call_function("div", F.abs(total) * 2 + count * unit, count * (2 * unit))
    return F.when(count > 0, F.signum(total) * size / 10 ** scale)


def ten_thousandths(c: Column | str) -> Column:
    """A number with up to four decimals as a whole number of ten-thousandths."""
    return (_col(c).cast("decimal(18,4)") * 10000).cast("decimal(19,0)")


def rounded_avg(c: Column | str, scale: int = 2) -> Column:
    """Mean rounded half away from zero; exact for inputs with up to four decimals."""
    return rounded_mean(F.sum(ten_thousandths(c)), F.count(_col(c)), scale)
