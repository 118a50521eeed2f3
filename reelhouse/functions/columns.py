"""Scalar column expressions for cleaning catalog listings.

All functions take and return ``Column`` objects (a string is read as a column
name) and use only built-in Spark functions, so they stay JVM-side and survive
ANSI mode: every cast is a ``try_cast`` and every lookup a ``try_element_at``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country values that are really person names shifted in from another column;
# the catalog cleaner blanks them.  Matching is exact and case-sensitive, and two
# entries contain literal doubled quotes.
COUNTRY_DENYLIST = (
    "Aziz Ansari",
    "Chuck D.",
    "Dominic Costa",
    "Doug Plaut",
    "Francesc Orella",
    'Justin ""Alyssa Edwards"" Johnson',
    "Lachion Buckingham",
    "Leonardo Sbaraglia",
    "Michael Cavalieri",
    "Rob Morgan",
    "Tantoo Cardinal",
    'Tobechukwu ""iLLbliss"" Ejiofor',
)

# Duration values that are misplaced person names (three end in a stray double
# quote), a country and a year; the catalog cleaner blanks them.
DURATION_DENYLIST = (
    "Alan Cumming",
    "Benn Northover",
    "Donnell Rawlings",
    "Itziar Aizpuru",
    'Jimmy Herman"',
    "MC Eiht",
    'Maurice Everett"',
    'Sharon Ooja"',
    "Wanda Sykes",
    "United States",
    "1994",
)

# English month names in calendar order; a month is also known by its first
# three letters.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# One decimal number with optional sign, fraction and outer white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# The same number split into sign, integer digits and the rest.
NUMBER_PARTS = r"^\s*([+-]?)(\d*)(\.\d*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_map() -> Column:
    pairs = {}
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs[name] = number
        pairs[name[:3]] = number
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs.items()))


# White space as Java regular expressions' \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[ \t\n\x0B\f\r]+"


def strip_ws(c: Column | str) -> Column:
    """Remove white space (space, tab, line breaks) from both ends."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def three_token_date(c: Column | str) -> Column:
    """The text itself if it splits on single spaces into exactly three tokens, else NULL.

    Nothing is trimmed, so a leading, trailing or doubled space rejects the value.
    """
    c = _col(c)
    return F.when(F.size(F.split(c, " ", -1)) == 3, c)


def _token(c: Column, i: int) -> Column:
    return F.get(F.split(c, " ", -1), i)


def month_number(c: Column | str) -> Column:
    """1-12 for a full or three-letter English month name in any case, else NULL."""
    return F.try_element_at(_month_map(), F.lower(_col(c)))


def lenient_int(c: Column | str) -> Column:
    """INT of a text holding one decimal number, truncated toward zero.

    ``' 2018 '``, ``'2019.0'`` and ``'.5'`` are read; words, exponents, a lone
    ``'.'``, empty text and values outside the INT range give NULL.  Only the
    integer digits are cast, so long fractions can never round up.
    """
    c = _col(c)
    # Keep the sign and integer digits, with a 0 in front so '.5' reads as 0.
    whole = F.regexp_replace(c, NUMBER_PARTS, "$10$2")
    return F.when(c.rlike(NUMBER_PATTERN), whole.try_cast("int"))


def effective_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Join the non-NULL date parts with '-' and read the result as a date.

    ``y-m`` means the first of the month and ``y`` alone the first of January,
    so a missing month lets the day stand in as the month.  The year must be
    exactly four digits; anything that is not a real calendar date is NULL.
    """
    year, month, day = _col(year), _col(month), _col(day)
    joined = F.concat_ws("-", year, month.cast("string"), day.cast("string"))
    return F.when(year.rlike(r"^[0-9]{4}$"), joined.try_cast("date"))


def added_date_parts(c: Column | str) -> dict[str, Column]:
    """The checked parts of an added date, as the clean catalog derives them.

    Returns expressions for ``new_date`` (the text when it has three tokens),
    ``month``, ``day``, ``year`` and ``effective_date``; all are NULL when
    ``new_date`` is.
    """
    new_date = three_token_date(c)
    month = month_number(_token(new_date, 0))
    day = lenient_int(F.replace(_token(new_date, 1), F.lit(","), F.lit("")))
    year = _token(new_date, 2)
    return {
        "new_date": new_date,
        "month": month,
        "day": day,
        "year": year,
        "effective_date": effective_date(year, month, day),
    }


def strict_date(c: Column | str) -> Column:
    """Date of a 'Month d, yyyy' text, or NULL for any other shape or a day that does not exist.

    White space is trimmed at both ends and inner runs collapse to one space;
    the month is a full or three-letter English name in any case, the day has
    one or two digits, the comma is optional and the year has four digits.
    """
    text = F.regexp_replace(strip_ws(c), WHITE_SPACE_RUN, " ")
    pattern = r"^([A-Za-z]+) ([0-9]{1,2}),? ([0-9]{4})$"
    month = month_number(F.regexp_extract(text, pattern, 1))
    day = F.regexp_extract(text, pattern, 2).try_cast("int")
    year = F.regexp_extract(text, pattern, 3)
    joined = F.concat_ws("-", year, month.cast("string"), day.cast("string"))
    return F.when(text.rlike(pattern) & month.isNotNull(), joined.try_cast("date"))


_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_hour(c: Column | str) -> Column:
    """Start of the UTC hour holding the timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of the timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / _MICROS_PER_DAY).cast("int"))


def primary_genre(c: Column | str) -> Column:
    """The genre list up to, not including, its first comma; untrimmed."""
    return F.substring_index(_col(c), ",", 1)


def blank_denied(c: Column | str, denylist: tuple[str, ...] | list[str]) -> Column:
    """Trim ASCII spaces, then NULL when the value is on ``denylist`` (exact, with case)."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.isin(*denylist), F.lit(None).cast("string")).otherwise(trimmed)


def list_items(c: Column | str) -> Column:
    """Array of the comma-separated items, each trimmed of white space, empty items dropped."""
    return F.filter(F.transform(F.split(_col(c), ",", -1), strip_ws), lambda x: x != "")


def normalize_type(c: Column | str) -> Column:
    """'Movie' or 'TV Show' for any spacing or case of those two words, else NULL."""
    folded = F.lower(F.regexp_replace(strip_ws(c), WHITE_SPACE_RUN, " "))
    return F.when(folded == "movie", F.lit("Movie")).when(folded == "tv show", F.lit("TV Show"))


_DURATION_PATTERN = r"^([0-9]+)[ \t\n\x0B\f\r]*(min|seasons?)$"


def _duration_text(c: Column | str) -> Column:
    return F.lower(strip_ws(c))


def duration_amount(c: Column | str) -> Column:
    """The number of ``'90 min'``, ``'90min'`` or ``'3 Seasons'`` as INT, else NULL."""
    text = _duration_text(c)
    amount = F.regexp_extract(text, _DURATION_PATTERN, 1).try_cast("int")
    return F.when(text.rlike(_DURATION_PATTERN), amount)


def duration_unit(c: Column | str) -> Column:
    """``'min'`` for running times, ``'season'`` for season counts, else NULL."""
    text = _duration_text(c)
    unit = F.regexp_extract(text, _DURATION_PATTERN, 2)
    readable = text.rlike(_DURATION_PATTERN) & duration_amount(c).isNotNull()
    return F.when(readable, F.when(unit == "min", F.lit("min")).otherwise(F.lit("season")))
