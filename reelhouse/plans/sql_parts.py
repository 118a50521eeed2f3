"""Reusable pieces of the expected-result SQL (DuckDB dialect) that tests run to check jobs.

These build SQL text from the same constants the Spark expressions use, so a
denylist or month table is stated once.
"""

from __future__ import annotations

from reelhouse.functions.columns import COUNTRY_DENYLIST, DURATION_DENYLIST, MONTH_NAMES


def strip_sql(x: str) -> str:
    """``x`` without white space (space, tab, line feed, vertical tab, form feed, carriage return) at both ends."""
    return f"trim({x}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


WS_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def quoted(values: tuple[str, ...]) -> str:
    """SQL list of string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def lenient_int_sql(x: str) -> str:
    """SQL for the lenient integer rule of ``x``."""
    digits = f"regexp_extract({x}, '^\\s*[+-]?(\\d*)', 1)"
    return (
        f"CASE WHEN regexp_matches({x}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*$') "
        f"THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?)', 1) || "
        f"CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS INTEGER) END"
    )


def month_sql(x: str) -> str:
    """SQL for the month number of a full or three-letter English month name."""
    cases = " ".join(
        f"WHEN '{name}' THEN {i} WHEN '{name[:3]}' THEN {i}" for i, name in enumerate(MONTH_NAMES, start=1)
    )
    return f"CASE lower({x}) {cases} END"


def denied_sql(x: str, denylist: tuple[str, ...]) -> str:
    """SQL trimming spaces from ``x`` and blanking denylisted values."""
    return f"CASE WHEN trim({x}, ' ') IN ({quoted(denylist)}) THEN NULL ELSE trim({x}, ' ') END"


def date_sql(year: str, month: str, day: str) -> str:
    """SQL for the date assembled from year text, month and day, as the clean catalog does."""
    m = f"coalesce({month}, {day}, 1)"
    d = f"CASE WHEN {month} IS NOT NULL AND {day} IS NOT NULL THEN {day} ELSE 1 END"
    return (
        f"CASE WHEN regexp_matches({year}, '^[0-9]{{4}}$') "
        f"THEN TRY_CAST(printf('%s-%02d-%02d', {year}, {m}, {d}) AS DATE) END"
    )


def strict_date_sql(x: str) -> str:
    """SQL for the strict 'Month d, yyyy' date of ``x``."""
    norm = f"regexp_replace({strip_sql(x)}, '{WS_RUN}', ' ', 'g')"
    pattern = "^([A-Za-z]+) ([0-9]{1,2}),? ([0-9]{4})$"
    month = month_sql(f"regexp_extract({norm}, '{pattern}', 1)")
    day = f"TRY_CAST(regexp_extract({norm}, '{pattern}', 2) AS INTEGER)"
    year = f"regexp_extract({norm}, '{pattern}', 3)"
    return (
        f"CASE WHEN regexp_matches({norm}, '{pattern}') AND ({month}) IS NOT NULL "
        f"THEN TRY_CAST(printf('%s-%02d-%02d', {year}, {month}, {day}) AS DATE) END"
    )


def duration_unit_sql(x: str) -> str:
    """SQL for the duration unit of ``x``."""
    text = f"lower({strip_sql(x)})"
    pattern = "^([0-9]+)[ \\t\\n\\x0B\\f\\r]*(min|seasons?)$"
    return (
        f"CASE WHEN regexp_matches({text}, '{pattern}') AND TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS INTEGER) IS NOT NULL "
        f"THEN CASE WHEN regexp_extract({text}, '{pattern}', 2) = 'min' THEN 'min' ELSE 'season' END END"
    )


def duration_amount_sql(x: str) -> str:
    """SQL for the duration amount of ``x``."""
    text = f"lower({strip_sql(x)})"
    pattern = "^([0-9]+)[ \\t\\n\\x0B\\f\\r]*(min|seasons?)$"
    return (
        f"CASE WHEN regexp_matches({text}, '{pattern}') "
        f"THEN TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS INTEGER) END"
    )


def items_sql(x: str) -> str:
    """DuckDB list of the trimmed, non-empty, distinct comma-separated items of ``x``."""
    return (
        f"list_distinct(list_filter(list_transform(string_split({x}, ','), "
        f"lambda s: {strip_sql('s')}), lambda s: s <> ''))"
    )


COUNTRY_SQL = denied_sql("country", COUNTRY_DENYLIST)
DURATION_SQL = denied_sql("duration", DURATION_DENYLIST)

_TOKENS = "string_split(new_date, ' ')"

def catalog_clean_sql(source: str = "catalog_raw") -> str:
    """The clean catalog of the raw listings in ``source``: rows whose added date has three tokens, typed and cleaned."""
    return f"""
WITH dated AS (
  SELECT *, CASE WHEN len(string_split(date_added, ' ')) = 3 THEN date_added END AS new_date
  FROM {source}
), parts AS (
  SELECT *,
    {month_sql(_TOKENS + "[1]")} AS month,
    {lenient_int_sql("replace(" + _TOKENS + "[2], ',', '')")} AS day,
    {_TOKENS}[3] AS year
  FROM dated WHERE new_date IS NOT NULL
)
SELECT show_id, type, title, director, "cast", {COUNTRY_SQL} AS country,
  {lenient_int_sql("release_year")} AS release_year, rating, {DURATION_SQL} AS duration,
  listed_in, description, new_date, month, day, year,
  {date_sql("year", "month", "day")} AS effective_date,
  split_part(listed_in, ',', 1) AS genre
FROM parts
"""


CATALOG_CLEAN_SQL = catalog_clean_sql()


def with_clean(body: str) -> str:
    """``body`` with the clean catalog available as ``clean``."""
    text = body.lstrip()
    if text[:5].upper() == "WITH ":
        return f"WITH clean AS ({CATALOG_CLEAN_SQL}),\n{text[5:]}"
    return f"WITH clean AS ({CATALOG_CLEAN_SQL})\n{text}"


TYPES_SQL = "type IN ('Movie', 'TV Show')"
