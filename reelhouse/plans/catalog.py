"""Jobs over the clean catalog: cleaning, the project's reports and their extensions.

Every job reads ``catalog_raw`` (and lookup tables) under ``root`` and builds
the clean catalog lazily, so Catalyst prunes each job to the columns it needs
and pushes the exact type filter into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import storage
from reelhouse.functions.columns import list_items
from reelhouse.operators import cleaning, profiles, quality, reports, suite
from reelhouse.plans.sql_parts import (
    COUNTRY_SQL,
    DURATION_SQL,
    TYPES_SQL,
    date_sql,
    duration_amount_sql,
    duration_unit_sql,
    items_sql,
    WS_RUN,
    lenient_int_sql,
    month_sql,
    strict_date_sql,
    strip_sql,
    with_clean,
)
from reelhouse.sources.listing_csv import read_csv_listing
from reelhouse.sources.tables import LISTING_COLUMNS, read_country_aliases, read_listings, read_rating_guide


def clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean catalog of the listings under ``root``, lazily."""
    return cleaning.clean_catalog(read_listings(spark, root))


# ---------------------------------------------------------------- clean catalog table

CLEAN_TABLE_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in ("show_id", "type", "title", "director", "cast", "country")],
        T.StructField("release_year", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in ("rating", "duration", "listed_in", "description", "new_date")],
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("year", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("genre", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

CATALOG_SOURCE = "catalog_raw"


def write_clean_partitions(spark: SparkSession, root: str, clean_rows: DataFrame, source: Column, sources: DataFrame) -> DataFrame:
    """Write clean rows into the clean catalog table, replacing only the rows of ``sources``; returns the rows written.

    The table is partitioned by where rows came from (the raw listing table or
    a partner file), so reloading one source never touches the others and a
    rerun replaces instead of appending.
    """
    publication = storage.Publication(spark, root)
    rows = clean_rows.select(*cleaning.CLEAN_COLUMNS, source.alias("source"))
    written = publication.write("catalog_clean", rows, partition_by=("source",), parts=sources)
    publication.finish()
    return written.select(*cleaning.CLEAN_COLUMNS)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean catalog table at ``path`` with its ``source`` partition column."""
    return storage.read_parted_table(spark, path, CLEAN_TABLE_SCHEMA, "source")


def clean_table_path(spark: SparkSession, root: str) -> str:
    """Where the clean catalog table of the listings under ``root`` lives; it stays there for good."""
    return storage.parted_table_folder(spark, root, "catalog_clean")


def catalog_clean(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean catalog of ``catalog_raw`` as a table and return it read back."""
    source = F.lit(CATALOG_SOURCE)
    return write_clean_partitions(spark, root, clean(spark, root), source, spark.range(1).select(source))


CATALOG_CLEAN_SQL = with_clean("SELECT * FROM clean")


def rejected_date_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the listings the clean catalog drops for their added date, and return them."""
    rejected = cleaning.rejected_date_rows(read_listings(spark, root))
    return storage.publish(spark, root, "quarantine_rejected_dates", rejected)


REJECTED_DATE_ROWS_SQL = f"""
SELECT {', '.join('"cast"' if c == 'cast' else c for c in LISTING_COLUMNS)},
  CASE WHEN date_added IS NULL THEN 'missing' ELSE 'shape' END AS reason
FROM catalog_raw
WHERE date_added IS NULL OR len(string_split(date_added, ' ')) <> 3
"""


def parse_date_added(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's added date split into checked parts and a typed date, no row dropped."""
    return cleaning.parse_date_added(read_listings(spark, root))


PARSE_DATE_ADDED_SQL = f"""
WITH d AS (
  SELECT show_id, date_added,
    CASE WHEN len(string_split(date_added, ' ')) = 3 THEN date_added END AS new_date
  FROM catalog_raw
), p AS (
  SELECT show_id, date_added, new_date,
    {month_sql("string_split(new_date, ' ')[1]")} AS month,
    {lenient_int_sql("replace(string_split(new_date, ' ')[2], ',', '')")} AS day,
    string_split(new_date, ' ')[3] AS year
  FROM d
)
SELECT show_id, date_added, new_date, month, day, year,
  {date_sql('year', 'month', 'day')} AS effective_date
FROM p
"""


def clean_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's release year read with the lenient integer rule."""
    return cleaning.clean_release_year(read_listings(spark, root))


CLEAN_RELEASE_YEAR_SQL = (
    f"SELECT show_id, release_year, {lenient_int_sql('release_year')} AS release_year_int FROM catalog_raw"
)


def clean_country(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's country trimmed, with misplaced person names blanked."""
    return cleaning.clean_country(read_listings(spark, root))


CLEAN_COUNTRY_SQL = f"SELECT show_id, country, {COUNTRY_SQL} AS country_clean FROM catalog_raw"


def clean_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's duration trimmed, with misplaced values blanked."""
    return cleaning.clean_duration(read_listings(spark, root))


CLEAN_DURATION_SQL = f"SELECT show_id, duration, {DURATION_SQL} AS duration_clean FROM catalog_raw"


def primary_genre(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's primary genre, the first item of its genre list."""
    return cleaning.primary_genres(read_listings(spark, root))


PRIMARY_GENRE_SQL = "SELECT show_id, listed_in, split_part(listed_in, ',', 1) AS genre FROM catalog_raw"


def strict_date_added(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's added date parsed strictly, NULL instead of a guessed date."""
    return cleaning.strict_added_dates(read_listings(spark, root))


STRICT_DATE_ADDED_SQL = f"SELECT show_id, date_added, {strict_date_sql('date_added')} AS date_strict FROM catalog_raw"


def duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's duration as a number and a unit."""
    return profiles.duration_minutes(read_listings(spark, root))


DURATION_MINUTES_SQL = (
    f"SELECT show_id, duration, {duration_amount_sql('duration')} AS amount, "
    f"{duration_unit_sql('duration')} AS unit FROM catalog_raw"
)


def normalize_type(spark: SparkSession, root: str) -> DataFrame:
    """Each raw type spelling, the canonical type it stands for, and its rows."""
    return profiles.normalize_types(read_listings(spark, root))


NORMALIZE_TYPE_SQL = f"""
SELECT type,
  CASE lower(regexp_replace({strip_sql('type')}, '{WS_RUN}', ' ', 'g'))
    WHEN 'movie' THEN 'Movie' WHEN 'tv show' THEN 'TV Show' END AS type_clean,
  count(*) AS n_rows
FROM catalog_raw GROUP BY type
"""


# ---------------------------------------------------------------- the project's six reports


def _position(order: str, partition: str = "type") -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition} ORDER BY {order}) AS INTEGER)"


def _distinct_counts_sql(key: str) -> str:
    return (
        f"SELECT type, {key}, count(DISTINCT show_id) AS n_titles FROM clean "
        f"WHERE {TYPES_SQL} GROUP BY type, {key}"
    )


def titles_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles added per day, per type, latest day first."""
    return reports.titles_per_day(clean(spark, root))


TITLES_PER_DAY_SQL = with_clean(
    f"SELECT *, {_position('effective_date DESC NULLS LAST')} AS position "
    f"FROM ({_distinct_counts_sql('effective_date')})"
)


def titles_per_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per release year, per type, largest first."""
    return reports.titles_per_release_year(clean(spark, root))


TITLES_PER_RELEASE_YEAR_SQL = with_clean(
    f"SELECT *, {_position('n_titles DESC, release_year ASC NULLS LAST')} AS position "
    f"FROM ({_distinct_counts_sql('release_year')})"
)


def titles_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per whole country value, per type, largest first."""
    return reports.titles_per_country(clean(spark, root))


TITLES_PER_COUNTRY_SQL = with_clean(
    f"SELECT *, {_position('n_titles DESC, country ASC NULLS LAST')} AS position "
    f"FROM ({_distinct_counts_sql('country')})"
)


def titles_per_duration(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per duration text, per type, largest first."""
    return reports.titles_per_duration(clean(spark, root))


TITLES_PER_DURATION_SQL = with_clean(
    f"SELECT *, {_position('n_titles DESC, duration ASC NULLS LAST')} AS position "
    f"FROM ({_distinct_counts_sql('duration')})"
)


def peak_day(spark: SparkSession, root: str) -> DataFrame:
    """The day with the most listings added, per type."""
    return reports.peak_day(clean(spark, root))


PEAK_DAY_SQL = with_clean(
    f"""SELECT type, effective_date, n_titles FROM (
  SELECT *, {_position('n_titles DESC, effective_date ASC NULLS LAST')} AS position FROM (
    SELECT type, effective_date, count(show_id) AS n_titles FROM clean WHERE {TYPES_SQL}
    GROUP BY type, effective_date)) WHERE position = 1"""
)


def top_genres(spark: SparkSession, root: str) -> DataFrame:
    """The ten primary genres with the most listings, per type."""
    return reports.top_genres(clean(spark, root))


TOP_GENRES_SQL = with_clean(
    f"""SELECT * FROM (
  SELECT *, {_position('n_titles DESC, genre ASC NULLS LAST')} AS position FROM (
    SELECT type, genre, count(show_id) AS n_titles FROM clean WHERE {TYPES_SQL} GROUP BY type, genre))
WHERE position <= 10"""
)


def catalog_report_suite(spark: SparkSession, root: str) -> DataFrame:
    """All twelve reports (six per title type) in one pass over the catalog."""
    return suite.report_suite(clean(spark, root))


def csv_report_suite(spark: SparkSession, path: str) -> DataFrame:
    """All twelve reports over the listings in the CSV file or folder ``path``, which has a header."""
    return suite.report_suite(cleaning.clean_catalog(read_csv_listing(spark, path)))


def report_suite_sql(source: str) -> str:
    """SQL for the twelve reports over the clean-catalog-shaped relation ``source``."""
    parts = []
    for name, key, distinct, order in (
        ("titles_per_day", "effective_date", True, "effective_date DESC NULLS LAST"),
        ("titles_per_release_year", "release_year", True, "n_titles DESC, release_year ASC NULLS LAST"),
        ("peak_day", "effective_date", False, "n_titles DESC, effective_date ASC NULLS LAST"),
        ("titles_per_country", "country", True, "n_titles DESC, country ASC NULLS LAST"),
        ("titles_per_duration", "duration", True, "n_titles DESC, duration ASC NULLS LAST"),
        ("top_genres", "genre", False, "n_titles DESC, genre ASC NULLS LAST"),
    ):
        count = "count(DISTINCT show_id)" if distinct else "count(show_id)"
        limit = {"peak_day": " WHERE position <= 1", "top_genres": " WHERE position <= 10"}.get(name, "")
        text = f"strftime({key}, '%Y-%m-%d')" if key == "effective_date" else f"CAST({key} AS VARCHAR)"
        parts.append(
            f"""SELECT * FROM (SELECT '{name}' AS report, type, {text} AS key, n_titles,
  {_position(order)} AS position
  FROM (SELECT type, {key}, {count} AS n_titles FROM {source} WHERE {TYPES_SQL} GROUP BY type, {key})){limit}"""
        )
    return "\nUNION ALL\n".join(parts)


CATALOG_REPORT_SUITE_SQL = with_clean(report_suite_sql("clean"))


def strict_report_suite(spark: SparkSession, root: str) -> DataFrame:
    """The twelve reports over every listing, dated by the strict parser; no row dropped."""
    return suite.report_suite(cleaning.strict_catalog(read_listings(spark, root)))


STRICT_REPORT_SUITE_SQL = f"""
WITH strict AS (
  SELECT show_id, type, {COUNTRY_SQL} AS country, {lenient_int_sql('release_year')} AS release_year,
    {DURATION_SQL} AS duration, split_part(listed_in, ',', 1) AS genre,
    {strict_date_sql('date_added')} AS effective_date
  FROM catalog_raw
)
{report_suite_sql('strict')}
"""


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """The rating values of the clean catalog as the project's unique-value check lists them."""
    return reports.distinct_values(clean(spark, root), "rating")


DISTINCT_VALUES_SQL = with_clean(
    """SELECT rating, CAST(1 AS BIGINT) AS count,
  CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST) AS INTEGER) AS position
FROM (SELECT DISTINCT rating FROM clean)"""
)


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Rows per rating value and type, with each value's share of the type."""
    return reports.value_frequencies(clean(spark, root), "rating")


VALUE_FREQUENCIES_SQL = with_clean(
    f"""SELECT type, rating, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY type) AS share
FROM (SELECT type, rating, count(*) AS n_rows FROM clean WHERE {TYPES_SQL} GROUP BY type, rating)"""
)


def busiest_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten days with the most distinct titles added, per type."""
    return reports.busiest_days(clean(spark, root))


BUSIEST_DAYS_SQL = with_clean(
    f"""SELECT * FROM (
  SELECT *, {_position('n_titles DESC, effective_date ASC')} AS position FROM (
    SELECT type, effective_date, count(DISTINCT show_id) AS n_titles FROM clean
    WHERE {TYPES_SQL} AND effective_date IS NOT NULL GROUP BY type, effective_date))
WHERE position <= 10"""
)


# ---------------------------------------------------------------- timelines


def titles_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles added per day of the week, per type."""
    return profiles.titles_per_weekday(clean(spark, root))


TITLES_PER_WEEKDAY_SQL = with_clean(
    f"""SELECT type, CAST(isodow(effective_date) AS INTEGER) AS weekday, count(DISTINCT show_id) AS n_titles
FROM clean WHERE {TYPES_SQL} AND effective_date IS NOT NULL GROUP BY ALL"""
)


def titles_added_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Titles first added per month, with the running catalog size, per type."""
    return profiles.titles_added_per_month(clean(spark, root))


TITLES_ADDED_PER_MONTH_SQL = with_clean(
    f"""SELECT type, month_start, n_new,
  CAST(sum(n_new) OVER (PARTITION BY type ORDER BY month_start) AS BIGINT) AS n_total
FROM (
  SELECT type, month_start, count(*) AS n_new FROM (
    SELECT type, show_id, CAST(min(date_trunc('month', effective_date)) AS DATE) AS month_start
    FROM clean WHERE {TYPES_SQL} AND effective_date IS NOT NULL AND show_id IS NOT NULL
    GROUP BY type, show_id)
  GROUP BY type, month_start)"""
)


def yearly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in distinct titles added, per type."""
    return profiles.yearly_growth(clean(spark, root))


YEARLY_GROWTH_SQL = with_clean(
    f"""WITH c AS (
  SELECT type, CAST(year(effective_date) AS INTEGER) AS added_year, count(DISTINCT show_id) AS n_titles
  FROM clean WHERE {TYPES_SQL} AND effective_date IS NOT NULL GROUP BY ALL)
SELECT c.type, c.added_year, c.n_titles, coalesce(p.n_titles, 0) AS prev_titles,
  CASE WHEN coalesce(p.n_titles, 0) > 0 THEN (c.n_titles - p.n_titles) / p.n_titles END AS growth
FROM c LEFT JOIN c AS p ON p.type = c.type AND p.added_year = c.added_year - 1"""
)


def release_to_added_lag(spark: SparkSession, root: str) -> DataFrame:
    """Rows per number of years between release and addition, per type."""
    return profiles.release_to_added_lag(clean(spark, root))


RELEASE_TO_ADDED_LAG_SQL = with_clean(
    f"""SELECT type, CAST(year(effective_date) - release_year AS INTEGER) AS lag_years, count(*) AS n_rows
FROM clean WHERE {TYPES_SQL} AND show_id IS NOT NULL AND release_year IS NOT NULL AND effective_date IS NOT NULL
GROUP BY ALL"""
)


def release_decade_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct titles per release decade, per type."""
    return profiles.release_decade_profile(clean(spark, root))


RELEASE_DECADE_PROFILE_SQL = with_clean(
    f"""SELECT c.type, c.decade, c.n_titles, c.n_titles / t.total AS share FROM (
  SELECT type, CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, count(DISTINCT show_id) AS n_titles
  FROM clean WHERE {TYPES_SQL} GROUP BY ALL) c
JOIN (SELECT type, count(DISTINCT show_id) AS total FROM clean WHERE {TYPES_SQL} GROUP BY type) t USING (type)"""
)


def genre_share_by_year_added(spark: SparkSession, root: str) -> DataFrame:
    """Each primary genre's share of the titles added each year, per type."""
    return profiles.genre_share_by_year_added(clean(spark, root))


GENRE_SHARE_BY_YEAR_ADDED_SQL = with_clean(
    f"""WITH d AS (SELECT *, CAST(year(effective_date) AS INTEGER) AS added_year FROM clean
  WHERE {TYPES_SQL} AND effective_date IS NOT NULL)
SELECT c.type, c.added_year, c.genre, c.n_titles, c.n_titles / t.total AS share FROM (
  SELECT type, added_year, genre, count(DISTINCT show_id) AS n_titles FROM d GROUP BY ALL) c
JOIN (SELECT type, added_year, count(DISTINCT show_id) AS total FROM d GROUP BY ALL) t USING (type, added_year)"""
)


# ---------------------------------------------------------------- list items


def titles_per_country_item(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per single country after splitting lists, per type."""
    return profiles.titles_per_country_item(clean(spark, root))


TITLES_PER_COUNTRY_ITEM_SQL = with_clean(
    f"""SELECT *, {_position('n_titles DESC, country ASC NULLS LAST')} AS position FROM (
  SELECT type, country, count(DISTINCT show_id) AS n_titles FROM (
    SELECT type, show_id, unnest(CASE WHEN country IS NULL THEN [NULL::VARCHAR] ELSE {items_sql('country')} END) AS country
    FROM clean WHERE {TYPES_SQL})
  GROUP BY ALL)"""
)


def titles_per_genre_item(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per listed genre and how many list it first, per type."""
    return profiles.titles_per_genre_item(clean(spark, root))


TITLES_PER_GENRE_ITEM_SQL = with_clean(
    f"""SELECT *, {_position('n_titles DESC, genre ASC')} AS position FROM (
  SELECT type, genre, count(DISTINCT show_id) AS n_titles,
    count(DISTINCT CASE WHEN genre = first_item THEN show_id END) AS n_primary
  FROM (
    SELECT type, show_id, {strip_sql("split_part(listed_in, ',', 1)")} AS first_item,
      unnest({items_sql('listed_in')}) AS genre
    FROM clean WHERE {TYPES_SQL})
  GROUP BY ALL)"""
)


def genre_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles listing both genres of a pair, per type."""
    return profiles.genre_pairs(clean(spark, root))


GENRE_PAIRS_SQL = with_clean(
    f"""WITH items AS (
  SELECT type, show_id, row_number() OVER () AS rid, unnest({items_sql('listed_in')}) AS genre
  FROM clean WHERE {TYPES_SQL})
SELECT a.type, a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.show_id) AS n_titles
FROM items a JOIN items b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY ALL"""
)


def top_cast_members(spark: SparkSession, root: str) -> DataFrame:
    """The twenty people in the most distinct titles, per type."""
    return profiles.top_cast_members(clean(spark, root))


TOP_CAST_MEMBERS_SQL = with_clean(
    f"""SELECT * FROM (SELECT *, {_position('n_titles DESC, person ASC')} AS position FROM (
  SELECT type, person, count(DISTINCT show_id) AS n_titles FROM (
    SELECT type, show_id, unnest({items_sql('"cast"')}) AS person FROM clean WHERE {TYPES_SQL})
  GROUP BY ALL)) WHERE position <= 20"""
)


def top_directors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty directors with the most titles and their leading genre, per type."""
    return profiles.top_directors(clean(spark, root))


TOP_DIRECTORS_SQL = with_clean(
    f"""WITH d AS (
  SELECT type, show_id, genre, unnest({items_sql('director')}) AS director FROM clean WHERE {TYPES_SQL}
), top AS (
  SELECT * FROM (SELECT *, {_position('n_titles DESC, director ASC')} AS position FROM (
    SELECT type, director, count(DISTINCT show_id) AS n_titles FROM d GROUP BY ALL)) WHERE position <= 20
), g AS (
  SELECT type, director, genre AS top_genre FROM (
    SELECT type, director, genre, row_number() OVER (PARTITION BY type, director ORDER BY n DESC, genre) AS r
    FROM (SELECT type, director, genre, count(DISTINCT show_id) AS n FROM d WHERE genre IS NOT NULL GROUP BY ALL))
  WHERE r = 1)
SELECT top.type, top.director, top.n_titles, g.top_genre, top.position
FROM top LEFT JOIN g ON g.type = top.type AND g.director = top.director"""
)


def director_cast_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Director and cast pairs sharing at least three distinct titles."""
    return profiles.director_cast_pairs(clean(spark, root))


DIRECTOR_CAST_PAIRS_SQL = with_clean(
    f"""SELECT director, person, n_titles FROM (
  SELECT director, person, count(DISTINCT show_id) AS n_titles FROM (
    SELECT show_id, director, unnest({items_sql('"cast"')}) AS person FROM (
      SELECT show_id, "cast", unnest({items_sql('director')}) AS director FROM clean WHERE {TYPES_SQL}))
  WHERE director <> person GROUP BY ALL)
WHERE n_titles >= 3"""
)


def top_genres_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The three leading primary genres in each single country, per type."""
    return profiles.top_genres_per_country(clean(spark, root))


TOP_GENRES_PER_COUNTRY_SQL = with_clean(
    f"""SELECT * FROM (SELECT *, {_position('n_titles DESC, genre ASC', 'type, country')} AS position FROM (
  SELECT type, country, genre, count(DISTINCT show_id) AS n_titles FROM (
    SELECT type, show_id, genre, unnest({items_sql('country')}) AS country FROM clean
    WHERE {TYPES_SQL} AND genre IS NOT NULL)
  GROUP BY ALL)) WHERE position <= 3"""
)


def country_first_year(spark: SparkSession, root: str) -> DataFrame:
    """The first year each single country was added, and its distinct titles."""
    return profiles.country_first_year(clean(spark, root))


COUNTRY_FIRST_YEAR_SQL = with_clean(
    f"""SELECT country, CAST(min(year(effective_date)) AS INTEGER) AS first_year, count(DISTINCT show_id) AS n_titles
FROM (SELECT show_id, effective_date, unnest({items_sql('country')}) AS country FROM clean
  WHERE {TYPES_SQL} AND effective_date IS NOT NULL)
GROUP BY country"""
)


def country_genre_cube(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles over every combination of type, country and genre, with subtotals."""
    return profiles.country_genre_cube(clean(spark, root))


COUNTRY_GENRE_CUBE_SQL = with_clean(
    f"""SELECT type, country, genre,
  grouping(type) = 1 AS type_is_all, grouping(country) = 1 AS country_is_all, grouping(genre) = 1 AS genre_is_all,
  count(DISTINCT show_id) AS n_titles
FROM clean WHERE {TYPES_SQL} GROUP BY CUBE (type, country, genre)"""
)


# ---------------------------------------------------------------- lookups


def rating_audience_mix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per audience group and youngest age, with shares, per type."""
    return profiles.rating_audience_mix(clean(spark, root), read_rating_guide(spark, root))


RATING_AUDIENCE_MIX_SQL = with_clean(
    f"""WITH j AS (
  SELECT c.type, c.show_id, coalesce(g.audience, 'unknown') AS audience, g.min_age
  FROM clean c LEFT JOIN rating_guide g ON g.rating = c.rating WHERE {TYPES_SQL})
SELECT a.type, a.audience, a.min_age, a.n_titles, a.n_titles / t.total AS share FROM (
  SELECT type, audience, min_age, count(DISTINCT show_id) AS n_titles FROM j GROUP BY ALL) a
JOIN (SELECT type, count(DISTINCT show_id) AS total FROM clean WHERE {TYPES_SQL} GROUP BY type) t USING (type)"""
)


def rating_by_country_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per country value, one column per age band."""
    return profiles.rating_by_country_pivot(clean(spark, root), read_rating_guide(spark, root))


RATING_BY_COUNTRY_PIVOT_SQL = with_clean(
    f"""WITH j AS (
  SELECT c.country, c.show_id,
    CASE WHEN g.min_age IS NULL THEN 'other' WHEN g.min_age < 10 THEN 'kids'
         WHEN g.min_age <= 15 THEN 'teens' ELSE 'adults' END AS band
  FROM clean c LEFT JOIN rating_guide g ON g.rating = c.rating WHERE {TYPES_SQL})
SELECT country,
  count(DISTINCT CASE WHEN band = 'kids' THEN show_id END) AS kids,
  count(DISTINCT CASE WHEN band = 'teens' THEN show_id END) AS teens,
  count(DISTINCT CASE WHEN band = 'adults' THEN show_id END) AS adults,
  count(DISTINCT CASE WHEN band = 'other' THEN show_id END) AS other
FROM j GROUP BY country"""
)


def titles_per_canonical_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per canonical country through the alias table, per type."""
    return profiles.titles_per_canonical_country(clean(spark, root), read_country_aliases(spark, root))


TITLES_PER_CANONICAL_COUNTRY_SQL = with_clean(
    f"""SELECT i.type, a.country, max(a.region) AS region, count(DISTINCT i.show_id) AS n_titles
FROM (SELECT type, show_id, unnest({items_sql('country')}) AS item FROM clean WHERE {TYPES_SQL}) i
LEFT JOIN country_aliases a ON a.alias = i.item
GROUP BY i.type, a.country"""
)


def unmapped_country_items(spark: SparkSession, root: str) -> DataFrame:
    """Country spellings the alias table does not know, with rows and titles."""
    return profiles.unmapped_country_items(read_listings(spark, root), read_country_aliases(spark, root))


UNMAPPED_COUNTRY_ITEMS_SQL = f"""
SELECT item, count(*) AS n_rows, count(DISTINCT show_id) AS n_titles
FROM (SELECT show_id, unnest({items_sql('country')}) AS item FROM catalog_raw) i
WHERE item NOT IN (SELECT alias FROM country_aliases)
GROUP BY item
"""


# ---------------------------------------------------------------- durations


def duration_stats_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Running-time statistics of distinct film rows per primary genre."""
    return profiles.duration_stats_by_genre(clean(spark, root))


DURATION_STATS_BY_GENRE_SQL = with_clean(
    f"""WITH f AS (
  SELECT genre, {duration_amount_sql('duration')} AS minutes FROM (SELECT DISTINCT * FROM clean
  WHERE type = 'Movie' AND ({duration_unit_sql('duration')}) = 'min'))
SELECT genre, count(*) AS n_rows, avg(minutes) AS avg_minutes, min(minutes) AS min_minutes,
  max(minutes) AS max_minutes, CAST(quantile_disc(minutes, 0.5) AS INTEGER) AS median_minutes
FROM f GROUP BY genre"""
)


def series_seasons_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct series per number of seasons."""
    return profiles.series_seasons_distribution(clean(spark, root))


SERIES_SEASONS_DISTRIBUTION_SQL = with_clean(
    f"""SELECT {duration_amount_sql('duration')} AS seasons, count(DISTINCT show_id) AS n_titles
FROM clean WHERE type = 'TV Show' AND ({duration_unit_sql('duration')}) = 'season' GROUP BY 1"""
)


# ---------------------------------------------------------------- data quality


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks, distinct values and text lengths of every listing column."""
    return quality.column_profile(read_listings(spark, root))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count("{c}") AS n_null,
  count(*) FILTER (WHERE {strip_sql(f'"{c}"')} = '') AS n_blank,
  count(DISTINCT "{c}") AS n_distinct, CAST(min(length("{c}")) AS INTEGER) AS min_length,
  CAST(max(length("{c}")) AS INTEGER) AS max_length FROM catalog_raw"""
    for c in LISTING_COLUMNS
)


def catalog_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct listing row with how many times it was delivered."""
    return quality.distinct_rows(read_listings(spark, root))


_QUOTED_COLUMNS = ", ".join(f'"{c}"' for c in LISTING_COLUMNS)

CATALOG_DISTINCT_ROWS_SQL = f"SELECT {_QUOTED_COLUMNS}, count(*) AS n_copies FROM catalog_raw GROUP BY ALL"


def conflicting_show_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed with two or more different rows, for stewards to resolve."""
    return quality.conflicting_show_ids(read_listings(spark, root))


CONFLICTING_SHOW_IDS_SQL = f"""
SELECT show_id, sum(n) AS n_rows, count(*) AS n_versions, count(DISTINCT date_added) AS n_dates
FROM (SELECT {_QUOTED_COLUMNS}, count(*) AS n FROM catalog_raw WHERE show_id IS NOT NULL GROUP BY ALL)
GROUP BY show_id HAVING count(*) >= 2
"""


def near_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of different ids with the same normalised title, type and year."""
    return quality.near_duplicate_titles(clean(spark, root))


def catalog_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Flag every raw listing; write rows with any issue to a quarantine table."""
    flagged = quality.validation_flags(read_listings(spark, root), read_rating_guide(spark, root))
    storage.publish(spark, root, "quarantine_validation", flagged.where(F.col("n_issues") > 0))
    return flagged.select("show_id", *quality.VALIDATION_FLAGS, "n_issues")


CATALOG_VALIDATION_REPORT_SQL = f"""
WITH f AS (
  SELECT r.show_id,
    r.show_id IS NULL AS bad_id,
    NOT coalesce(r.type IN ('Movie', 'TV Show'), false) AS bad_type,
    ({strict_date_sql('r.date_added')}) IS NULL AS bad_date,
    ({lenient_int_sql('r.release_year')}) IS NULL AS bad_year,
    g.rating IS NULL AS bad_rating,
    ({duration_unit_sql('r.duration')}) IS NULL AS bad_duration
  FROM catalog_raw r LEFT JOIN rating_guide g ON g.rating = r.rating)
SELECT *, CAST(bad_id::INT + bad_type::INT + bad_date::INT + bad_year::INT + bad_rating::INT + bad_duration::INT AS INTEGER) AS n_issues
FROM f
"""


# ---------------------------------------------------------------- approximate and sampled reports


def approx_titles_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct titles per type and country value, from HyperLogLog sketches.

    Sketches merge map-side, so no (country, id) pairs are shuffled, and a
    country with few titles has a sketch of a few bytes.
    """
    rows = cleaning.of_title_types(clean(spark, root))
    return rows.groupBy("type", "country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("show_id", 14)).alias("n_titles_est")
    )


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated running-time quartiles per primary genre from mergeable quantile sketches."""
    from reelhouse.functions.columns import duration_amount, duration_unit

    films = clean(spark, root).where((F.col("type") == "Movie") & (duration_unit("duration") == "min"))
    q = F.percentile_approx(duration_amount("duration"), [0.25, 0.5, 0.75], 10000)
    return films.groupBy("genre").agg(F.count("*").alias("n_rows"), q.alias("_q")).select(
        "genre",
        "n_rows",
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    )


def approx_top_cast(spark: SparkSession, root: str, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent cast items over all rows, types pooled, with estimated counts.

    One heavy-hitter sketch per task tracks up to ``tracked`` people and the sketches are
    merged, so memory and shuffle stay the same however many people there are.  An
    estimate is off by less than 4 / ``tracked`` of all items, which finds everyone above 1%.
    """
    people = clean(spark, root).select(F.explode(list_items("cast")).alias("person"))
    top = people.agg(F.expr(f"approx_top_k(person, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("person"), F.col("count").alias("est_count"))


def stratified_title_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each clean listing independently with probability ``fraction``.

    A row is kept by a hash of its place in its file and the seed.  Every type value is
    sampled at the same rate, and the same seed gives the same rows however files are split over tasks.
    """
    place = F.xxhash64(F.lit(seed), F.element_at(F.split("_metadata.file_path", "/"), -1), "_metadata.row_index")
    raw = read_listings(spark, root).select("*", (F.pmod(place, F.lit(1 << 40)) / F.lit(1 << 40)).alias("draw"))
    rows = cleaning.clean_catalog(raw, keep=("draw",)).where(F.col("draw") < fraction)
    return rows.select("show_id", "type", "title", "country", "release_year", "rating", "duration", "genre", "effective_date")


# ---------------------------------------------------------------- export

def catalog_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """The clean catalog written in folders by type and year added, read back.

    A rebalance on the folder keys lets adaptive execution split a folder that
    holds a large share of all rows over several tasks (and files) and merge
    small ones, so no task writes a hot folder alone.  Folder names cannot tell
    an empty type from a missing one, so files also hold it as ``exact_type``.
    """
    rows = clean(spark, root).withColumn("added_year", F.year("effective_date")).withColumn("exact_type", F.col("type"))
    table = storage.publish(spark, root, "catalog_export", rows.hint("rebalance", "type", "added_year"), ("type", "added_year"))
    return table.withColumn("type", F.col("exact_type")).select(*cleaning.CLEAN_COLUMNS, "added_year")


CATALOG_PARTITIONED_EXPORT_SQL = with_clean(
    "SELECT *, CAST(year(effective_date) AS INTEGER) AS added_year FROM clean"
)


# ---------------------------------------------------------------- steward checks


def rating_type_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Films carrying TV ratings and series carrying film ratings, per type and rating."""
    return profiles.rating_type_mismatch(clean(spark, root), read_rating_guide(spark, root))


RATING_TYPE_MISMATCH_SQL = with_clean(
    f"""SELECT c.type, c.rating, g.medium, count(*) AS n_rows, count(DISTINCT c.show_id) AS n_titles
FROM clean c JOIN rating_guide g ON g.rating = c.rating
WHERE {TYPES_SQL} AND g.medium = CASE WHEN c.type = 'Movie' THEN 'tv' ELSE 'film' END
GROUP BY ALL"""
)


def titles_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per world region of their listed countries, per type."""
    return profiles.titles_per_region(clean(spark, root), read_country_aliases(spark, root))


TITLES_PER_REGION_SQL = with_clean(
    f"""SELECT i.type, a.region, count(DISTINCT i.show_id) AS n_titles
FROM (SELECT type, show_id, unnest({items_sql('country')}) AS item FROM clean WHERE {TYPES_SQL}) i
LEFT JOIN country_aliases a ON a.alias = i.item
GROUP BY i.type, a.region"""
)


def cast_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Listings and distinct titles per cast size, per type."""
    return profiles.cast_size_distribution(clean(spark, root))


CAST_SIZE_DISTRIBUTION_SQL = with_clean(
    f"""SELECT type, CAST(coalesce(len({items_sql('"cast"')}), 0) AS INTEGER) AS cast_size,
  count(*) AS n_rows, count(DISTINCT show_id) AS n_titles
FROM clean WHERE {TYPES_SQL} GROUP BY ALL"""
)
