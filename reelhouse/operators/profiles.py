"""Catalog reports beyond the six core ones: timelines, lists, people and lookups.

All inputs are the clean catalog (or, where noted, raw listings).  Multi-valued
text columns (country, cast, director, listed_in) are split on commas, trimmed
and de-duplicated per row before exploding, so counts of rows listing an item
never double count a row.  Distinct-title counts aggregate on the id first;
windows only ever see aggregated rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import duration_amount, duration_unit, list_items, normalize_type, strip_ws
from reelhouse.operators.cleaning import TITLE_TYPES, of_title_types
from reelhouse.operators.ranking import share_of, with_position


def _items(column: str) -> F.Column:
    return F.array_distinct(list_items(column))


def _dated(clean: DataFrame, types: tuple[str, ...]) -> DataFrame:
    return of_title_types(clean, types).where(F.col("effective_date").isNotNull())


def _distinct_ids_per_type(df: DataFrame, by: list[str], name: str = "_type_titles") -> DataFrame:
    return df.groupBy(*by).agg(F.count_distinct("show_id").alias(name))


# ---------------------------------------------------------------- timelines


def titles_per_weekday(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per type and day of the week added, 1 for Monday to 7 for Sunday."""
    rows = _dated(clean, types).withColumn("weekday", (F.weekday("effective_date") + 1).cast("int"))
    return rows.groupBy("type", "weekday").agg(F.count_distinct("show_id").alias("n_titles"))


def titles_added_per_month(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """New titles per month of first addition, with the running catalog size per type."""
    firsts = (
        _dated(clean, types)
        .where(F.col("show_id").isNotNull())
        .groupBy("type", "show_id")
        .agg(F.min(F.trunc("effective_date", "month")).alias("month_start"))
    )
    per_month = firsts.groupBy("type", "month_start").agg(F.count("*").alias("n_new"))
    running = Window.partitionBy("type").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("n_total", F.sum("n_new").over(running))


def yearly_growth(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles added per year against the previous calendar year."""
    counts = (
        _dated(clean, types)
        .groupBy("type", F.year("effective_date").alias("added_year"))
        .agg(F.count_distinct("show_id").alias("n_titles"))
    )
    previous = counts.select(
        "type", (F.col("added_year") + 1).alias("added_year"), F.col("n_titles").alias("prev_titles")
    )
    joined = counts.join(previous, ["type", "added_year"], "left").withColumn(
        "prev_titles", F.coalesce("prev_titles", F.lit(0)).cast("long")
    )
    growth = F.when(
        F.col("prev_titles") > 0, (F.col("n_titles") - F.col("prev_titles")) / F.col("prev_titles")
    )
    return joined.select("type", "added_year", "n_titles", "prev_titles", growth.alias("growth"))


def release_to_added_lag(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Rows per type and years between release and addition; negative lags kept."""
    rows = of_title_types(clean, types).where(
        F.col("show_id").isNotNull() & F.col("release_year").isNotNull() & F.col("effective_date").isNotNull()
    )
    lag = (F.year("effective_date") - F.col("release_year").cast("long")).try_cast("int")
    return rows.groupBy("type", lag.alias("lag_years")).agg(F.count("*").alias("n_rows"))


def release_decade_profile(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per release decade (floor to a multiple of ten) and their share of the type."""
    rows = of_title_types(clean, types)
    decade = (F.col("release_year").cast("long") - F.pmod("release_year", F.lit(10))).try_cast("int")
    counts = rows.groupBy("type", decade.alias("decade")).agg(F.count_distinct("show_id").alias("n_titles"))
    totals = _distinct_ids_per_type(rows, ["type"])
    return share_of(counts, totals, ["type"], "n_titles", "_type_titles")


def genre_share_by_year_added(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per type, year added and primary genre, with the share of that year's titles."""
    rows = _dated(clean, types).withColumn("added_year", F.year("effective_date"))
    counts = rows.groupBy("type", "added_year", "genre").agg(F.count_distinct("show_id").alias("n_titles"))
    totals = _distinct_ids_per_type(rows, ["type", "added_year"])
    return share_of(counts, totals, ["type", "added_year"], "n_titles", "_type_titles")


# ---------------------------------------------------------------- list items


def titles_per_country_item(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per single country; 'Peru, Chad' counts for both, NULL country is a group."""
    items = F.when(F.col("country").isNull(), F.array(F.lit(None).cast("string"))).otherwise(_items("country"))
    rows = of_title_types(clean, types).select("type", "show_id", F.explode(items).alias("country"))
    counts = rows.groupBy("type", "country").agg(F.count_distinct("show_id").alias("n_titles"))
    return with_position(counts, ["type"], [F.col("n_titles").desc(), F.col("country").asc_nulls_last()])


def titles_per_genre_item(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per listed genre, and how many of them list it first."""
    first = strip_ws(F.substring_index("listed_in", ",", 1))
    rows = of_title_types(clean, types).select(
        "type", "show_id", first.alias("_first"), F.explode(_items("listed_in")).alias("genre")
    )
    per_id = rows.groupBy("type", "genre", "show_id").agg(F.max(F.col("genre") == F.col("_first")).alias("_primary"))
    counts = per_id.groupBy("type", "genre").agg(
        F.count("show_id").alias("n_titles"),
        F.count(F.when(F.col("_primary"), F.col("show_id"))).alias("n_primary"),
    )
    return with_position(counts, ["type"], [F.col("n_titles").desc(), F.col("genre").asc()])


def genre_pairs(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per type listing both genres of an unordered pair (genre_a < genre_b)."""
    items = _items("listed_in")
    pairs = F.filter(
        F.flatten(F.transform(items, lambda a: F.transform(items, lambda b: F.struct(a.alias("a"), b.alias("b"))))),
        lambda p: p["a"] < p["b"],
    )
    rows = of_title_types(clean, types).select("type", "show_id", F.explode(pairs).alias("p"))
    return rows.groupBy("type", F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b")).agg(
        F.count_distinct("show_id").alias("n_titles")
    )


def top_cast_members(clean: DataFrame, k: int = 20, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """The ``k`` cast members in the most distinct titles per type, ties to the smaller name."""
    rows = of_title_types(clean, types).select("type", "show_id", F.explode(_items("cast")).alias("person"))
    counts = rows.groupBy("type", "person").agg(F.count_distinct("show_id").alias("n_titles"))
    return with_position(counts, ["type"], [F.col("n_titles").desc(), F.col("person").asc()], limit=k)


def top_directors(clean: DataFrame, k: int = 20, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """The ``k`` directors with most titles per type, each with the genre of most of their titles."""
    rows = of_title_types(clean, types).select(
        "type", "show_id", "genre", F.explode(_items("director")).alias("director")
    )
    counts = rows.groupBy("type", "director").agg(F.count_distinct("show_id").alias("n_titles"))
    top = with_position(counts, ["type"], [F.col("n_titles").desc(), F.col("director").asc()], limit=k)
    genres = (
        rows.where(F.col("genre").isNotNull())
        .join(top.select("type", "director"), ["type", "director"], "left_semi")
        .groupBy("type", "director", "genre")
        .agg(F.count_distinct("show_id").alias("_n"))
    )
    best = with_position(
        genres, ["type", "director"], [F.col("_n").desc(), F.col("genre").asc()], limit=1, name="_rank"
    ).select("type", "director", F.col("genre").alias("top_genre"))
    return top.join(best, ["type", "director"], "left").select(
        "type", "director", "n_titles", "top_genre", "position"
    )


def director_cast_pairs(clean: DataFrame, min_titles: int = 3, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Director and cast member pairs sharing at least ``min_titles`` distinct titles; types pooled."""
    rows = (
        of_title_types(clean, types)
        .select("show_id", F.explode(_items("director")).alias("director"), "cast")
        .select("show_id", "director", F.explode(_items("cast")).alias("person"))
        .where(F.col("director") != F.col("person"))
    )
    counts = rows.groupBy("director", "person").agg(F.count_distinct("show_id").alias("n_titles"))
    return counts.where(F.col("n_titles") >= min_titles)


def top_genres_per_country(clean: DataFrame, k: int = 3, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """The ``k`` primary genres with most distinct titles in each single country, per type."""
    rows = (
        of_title_types(clean, types)
        .where(F.col("genre").isNotNull())
        .select("type", "show_id", "genre", F.explode(_items("country")).alias("country"))
    )
    counts = rows.groupBy("type", "country", "genre").agg(F.count_distinct("show_id").alias("n_titles"))
    ranked = with_position(counts, ["type", "country"], [F.col("n_titles").desc(), F.col("genre").asc()], limit=k)
    return ranked.select("type", "country", "genre", "n_titles", "position")


def country_first_year(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """First year each single country was added, and its distinct titles; types pooled."""
    rows = _dated(clean, types).select("show_id", "effective_date", F.explode(_items("country")).alias("country"))
    per_title = rows.groupBy("country", "show_id").agg(F.min(F.year("effective_date")).alias("_first"))
    return per_title.groupBy("country").agg(
        F.min("_first").alias("first_year"), F.count("show_id").alias("n_titles")
    )


def country_genre_cube(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles for every subset of (type, country, genre), subtotals and grand total included.

    One pass: each row is expanded into the eight grouping sets with the id kept
    in every set, so repeats collapse map-side before the count.
    """
    dims = ("type", "country", "genre")
    subsets = [list(s) for n in range(len(dims) + 1) for s in combinations(dims, n)]
    rows = of_title_types(clean, types).select(*dims, "show_id")
    per_id = rows.groupingSets([[*s, "show_id"] for s in subsets], *dims, "show_id").agg(
        *[(F.grouping(d) == 1).alias(f"{d}_is_all") for d in dims]
    )
    flags = [f"{d}_is_all" for d in dims]
    return per_id.groupBy(*dims, *flags).agg(F.count("show_id").alias("n_titles"))


# ---------------------------------------------------------------- lookups


def rating_audience_mix(clean: DataFrame, guide: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per type, audience and youngest age, with the share of the type's titles."""
    rows = of_title_types(clean, types).select("type", "show_id", "rating")
    joined = rows.join(guide.select("rating", "audience", "min_age"), "rating", "left").withColumn(
        "audience", F.coalesce("audience", F.lit("unknown"))
    )
    counts = joined.groupBy("type", "audience", "min_age").agg(F.count_distinct("show_id").alias("n_titles"))
    totals = _distinct_ids_per_type(rows, ["type"])
    return share_of(counts, totals, ["type"], "n_titles", "_type_titles")


AGE_BANDS = ("kids", "teens", "adults", "other")


def rating_by_country_pivot(clean: DataFrame, guide: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per whole country value, one column per age band; types pooled."""
    rows = of_title_types(clean, types).select("country", "show_id", "rating")
    joined = rows.join(guide.select("rating", "min_age"), "rating", "left")
    age = F.col("min_age")
    band = (
        F.when(age.isNull(), F.lit("other"))
        .when(age < 10, F.lit("kids"))
        .when(age <= 15, F.lit("teens"))
        .otherwise(F.lit("adults"))
    )
    pivoted = joined.withColumn("band", band).groupBy("country").pivot("band", list(AGE_BANDS)).agg(
        F.count_distinct("show_id")
    )
    return pivoted.select("country", *[F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b) for b in AGE_BANDS])


def titles_per_canonical_country(clean: DataFrame, aliases: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per canonical country after mapping each listed spelling through the alias table."""
    rows = of_title_types(clean, types).select("type", "show_id", F.explode(_items("country")).alias("item"))
    lookup = aliases.select(F.col("alias").alias("item"), "country", "region")
    joined = rows.join(lookup, "item", "left")
    per_title = joined.groupBy("type", "country", "show_id").agg(F.max("region").alias("_region"))
    return per_title.groupBy("type", "country").agg(
        F.max("_region").alias("region"), F.count("show_id").alias("n_titles")
    )


def unmapped_country_items(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Listed country spellings the alias table does not know, with rows and distinct titles."""
    rows = raw.select("show_id", F.explode(_items("country")).alias("item"))
    unknown = rows.join(aliases.select(F.col("alias").alias("item")), "item", "left_anti")
    per_title = unknown.groupBy("item", "show_id").agg(F.count("*").alias("_n"))
    return per_title.groupBy("item").agg(F.sum("_n").alias("n_rows"), F.count("show_id").alias("n_titles"))


# ---------------------------------------------------------------- durations and types


def duration_minutes(raw: DataFrame) -> DataFrame:
    """Each row's id and duration text with its number and unit ('min' or 'season')."""
    return raw.select(
        "show_id", "duration", duration_amount("duration").alias("amount"), duration_unit("duration").alias("unit")
    )


def duration_stats_by_genre(clean: DataFrame) -> DataFrame:
    """Running-time statistics of distinct film rows per primary genre, with the lower median.

    Works from a histogram of (genre, minutes), so no group's values are ever
    gathered in one task: the median is the first minute value whose running
    row count reaches half the genre's rows.
    """
    films = (
        clean.where((F.col("type") == "Movie") & (duration_unit("duration") == "min"))
        .distinct()
        .select("genre", duration_amount("duration").alias("minutes"))
    )
    hist = films.groupBy("genre", "minutes").agg(F.count("*").alias("_n"))
    by_genre = Window.partitionBy("genre")
    running = by_genre.orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumns({"_cum": F.sum("_n").over(running), "_total": F.sum("_n").over(by_genre)})
    return hist.groupBy("genre").agg(
        F.sum("_n").alias("n_rows"),
        (F.sum(F.col("minutes") * F.col("_n")) / F.sum("_n")).alias("avg_minutes"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("minutes"))).alias("median_minutes"),
    )


def series_seasons_distribution(clean: DataFrame) -> DataFrame:
    """Distinct series per season count."""
    rows = clean.where((F.col("type") == "TV Show") & (duration_unit("duration") == "season"))
    return rows.groupBy(duration_amount("duration").alias("seasons")).agg(
        F.count_distinct("show_id").alias("n_titles")
    )


def normalize_types(raw: DataFrame) -> DataFrame:
    """Each distinct raw type value, its canonical type (or NULL) and its row count."""
    counts = raw.groupBy("type").agg(F.count("*").alias("n_rows"))
    return counts.select("type", normalize_type("type").alias("type_clean"), "n_rows")


def rating_type_mismatch(clean: DataFrame, guide: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Listings whose rating belongs to the other medium: films rated for TV, series rated for film.

    One row per type and rating with the rating's medium, the listings and the
    distinct titles affected; ratings meant for any medium never mismatch.
    """
    expected = F.when(F.col("type") == "Movie", F.lit("tv")).otherwise(F.lit("film"))
    rows = of_title_types(clean, types).select("type", "show_id", "rating").join(
        guide.select("rating", "medium"), "rating"
    )
    return (
        rows.where(F.col("medium") == expected)
        .groupBy("type", "rating", "medium", "show_id")
        .agg(F.count("*").alias("_n"))
        .groupBy("type", "rating", "medium")
        .agg(F.sum("_n").alias("n_rows"), F.count("show_id").alias("n_titles"))
    )


def titles_per_region(clean: DataFrame, aliases: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per type and world region of the countries they list (NULL for unknown spellings)."""
    rows = of_title_types(clean, types).select("type", "show_id", F.explode(_items("country")).alias("item"))
    lookup = aliases.select(F.col("alias").alias("item"), "region")
    per_title = rows.join(lookup, "item", "left").groupBy("type", "region", "show_id").agg(F.count("*").alias("_n"))
    return per_title.groupBy("type", "region").agg(F.count("show_id").alias("n_titles"))


def cast_size_distribution(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Listings and distinct titles per number of distinct cast members, per type (0 for no cast)."""
    size = F.coalesce(F.size(_items("cast")), F.lit(0)).cast("int")
    per_title = (
        of_title_types(clean, types)
        .groupBy("type", size.alias("cast_size"), "show_id")
        .agg(F.count("*").alias("_n"))
    )
    return per_title.groupBy("type", "cast_size").agg(
        F.sum("_n").alias("n_rows"), F.count("show_id").alias("n_titles")
    )
