"""Column expressions on hand-made edge cases, with ANSI mode on and off."""

import datetime as dt

import pytest

from reelhouse.functions import columns as C


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


DATES = [
    # text, kept, month, day, year, effective date
    ("September 25, 2021", True, 9, 25, "2021", dt.date(2021, 9, 25)),
    ("september 05 2021", True, 9, 5, "2021", dt.date(2021, 9, 5)),
    ("February 29, 2020", True, 2, 29, "2020", dt.date(2020, 2, 29)),
    (" August 4, 2017", False, None, None, None, None),
    ("May  5, 2020", False, None, None, None, None),
    ("2021-09-25", False, None, None, None, None),
    (None, False, None, None, None, None),
    (" Jane Doe", True, None, None, "Doe", None),
    ("February 30, 2021", True, 2, 30, "2021", None),
    ("Foo 5, 2020", True, None, 5, "2020", dt.date(2020, 5, 1)),
    ("Foo 25, 2020", True, None, 25, "2020", None),
    ("March xx, 2020", True, 3, None, "2020", dt.date(2020, 3, 1)),
    ("Foo xx, 2020", True, None, None, "2020", dt.date(2020, 1, 1)),
    ("May 5, 21", True, 5, 5, "21", None),
    ("Sep 5, 2020", True, 9, 5, "2020", dt.date(2020, 9, 5)),
    ("January 1, ", True, 1, 1, "", None),
    ("JANUARY -3, 2020", True, 1, -3, "2020", None),
]


def test_added_date_parts(ansi):
    df = ansi.createDataFrame([(d[0],) for d in DATES], "date_added string")
    parts = C.added_date_parts("date_added")
    got = df.select("date_added", *[v.alias(k) for k, v in parts.items()]).collect()
    by_text = {r.date_added: r for r in got}
    for text, kept, month, day, year, date in DATES:
        r = by_text[text]
        assert (r.new_date is not None) == kept, text
        assert (r.month, r.day, r.year, r.effective_date) == (month, day, year, date), text


NUMBERS = [
    (" 2020 ", 2020),
    ("2020.7", 2020),
    ("-3.9", -3),
    (".5", 0),
    ("+7", 7),
    ("2019.0", 2019),
    ("0.99999999999999999999", 0),
    ("1e3", None),
    ("99999999999", None),
    ("", None),
    (".", None),
    ("unknown", None),
    (None, None),
]


def test_lenient_int(ansi):
    df = ansi.createDataFrame([(t,) for t, _ in NUMBERS], "s string")
    got = dict((r.s, r.v) for r in df.select("s", C.lenient_int("s").alias("v")).collect())
    assert got == dict(NUMBERS)


def test_primary_genre(spark):
    cases = [("Dramas, Comedies", "Dramas"), (" Dramas ,X", " Dramas "), (", Dramas", ""), (",", ""), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    assert dict((r.s, r.g) for r in df.select("s", C.primary_genre("s").alias("g")).collect()) == dict(cases)


def test_denylists(spark):
    country = [
        (" Rob Morgan", None),
        ("rob morgan", "rob morgan"),
        (" Peru, Chad ", "Peru, Chad"),
        ("United States", "United States"),
        ("  ", ""),
        ("\tPeru", "\tPeru"),
        ('Justin ""Alyssa Edwards"" Johnson', None),
        (None, None),
    ]
    duration = [
        ("United States", None),
        (' Jimmy Herman"', None),
        ("1995", "1995"),
        ("1994", None),
        (" 90 min ", "90 min"),
        ("90min", "90min"),
    ]
    c = spark.createDataFrame([(t,) for t, _ in country], "s string")
    got = dict((r.s, r.v) for r in c.select("s", C.blank_denied("s", C.COUNTRY_DENYLIST).alias("v")).collect())
    assert got == dict(country)
    d = spark.createDataFrame([(t,) for t, _ in duration], "s string")
    got = dict((r.s, r.v) for r in d.select("s", C.blank_denied("s", C.DURATION_DENYLIST).alias("v")).collect())
    assert got == dict(duration)


def test_denylist_sizes():
    assert len(C.COUNTRY_DENYLIST) == 12
    assert len(C.DURATION_DENYLIST) == 11


def test_strict_date(ansi):
    cases = [
        (" August 4, 2017", dt.date(2017, 8, 4)),
        ("August  4 2017 ", dt.date(2017, 8, 4)),
        ("aug 04, 2017", dt.date(2017, 8, 4)),
        ("Foo 5, 2020", None),
        ("February 30, 2021", None),
        ("2021-09-25", None),
        ("May 5, ", None),
        ("May 5, 21", None),
        ("May 123, 2021", None),
        (None, None),
    ]
    df = ansi.createDataFrame([(t,) for t, _ in cases], "s string")
    assert dict((r.s, r.d) for r in df.select("s", C.strict_date("s").alias("d")).collect()) == dict(cases)


def test_duration_parts(spark):
    cases = [
        ("90 min", 90, "min"),
        ("90min", 90, "min"),
        (" 1 Season ", 1, "season"),
        ("3 SEASONS", 3, "season"),
        ("United States", None, None),
        ("1994", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "s string")
    got = {r.s: (r.a, r.u) for r in df.select("s", C.duration_amount("s").alias("a"), C.duration_unit("s").alias("u")).collect()}
    assert got == {t: (a, u) for t, a, u in cases}


def test_list_items_and_type(spark):
    df = spark.createDataFrame([("Peru, , Chad ,",), (None,), ("",)], "s string")
    got = [r.v for r in df.select(C.list_items("s").alias("v")).collect()]
    assert got == [["Peru", "Chad"], None, []]
    types = spark.createDataFrame([(" movie ",), ("TV  SHOW",), ("Film",), (None,)], "t string")
    got = [r.v for r in types.select(C.normalize_type("t").alias("v")).collect()]
    assert got == ["Movie", "TV Show", None, None]


def test_clean_catalog_has_no_python_and_prunes_columns(spark, root):
    from reelhouse.operators import reports
    from reelhouse.plans import catalog

    counts = reports.distinct_title_counts(catalog.clean(spark, root), "country")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<show_id:string,type:string,country:string,date_added:string>" in plan
    assert "PushedFilters: [In(type, [Movie,TV Show])]" in plan


def test_schema_of_clean_catalog(spark, root):
    from reelhouse.plans import catalog

    fields = [(f.name, f.dataType.simpleString()) for f in catalog.clean(spark, root).schema.fields]
    assert fields == [
        ("show_id", "string"), ("type", "string"), ("title", "string"), ("director", "string"),
        ("cast", "string"), ("country", "string"), ("release_year", "int"), ("rating", "string"),
        ("duration", "string"), ("listed_in", "string"), ("description", "string"), ("new_date", "string"),
        ("month", "int"), ("day", "int"), ("year", "string"), ("effective_date", "date"), ("genre", "string"),
    ]
