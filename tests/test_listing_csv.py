"""Strict and default-dialect parsing of partner files held as lines."""

import csv
import io

import random

from reelhouse.sources.listing_csv import (
    LISTING_HEADER,
    audit_files,
    parse_lines_default_dialect,
    parse_lines_strict,
    transition_code,
)

# Made-up partner files for the test: quoted commas, doubled quotes, a field
# spanning lines, a blank line, a byte-order mark, carriage returns, a record
# with too few fields and one with an unclosed quote.
FILE_A = [
    "﻿" + LISTING_HEADER + "\r",
    's1,Movie,"Title, with comma",Dir,"Ann Lee, Bo ""B"" Ray",Peru,"May 5, 2020",2019,PG,90 min,Drama,"Line one',
    'line two, still quoted"',
    "",
    "s2,TV Show,Plain,,,,,2020,,2 Seasons,Comedy,Short\r",
    "s3,Movie,Too few",
    's4,Movie,"",x,y,Chad,"June 1, 2021",2021,R,80 min,"Horror, Thriller",ok',
]
FILE_B = [
    LISTING_HEADER,
    's5,Movie,T,D,C,Peru,"May 6, 2020",2019,PG,90 min,Drama,"never closed',
    "more text",
]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _brute(files):
    good, bad = [], []
    for name, lines in files.items():
        text = "\n".join(line[:-1] if line.endswith("\r") else line for line in lines)
        text = text.lstrip("﻿")
        body = text.split("\n", 1)[1]
        # Records are found with the csv module over the whole file body.
        reader = csv.reader(io.StringIO(body, newline=""), strict=True, quoting=csv.QUOTE_NOTNULL)
        try:
            line_no = 2
            for rec in reader:
                start = line_no
                line_no = reader.line_num + 2
                if rec == []:
                    continue
                (good if len(rec) == 12 else bad).append((name, start, *rec) if len(rec) == 12 else (name, start))
        except csv.Error:
            bad.append((name, line_no))
    return sorted(good), sorted(bad)


def test_strict_parse_matches_csv_module(spark):
    files = {"a.csv": FILE_A, "b.csv": FILE_B}
    good, bad, _ = parse_lines_strict(_lines(spark, files))
    got_good = sorted(tuple(r) for r in good.collect())
    got_bad = sorted((r.file_name, r.line_no) for r in bad.collect())
    want_good, want_bad = _brute(files)
    assert got_good == want_good
    assert got_bad == want_bad
    rec = {r.line_no: r for r in good.collect()}
    assert rec[2].description == "Line one\nline two, still quoted"
    assert rec[2].cast == 'Ann Lee, Bo "B" Ray'
    assert rec[5].director is None and rec[5].description == "Short"
    assert rec[7].title == ""


def test_quote_state_carries_across_chunks(spark):
    files = {"a.csv": FILE_A, "b.csv": FILE_B}
    small = sorted(tuple(r) for r in parse_lines_strict(_lines(spark, files), chunk_lines=2)[0].collect())
    large = sorted(tuple(r) for r in parse_lines_strict(_lines(spark, files))[0].collect())
    assert small == large


def test_audit(spark):
    files = {"a.csv": FILE_A, "b.csv": FILE_B}
    rows = {r.file_name: r for r in audit_files(_lines(spark, files)).collect()}
    a, b = rows["a.csv"], rows["b.csv"]
    assert (a.n_lines, a.header_ok, a.n_good, a.n_bad, a.n_blank) == (7, True, 3, 1, 1)
    assert (b.n_lines, b.header_ok, b.n_good, b.n_bad, b.n_blank) == (3, True, 0, 1, 0)


def test_default_dialect_reads_one_record_per_line(spark):
    rows = parse_lines_default_dialect(_lines(spark, {"a.csv": FILE_A})).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 5, 6, 7]
    assert rows[3].show_id == "s3" and rows[3].director is None


def test_real_files_match_csv_module(spark, root):
    import duckdb

    path = f"{root}/listing_files.parquet"
    files = {}
    for name, _, line in duckdb.sql(f"SELECT * FROM '{path}' ORDER BY file_name, line_no").fetchall():
        files.setdefault(name, []).append(line)
    good, bad, _ = parse_lines_strict(spark.read.parquet(path))
    want_good, want_bad = _brute(files)
    assert sorted(tuple(r) for r in good.collect()) == want_good
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == want_bad


def _ends_inside(line, starts_inside):
    """Plain scan: quote state at the end of a line, read character by character."""
    inside, field_start, i = starts_inside, not starts_inside, 0
    while i < len(line):
        ch = line[i]
        if inside:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    i += 2
                    continue
                inside = False
        elif ch == '"' and field_start:
            inside, field_start = True, False
        else:
            field_start = ch == ","
        i += 1
    return inside


def test_transition_matches_character_scan(spark, root):
    rnd = random.Random(5)
    fuzz = ["".join(rnd.choice('"",a ') for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    real = [r.line for r in spark.read.parquet(f"{root}/listing_files.parquet").select("line").collect()]
    lines = sorted(set(fuzz + real + [line for f in (FILE_A, FILE_B) for line in f]))
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.code for r in df.select("line", transition_code("line").alias("code")).collect()}
    for line in lines:
        assert got[line] == int(_ends_inside(line, False)) + 2 * int(_ends_inside(line, True)), repr(line)


def test_ingest_without_malformed_records(spark):
    import os
    import tempfile

    from reelhouse.plans import listing_files

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up delivery for the test: one well-formed record and nothing to quarantine.
    rows = [("f.csv", 1, LISTING_HEADER), ("f.csv", 2, 's1,Movie,T,D,C,Peru,"May 5, 2020",2019,PG,90 min,Drama,ok')]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    lines.coalesce(1).write.parquet(os.path.join(root, "listing_files.parquet"))
    good, bad = listing_files.ingest_strict(spark, root)
    assert [(r.show_id, r.date_added) for r in good.collect()] == [("s1", "May 5, 2020")]
    assert bad.count() == 0
