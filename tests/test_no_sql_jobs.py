"""Jobs without expected-result SQL, against brute-force versions or exact round trips."""

import os
import tempfile
import unicodedata
from collections import defaultdict

from reelhouse.functions.columns import list_items
from reelhouse.operators import cleaning
from reelhouse.plans import catalog, listing_files
from reelhouse.sources.listing_csv import LISTING_SCHEMA, parse_lines_default_dialect, read_csv_listing
from reelhouse.sources.tables import read_listing_lines


def test_near_duplicate_titles_match_python(spark, root):
    rows = (
        catalog.clean(spark, root)
        .where("show_id IS NOT NULL AND title IS NOT NULL AND release_year IS NOT NULL")
        .select("show_id", "title", "type", "release_year")
        .collect()
    )
    groups = defaultdict(set)
    for r in rows:
        key = " ".join(unicodedata.normalize("NFKC", r.title).casefold().split())
        groups[(key, r.type, r.release_year)].add(r.show_id)
    want = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2}
    got = {
        (r.title_key, r.type, r.release_year): (r.n_ids, r.min_show_id, r.max_show_id)
        for r in catalog.near_duplicate_titles(spark, root).collect()
    }
    assert got == want


def test_default_dialect_lines_equal_csv_files_read_from_disk(spark, root):
    lines = read_listing_lines(spark, root).orderBy("file_name", "line_no").collect()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = {}
    for r in lines:
        names.setdefault(r.file_name, []).append(r.line)
    for i, (name, body) in enumerate(sorted(names.items())):
        with open(os.path.join(folder, f"f{i}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(body) + "\n")
    read = read_csv_listing(spark, folder)
    parsed = parse_lines_default_dialect(read_listing_lines(spark, root)).drop("file_name", "line_no")
    cols = list(LISTING_SCHEMA.fieldNames())

    def rows(df):
        return sorted(tuple((v is None, v or "") for v in r) for r in df.select(*cols).collect())

    assert rows(parsed) == rows(read)


def test_partner_clean_rows_equal_cleaned_records(spark, root):
    cols = list(cleaning.CLEAN_COLUMNS)

    def rows(df):
        return sorted(tuple((v is None, str(v)) for v in r) for r in df.select(*cols).collect())

    want = rows(cleaning.clean_catalog(listing_files.listing_csv_ingest(spark, root)))
    assert rows(listing_files.listing_files_clean(spark, root)) == want
