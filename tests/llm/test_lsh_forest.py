"""Near duplicates found by the LSH forest, and connected components, against plain Python."""

import re
from itertools import combinations

import numpy as np
import pytest

from reelhouse.llm import components, lsh_forest

SCHEMA = "doc_id long, text string, set_id string"


def classes(links, ids):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in ids}


def expected(rows, percent=85):
    sets = {}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) - {()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), root, i == root) for i, root in classes(links, sets).items()}


def edited_copies(groups, copies, words=120):
    random = np.random.default_rng(4)
    rows = []
    for _ in range(groups):
        base = [f"w{i}" for i in random.integers(0, 3000, words)]
        for _ in range(copies):
            copy = list(base)
            for at in random.integers(0, words, random.integers(0, 4)):
                copy[at] = f"new{random.integers(0, 99)}"
            rows.append(" ".join(copy))
    return rows


@pytest.mark.parametrize("region", [200, 8])
def test_classes_equal_brute_force(spark, monkeypatch, region):
    """With regions of eight sets, most groups are too large for one region and are split."""
    monkeypatch.setattr(lsh_forest, "REGION", region)
    texts = edited_copies(6, 40) + ["", None, " \n", "a b", "A  b", "a b c", "one two three four five six", "x"] * 2
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    found = lsh_forest.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows)


def test_large_regions_lose_no_link(spark, monkeypatch):
    """Texts that are similar to their neighbours only, in regions of which typical sets reach a few."""
    monkeypatch.setattr(lsh_forest, "REGION", 1)
    monkeypatch.setattr(lsh_forest, "DEPTHS", (3, lsh_forest.VALUES))
    rows = [(i, " ".join(f"w{j}" for j in range(4 * i, 4 * i + 104)), None) for i in range(60)]
    found = lsh_forest.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows)
    assert {r.component_id for r in found} == {0}


def test_all_depths_are_looked_at_together(spark, monkeypatch):
    """However deep large regions are divided, the forest writes three tables for them."""
    names, write = [], lsh_forest.written
    monkeypatch.setattr(lsh_forest, "REGION", 8)
    monkeypatch.setattr(lsh_forest, "written", lambda df, name: names.append(name) or write(df, name))
    texts = edited_copies(1, 60)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = documents.mapInArrow(lsh_forest._sign(5), lsh_forest.SIGNED)
    sets = write(signed.select("set_id", "signature").dropDuplicates(["set_id"]), "sets")
    small, pairs, crowd = lsh_forest._grow(sets, 0.75)
    assert len(names) == 3 and pairs.count() and crowd.count() == sets.count()
    sizes = [r["count"] for r in small.groupBy("region").count().collect()]
    assert sizes and min(sizes) > 1 and max(sizes) <= 8


def test_odd_tables(spark):
    assert lsh_forest.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b c", None)] * 3 + [(2, None, None), (None, "a b c", None)]
    found = sorted(map(tuple, lsh_forest.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == [(1, 1, 1, True)] * 3 + [(2, 0, 2, True)]


def test_components_of_chains_and_stars(spark):
    random = np.random.default_rng(8)
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5)]
    links += [tuple(map(int, pair)) for pair in random.integers(2000, 2400, (300, 2))]
    links = [links[i] for i in random.permutation(len(links))]
    found = {r.id: r.component for r in components.components(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()}
    assert found == classes([pair for pair in links if pair[0] != pair[1]], {i for pair in links for i in pair if pair[0] != pair[1]})
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_texts_are_picked_before_they_are_shuffled(spark, words, monkeypatch):
    monkeypatch.setattr(lsh_forest, "FILTER_WORDS", words)
    documents = spark.range(-2000, 2000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    documents = documents.unionByName(documents.where("doc_id = 7"))
    texts = lsh_forest._texts_of(spark.range(-100, 100).selectExpr("id * 10 AS doc_id"), documents)
    assert sorted(r.text for r in texts.collect()) == sorted([f"text {i}" for i in range(-1000, 1000, 10)])
    plan = texts._jdf.queryExecution().optimizedPlan().toString()
    assert "bits" in plan and plan.count("LeftSemi") == 4  # two for each side of the union
