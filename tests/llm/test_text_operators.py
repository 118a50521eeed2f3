"""The text operators on small made-up rows, odd ones among them, against plain Python."""

import os
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import decontaminate, language_tagger, quality, set_join, source_mix, surrogates, token_files, toxicity
from reelhouse.llm import preferences, vector_search

RANDOM = np.random.default_rng(3)
PASSAGE = " ".join(f"word{i}" for i in range(40))


def prose(words: int) -> str:
    return " ".join(f"w{i}" for i in RANDOM.integers(0, 5000, words))


def near_copies() -> list[tuple]:
    base = [prose(60).split() for _ in range(3)]
    rows = [" ".join(words) for words in base]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for at in RANDOM.integers(0, 60, RANDOM.integers(1, 4)):
                copy[at] = "changed"
            rows.append(" ".join(copy))
    rows += [rows[0], "", None, "  \n", "a b", "A  b", "a b c d e f g h i", "a b c d e f g h i j", PASSAGE, prose(5) + " " + PASSAGE]
    return [(i, text, "clash") for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(near_copies(), "doc_id long, text string, set_id string")


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def test_near_duplicate_classes_equal_brute_force(spark, documents):
    sets = {doc_id: shingles(text) for doc_id, text, _ in near_copies_of(documents)}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.near_duplicate_classes(documents).collect()}
    assert found == {i: (len(sets[i]), root(i)) for i in sets}


def near_copies_of(documents):
    return [tuple(row) for row in documents.collect()]


def test_subsets_link_small_sets():
    assert set_join.overlap_needed(5, 5, 80) == 5
    assert set_join.overlap_needed(9, 9, 80) == 8
    assert set_join.cheapest_boundary({}, 80) == 0
    a, b = np.arange(1, 10, dtype=np.uint64), np.arange(2, 11, dtype=np.uint64)
    keys = [set(set_join._subset_entries(values, 9, 80)[0].tolist()) for values in (a, b)]
    assert keys[0] & keys[1]


def test_contained_items(spark, documents):
    items = spark.createDataFrame([(1, PASSAGE), (2, prose(30)), (3, None), (4, ""), (5, "a b")], "item_id long, text string")
    last = documents.count() - 1
    found = decontaminate.contained_items(documents, items).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    short = {(r.doc_id, 5) for r in documents.collect() if " a b " in f" {' '.join((r.text or '').lower().split())} "}
    assert len(short) == 4
    assert pairs == {(last, 1), (last - 1, 1)} | short
    assert decontaminate.without_contaminated(documents, items).count() == documents.count() - len(pairs)


def test_short_items_are_found_in_long_texts(spark):
    items = [(100 * words + i, " ".join(f"item{words}x{i}x{k}" for k in range(words))) for words in range(1, 21) for i in range(20)]
    texts = [(item_id, f"{prose(150)} {text} {prose(150)}") for item_id, text in items]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontaminate.contained_items(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i, _ in items]


def test_mix_takes_each_source_near_its_target(spark):
    rows = [(i, "x " * (1 + i % 7), f"s{i % 3}" if i % 4 else None, 1) for i in range(2000)] + [(3, None, "s0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    plan = source_mix.mixing_plan(docs).toPandas()
    assert len(plan) == len(rows) and (plan.taken <= 2 * plan["size"]).all()
    per_source = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert np.isclose(per_source.target.sum(), 1.5 * per_source["size"].sum())
    assert (abs(per_source.taken - per_source.target) < 20).all()
    assert source_mix.mixed(docs).count() == plan.copies.sum()
    again = source_mix.mixing_plan(docs.repartition(5)).toPandas()
    assert plan.sort_values(["doc_id", "size"]).taken.tolist() == again.sort_values(["doc_id", "size"]).taken.tolist()


def test_search_equals_brute_force():
    vectors, ids = RANDOM.integers(-200, 200, (300, 40)), np.arange(300)
    vectors[7] = vectors[8]
    queries = ids[::25]
    found = np.stack(vector_search.best_matches(vectors[queries], queries, vectors, ids, 5), axis=1)
    for query in queries:
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        assert found[found[:, 0] == query][:, 1:].tolist() == [[i, scores[i]] for i in order]


def test_search_over_several_blocks_with_large_components(spark):
    vectors = RANDOM.integers(-20_000, 20_000, (60, 384))
    vectors[3] *= 1 << 22
    vectors[4], vectors[5] = 1 << 40, -(1 << 40)
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_matches(frame, F.col("vec_id") % 4 == 0, query_block=4, candidate_block=16).orderBy("query_id", "rank").collect()
    low, high = -(1 << 63), (1 << 63) - 1
    expected = []
    for query, own in rows[::4]:
        scores = [(-min(max(sum(a * b for a, b in zip(own, other)), low), high), i) for i, other in rows if i != query]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)]
    assert [tuple(r) for r in found] == expected


def test_search_skips_unusable_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.5]), (1, [1.0, 1.0]), (2, [nan, 1.0]), (3, None), (4, [None, 1.0]), (5, [1.0]), (1, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<float>").select("vec_id", vector_search.quantised(F.col("v")).alias("vector"))
    found = vector_search.top_matches(vectors, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 256 * 256 + 128 * 256)]


def test_search_counts_repeated_vectors_once(spark):
    rows = [(0, [1, 1])] * 2 + [(1, [9, 9])] * 7 + [(i, [i, 0]) for i in range(2, 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_matches(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 18), (0, 2, 7, 7), (0, 3, 6, 6), (0, 4, 5, 5), (0, 5, 4, 4)]


def test_replacing_pairs_takes_little_room(monkeypatch):
    symbols = np.random.default_rng(3).zipf(1.3, 3_000_000).clip(max=40_000).astype(np.uint32)
    lengths = np.full(3000, 1000)
    monkeypatch.setattr(token_files, "AT_ONCE", 1 << 16, raising=False)
    tracemalloc.start()
    replaced, left = token_files.Grammar(40_001).replace_pairs(symbols, lengths, None, 2000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 48 * len(symbols)
    monkeypatch.setattr(token_files, "AT_ONCE", 70_001)
    again = token_files.Grammar(40_001).replace_pairs(symbols, lengths, None, 2000)
    assert np.array_equal(replaced, again[0]) and np.array_equal(left, again[1])


def test_a_shard_is_encoded_in_little_room():
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    numbers = np.random.default_rng(4).zipf(1.2, token_files.SHARD_BYTES // 6).clip(max=50_000)
    words = np.array(["".join("etaoinshrd"[int(digit)] for digit in str(number)) for number in range(50_001)])[numbers]
    texts = pa.array([" ".join(part) for part in np.array_split(words, 2000)])
    tracemalloc.start()
    shard = token_files.encode_shard(encoder, pa.array(range(2000)), texts, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
    assert token_files.decode_documents(shard, 7, 8)[0].tolist() == [*encoder.whole.encode(texts[7].as_py(), add_special_tokens=False).ids, 1]


def test_arrow_batches_are_small_within_the_block(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows])], names=["n"])

    with token_files.arrow_batches(spark, 30):
        found = spark.range(0, 100, 1, 1).mapInArrow(sizes, "n long").collect()
    assert [row.n for row in found] == [30, 30, 30, 10] and spark.conf.get(name) == before


def test_words_are_encoded_once_for_all_shards(monkeypatch):
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded, encode = [], encoder._letter_words
    monkeypatch.setattr(encoder, "_letter_words", lambda words: encoded.extend(words.to_pylist()) or encode(words))
    for words in (["one", "two,", "three"], ["four", "three", "one!", "42nd"], ["two"]):
        ids, lengths = encoder.encode(pa.array(words))
        expected = [encoder.whole.encode(word, add_special_tokens=False).ids for word in words]
        assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == expected
    assert sorted(encoded) == ["four", "one", "three", "two"]


def test_token_files_round_trip(spark, documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = spark.createDataFrame([(900, "It's É x <|endoftext|> 42nd!!"), (901, None)], "doc_id long, text string")
    documents = documents.select("doc_id", "text").unionByName(odd)
    token_files.write_token_files(documents, f"{tmp_path}/tokens", path, shard_bytes=4000)
    found = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    import zlib

    for row, text in zip(found, documents.orderBy("doc_id").collect(), strict=True):
        ids = [*tokenizer.encode(text.text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (text.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_surrogates_are_consistent_and_distinct(spark):
    # All personal data here are made up for the test.
    text = "Ann.Lee@corp.co or ann.lee@corp.co, +1 (648) 555-1250, 4111 1111 1111 1111 or 4111111111111111, 10.2.33.4, Frau Anna Schmidt"
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (4, "bob@corp.co, plain 12")], "doc_id long, text string")
    rows = surrogates.pseudonymised(docs, "key").orderBy("doc_id").collect()
    new = rows[0].text
    assert rows[0] == rows[1] and rows[0].replaced == 7 and [r.replaced for r in rows[2:]] == [0, 0, 1]
    first, second = re.findall(r"\S+@\S+?\.co", new)
    assert first.lower() == second and "lee" not in second and "555-1250" not in new and "Schmidt" not in new and "Frau" in new
    cards = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", new)
    assert cards[0].replace(" ", "") == cards[1] and rows[4].text.endswith("plain 12")


def test_preferences_share_their_prompt(spark):
    # Made-up conversations.
    schema = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", None), (None, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 2, "user", "?"), (2, 0, "user", None)], schema)
    one, two = preferences.preference_examples(chosen, rejected).orderBy("conv_id").collect()
    assert one.prompt == "<|im_start|>user\nhi<|im_end|>\n" and one.prompt_turns == 1
    assert one.chosen == "<|im_start|>assistant\nyes<|im_end|>\n"
    assert [tuple(r) for r in one.rejected_mask] == [(22, False), (13, True), (17, False), (12, False)]
    assert sum(r.length for r in one.rejected_mask) == len(one.rejected)
    assert two.prompt_turns == 1 and two.chosen == two.rejected == ""


def test_held_out_accuracy(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    good = quality.document_quality(spark, root).join(labels, "doc_id").where("held_out")
    assert good.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    spoken = language_tagger.document_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    assert spoken.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    toxic = toxicity.document_toxicity(spark, root).join(labels, "doc_id").where("held_out")
    assert toxic.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.85


def test_classifiers_take_empty_tables_and_texts(spark):
    schema, labels = "doc_id long, text string, lang string", spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for rows in ([], [(1, None, None), (2, "", "en"), (2, "...", None)]):
        docs = spark.createDataFrame(rows, schema)
        for scored in (
            quality.quality_scores(docs, labels, F.lit(True)),
            toxicity.toxicity_scores(docs, labels, F.lit(True)),
            language_tagger.language_labels(docs, F.lit(True)),
            set_join.near_duplicate_classes(docs),
        ):
            assert scored.count() == len(rows)
