"""Collocations against plain counting of every phrase."""

import re
from collections import Counter

import numpy as np

from reelhouse.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n string"


def brute_force(rows, fewest, top):
    counts, sizes = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for length in range(1, 5):
                counts.update((lang, tuple(words[i : i + length])) for i in range(len(words) - length + 1))
    candidates = {key: f for key, f in counts.items() if len(key[1]) > 1 and f >= fewest}
    found = []
    for (lang, phrase), a in candidates.items():
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, k = min((2_000_000 * a // sum(cut), k) for k, cut in enumerate(cuts))
        inside = (
            f for (other, longer), f in candidates.items()
            if other == lang and len(longer) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(longer)} "
        )
        if all(100 * f < 80 * a for f in inside):
            found.append((lang, -score, -a, " ".join(phrase).encode(), *cuts[k], sizes[lang]))
    rows, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return rows


def test_collocations_equal_brute_force(spark):
    random = np.random.default_rng(11)
    vocabulary = ["the", "New", "york", "city", "of", "état", "zoo", "a.b", "x!", "hot,", "dog", " ", "end\n", "tab\tbed", "\x0bpage"]
    texts = [" ".join(random.choice(vocabulary, random.integers(1, 60), p=np.arange(1, 16) / 120)) for _ in range(300)]
    texts += ["", None, "  ", ".", "...", "word", "New York City of hope " * 40, "a " * 500]
    rows = [(i, text, random.choice(["en", "fr", None, "und"]), "clash") for i, text in enumerate(texts)]
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), 6, 80, 40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 6, 40))


def test_tables_without_frequent_phrases_give_nothing(spark):
    for rows in ([], [(1, None, None, None)], [(1, "one two three", "en", "")]):
        assert collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0
