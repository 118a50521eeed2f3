"""Periodic runs against a comparison of all words at all distances."""

import hashlib

import numpy as np

from reelhouse.llm import repetition


def brute_force(words):
    """All runs as (start, length, period): every distance, every longest stretch of equal words."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                if end - start >= max(12, 2 * q):
                    found.setdefault((start, end), q)
                start = end - q + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def odd_texts():
    random = np.random.default_rng(2)
    texts = [[], [0], [0] * 11, [0] * 12, [0] * 700, [0, 1] * 6, [*range(6)] * 2, [*range(5)] * 2, [*range(400)] * 3 + [7]]
    words = [0], [0, 1]
    for _ in range(11):
        words = words[1], words[1] + words[0]
    texts.append(words[1])  # a Fibonacci word has as many runs as texts can have
    for size in (30, 200, 900):
        for vocabulary in (2, 3, 50):
            text = random.integers(0, vocabulary, size)
            texts.append(text.tolist())
            for _ in range(4):
                period, start = int(random.integers(1, size // 3)), int(random.integers(0, size // 2))
                length = int(random.integers(period, size))
                text = text.copy()
                text[start : start + length] = np.resize(text[start : start + period], length)[: size - start]
                texts.append(text.tolist())
    return texts


def test_runs_equal_brute_force():
    texts = odd_texts()
    offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    found = repetition.find_runs(np.concatenate(texts).astype(np.int64), offsets)
    for i, text in enumerate(texts):
        assert [tuple(run) for run in found[found[:, 0] == i][:, 1:].tolist()] == brute_force(text), text[:20]


def test_long_blocks_are_looked_up_by_their_beginning(monkeypatch):
    monkeypatch.setattr(repetition, "LONGEST_BLOCK", 4)
    test_runs_equal_brute_force()


def test_convolution_is_exact():
    values = np.random.default_rng(1).integers(0, 2**31 - 2**27, (3, 64)).astype(np.uint64)
    assert (repetition.untransform(repetition.transform(values)) == values % repetition.PRIME).all()


def test_summaries(spark):
    rows = [(1, "x " + "a b\tc " * 5 + "a y z", "clash"), (1, "plain", None), (2, None, None), (3, " \n", None), (None, "a " * 12, None)]
    found = repetition.run_summaries(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    none = (0, None, None, None, None, sha(""))
    assert [tuple(row) for row in found] == [
        (1, 1, 1, 16, 3, 5333, sha("1,16,3\n"), sha("x a b c y z")),
        (1, *none, sha("plain")),
        (2, *none, sha("")),
        (3, *none, sha("")),
        (None, 1, 0, 12, 1, 12000, sha("0,12,1\n"), sha("a")),
    ]
    assert repetition.run_summaries(spark.createDataFrame([], "doc_id long, text string")).count() == 0
