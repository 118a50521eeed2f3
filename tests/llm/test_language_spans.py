"""Language labels within a text."""

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import language_tagger

WORDS = {
    "en": "the house stands where three green rivers meet with which they would through".split(),
    "de": "das haus steht wo drei gruene fluesse sich treffen und durch welche zwischen".split(),
}


def test_switched_text_has_a_span_per_language(spark):
    random = np.random.default_rng(5)
    rows = [(i, " ".join(random.choice(WORDS[lang], 64)), lang) for i, lang in enumerate(["en", "de"] * 20)]
    switched = [*WORDS["en"][:12], "42", *WORDS["de"][:8]]
    rows += [(100, " ".join(switched), None), (101, "1 2 3", None), (102, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_tagger.language_spans(documents, F.lit(True)).where("doc_id >= 100").orderBy("doc_id").collect()
    assert [(s.start, s.words, s.lang) for s in found[0].spans] == [(0, 13, "en"), (13, 8, "de")]
    assert all(0.5 < s.probability <= 1 for s in found[0].spans)
    assert [tuple(s) for s in found[1].spans] == [(0, 3, "und", 0.0)] and found[2].spans == []
    labels = language_tagger.language_labels(documents, F.lit(True)).where("doc_id >= 100").orderBy("doc_id").collect()
    assert [r.lang_pred for r in labels] == ["en", "und", "und"] and 0.5 < labels[0].score < 0.7
