"""The whole chain over made-up documents."""

import os
import random

import pytest

from tradelens.llm import sentencepiece

corpus_pipeline = pytest.importorskip("corpus_pipeline")

LETTERS = {"aa": "abcdefgh", "bb": "rstuvwxyz"}
NAMES = ["shard", "copy", "mixed_id", "planned_id", "shared", "cut_id", "labelled_text", "found", "row", "fingerprint"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_stages_keep_clean_documents_once(spark, scratch):
    rng = random.Random(4)
    vocabulary = {lang: ["".join(rng.choices(letters, k=6)) for _ in range(200)] for lang, letters in LETTERS.items()}
    prose = lambda lang, n: " ".join(rng.choices(vocabulary[lang], k=n))
    passage = prose("aa", 60)
    rows = [(i, prose(lang, 80), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    rows += [(100 + i, rows[0][1], "aa") for i in range(5)]  # copies of document 0
    rows += [(200 + i, prose("aa", 90) + " " + passage + " " + prose("aa", 90), "aa") for i in range(2)]
    rows += [(300, None, None), (301, "12 34", "aa"), (None, prose("bb", 70), "bb"), (7, rows[7][1], "bb")]
    extra = [7] * len(NAMES)
    docs = spark.createDataFrame(
        [(i, text, lang, "one", *extra) for i, text, lang in rows],
        "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} int" for name in NAMES),
    )
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert set(found.columns) == {*docs.columns, "piece_ids"} - {"text"}
    texts = sentencepiece.decoded(found, sentencepiece.default_model()).collect()
    left = {r.doc_id: r.decoded for r in texts}
    # The mix takes a single source one and a half times.
    assert set(left) == {*range(60), 200, 201, None} and len(texts) > len(left)
    expected = dict((i, text) for i, text, _ in rows)
    assert all(left[i] == expected[i] for i in [*range(60), None])
    assert all(passage not in left[i] and len(left[i]) > 1000 for i in (200, 201))
