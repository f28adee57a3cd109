import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import language
from tradelens.llm.language import ScoredWords, document_languages, identified_documents, posteriors, predict, with_language

SCHEMA = "doc_id long, text string, lang string, score string"


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(0)
    lengths, moves = np.array([5, 3, 1]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(9, 3))
    found, pairs = posteriors(scores, lengths, moves)
    expected, moved, start = np.zeros((9, 3)), np.zeros((3, 3)), 0
    for n in lengths:
        paths = list(itertools.product(range(3), repeat=int(n)))
        weight = np.array([np.exp(sum(scores[start + i, s] for i, s in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for path, w in zip(paths, weight / weight.sum()):
            for i, state in enumerate(path):
                expected[start + i, state] += w
            for a, b in zip(path, path[1:]):
                moved[a, b] += w
        start += n
    np.testing.assert_allclose(found, expected)
    np.testing.assert_allclose(pairs, moved)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two invented languages."""
    rng = random.Random(5)
    kinds = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "ber", "ung", "eit"]}
    text = lambda lang, n: " ".join("".join(rng.choices(kinds[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = [(i, text(lang, rng.randint(20, 80)), lang, "x") for i in range(200) for lang in [("xa", "xb")[i % 2]]]
    odd = [(300, None, "xa", "x"), (301, "", None, "x"), (302, "12 + 34", "xb", None), (303, text("xa", 9000), None, "x")]
    return rows + odd + [(304, text("xa", 30) + " " + text("xb", 90), None, "x")] * 2


def test_held_out_texts_and_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = with_language(docs.drop("score"), language.language_tagger(docs)).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r for r in found}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows if i < 200)
    assert [(got[i].lang_pred, got[i].score) for i in (300, 301, 302)] == [("und", 0.0)] * 3
    assert got[303].lang_pred == "xa" and got[304].lang_pred == "xb" and 0.7 < got[304].score < 0.8
    kept = identified_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) - 3


def test_labelled_rows_without_an_id(spark, rows):
    docs = spark.createDataFrame(rows + [(None, text, lang, "x") for _, text, lang, _ in rows[:100]], SCHEMA)
    found = with_language(docs, language.language_tagger(docs)).where("doc_id is null").collect()
    assert len(found) == 100 and all(r.lang_pred == r.lang for r in found)
    drawn = language.labelled_excerpts(docs.where("doc_id is null"), per_language=25, windows=1)
    assert 20 < len(drawn) < 80
    assert drawn == language.labelled_excerpts(docs.where("doc_id is null").repartition(3), per_language=25, windows=1)


def test_windows_give_the_probabilities_of_the_whole_text(spark, rows, monkeypatch):
    tagger = language.language_tagger(spark.createDataFrame(rows, SCHEMA))
    texts = [r[1] for r in rows]
    cut = predict(texts, ScoredWords(tagger))
    monkeypatch.setattr(language, "WINDOW", 100_000)
    whole = predict(texts, ScoredWords(tagger))
    assert [a for a, _ in cut] == [a for a, _ in whole]
    np.testing.assert_allclose([b for _, b in cut], [b for _, b in whole], atol=1e-7)


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None, None)], SCHEMA)
    assert with_language(docs, language.language_tagger(docs)).first().lang_pred == "und"
    assert with_language(docs.limit(0), language.language_tagger(docs.limit(0))).count() == 0


def test_held_out_accuracy(spark, tiny):
    found = document_languages(spark, tiny).join(spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9
