import math
import random
import re
from collections import Counter

import pytest

from pyspark.sql import functions as F

from tradelens.llm.quality import document_quality, judged_quality, language_references, nearest_words, shares_distance

SCHEMA = "doc_id long, text string, lang string, n_words string"


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two invented languages, and junk."""
    rng = random.Random(2)
    common = {"xa": ["ka", "lo", "mi", "tu", "ra"], "xb": ["sch", "ber", "ung", "eit", "und"]}

    def text(lang):
        rare = lambda: "".join(rng.choices("aeioulnrst", k=7))
        words = [rng.choice(common[lang]) if rng.random() < 0.6 else rare() for _ in range(rng.randint(150, 300))]
        return " ".join(words) + "."

    rows = [(i, text(lang), lang, "x") for i in range(100) for lang in [("xa", "xb")[i % 2]]]
    junk = " ".join("".join(rng.choices("#$%&0123456789ABCDEF", k=9)) for _ in range(200))
    odd = [None, "", " \n\t", "a b a b a b a", "l 1\nl 1\n\n\nl 1 \nl 1", "same words here " * 40, "é" * 5000, junk]
    odd.append("\n".join(["one line", "漢字 | <b> 🎉"] * 30))
    return rows + [(200 + i, text, None, None) for i, text in enumerate(odd)] + [(0, rows[0][1], "xa", "x")]


def test_counts_equal_plain_python(spark, rows):
    found = judged_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted(tuple(r)[:7] for r in found)
    assert got == sorted((i, *slow_counts(text)) for i, text, _, _ in rows)


def test_junk_goes_and_clean_texts_stay(spark, rows):
    kept = {r.doc_id: r.kept for r in judged_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept[i] for i in range(100))
    assert not any(kept[i] for i in range(200, 209))


def test_texts_without_common_words_go(spark):
    """Made-up clean texts, a quarter of them common words as in real languages, and lower-case gibberish."""
    rng = random.Random(4)
    common = ["the", "of", "and", "to", "in", "is", "was", "for"]
    rare = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(2, 9)))
    text = lambda share: " ".join(rng.choice(common) if rng.random() < share else rare() for _ in range(200))
    clean = spark.createDataFrame([(i, text(0.25), "xa", "x") for i in range(100)], SCHEMA)
    piped = " | ".join(rare() for _ in range(200))
    others = spark.createDataFrame([(0, text(0.25), None, "x"), (1, text(0), None, "x"), (2, piped, None, "x")], SCHEMA)
    found = {r.doc_id: r for r in judged_quality(others, references=language_references(clean)).collect()}
    assert [found[i].kept for i in range(3)] == [True, False, False]
    assert not found[1].base_failed and found[1].words_missing > 0.9


def test_without_languages_only_the_counts_decide(spark, rows):
    unlabelled = spark.createDataFrame([(i, text, None, "x") for i, text, _, _ in rows], SCHEMA)
    assert all(r.kept != r.base_failed for r in judged_quality(unlabelled).collect())
    assert judged_quality(unlabelled.limit(0)).count() == 0


def test_no_python_in_the_plan(spark, tiny):
    plan = document_quality(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_distances_equal_plain_python(spark):
    from tradelens.llm.quality import LanguageReference

    def distance(p, q):
        part = lambda x, other: x * math.log2(2 * x / (x + other)) if x else 0.0
        return math.sqrt(sum(part(a, b) + part(b, a) for a, b in zip(p, q)) / 2)

    one = spark.range(1)
    p, q = [0.5, 0.25, 0.25, 0.0], [0.1, 0.2, 0.0, 0.7]
    assert abs(one.select(shares_distance(F.lit(p), q)).first()[0] - distance(p, q)) < 1e-12
    assert one.select(shares_distance(F.lit(q), q)).first()[0] < 1e-7
    references = [LanguageReference([], {"the": 0.2, "of": 0.1}), LanguageReference([], {"der": 0.3, "of": 0.05})]
    words = ["the", "of", "the", "x", "y", "der", "z", "z", "the", "w"]
    share = lambda word: words.count(word) / len(words)
    wanted = []
    for r in references:
        bins = [(share(word), r.words.get(word, 0.0)) for word in ("the", "of", "der")]
        bins.append(tuple(1 - sum(column) for column in zip(*bins)))
        wanted.append(distance(*zip(*bins)))
    found = one.select(nearest_words(F.lit(words), references)["distance"]).first()[0]
    assert abs(found - min(wanted)) < 1e-12
