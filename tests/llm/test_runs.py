import hashlib
import random

import numpy as np

from tradelens.llm import runs


def plain_runs(words):
    """Every run, found by comparing all words for every period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(24, 3 * period) and not any((start, length) == run[:2] for run in found):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_text(rng):
    words = []
    while rng.random() < 0.9:
        unit = rng.choices(rng.choice(["ab", "abcdefgh"]), k=rng.randint(1, 12))
        words += (unit * rng.randint(1, 15))[: rng.randint(1, 150)]
    return " ".join(words)


def test_runs_equal_plain_search():
    rng = random.Random(7)
    texts = [random_text(rng) for _ in range(150)] + ["", None, "a " * 5000, " \t\n"]
    found = [[tuple(run) for run in rows.tolist()] for rows in runs.text_runs(texts)]
    assert found == [plain_runs((text or "").split()) for text in texts]
    assert sum(map(len, found)) > 300


def test_common_prefixes_equal_plain_comparison():
    rng = np.random.default_rng(3)
    words = np.concatenate([np.tile(rng.integers(0, 3, 50), 8), rng.integers(0, 2, 300), [9]])
    a, b = rng.integers(0, len(words), (2, 2000))
    a, b = a[a != b], b[a != b]
    plain = [next(n for n in range(len(words)) if max(i, j) + n == len(words) or words[i + n] != words[j + n]) for i, j in zip(a, b)]
    assert runs.CommonPrefixes(words)(a, b).tolist() == plain


def test_long_text_with_long_period():
    words = [str(i % 30_011) for i in range(200_000)]
    assert [rows.tolist() for rows in runs.text_runs([" ".join(words)])] == [[[0, 200_000, 30_011]]]


def test_columns_and_report(spark):
    repeated = "start " + "x y\tz\n" * 10 + "x end"
    rows = [(1, repeated, "a"), (1, repeated, "a"), (None, None, None), (2, "no run here", "b"), (3, "w " * 30 + "v " * 30, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = runs.with_runs(docs).collect()
    assert [r.collapsed for r in found] == ["start x y z end"] * 2 + ["", "no run here", "w v"]
    assert [[tuple(run) for run in r.runs] for r in found] == [[(1, 31, 3)]] * 2 + [[], [], [(0, 30, 1), (30, 30, 1)]]
    report = runs.run_report(docs).collect()
    assert [r[:6] for r in report] == [(1, 1, 1, 31, 3, 10333)] * 2 + [(None, 0, *[None] * 4), (2, 0, *[None] * 4), (3, 2, 0, 30, 1, 30000)]
    assert report[4].runs_sha256 == hashlib.sha256(b"0,30,1\n30,30,1\n").hexdigest()
    assert report[2].collapsed_sha256 == report[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert runs.run_report(docs.limit(0)).count() == 0
