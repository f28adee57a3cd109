import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tradelens.llm.substrings import COVER, PERIOD, hashes_everywhere, passage_digests, without_passages

SCHEMA = "doc_id long, text string, text_id string"
LENGTH = 200


def expected(rows):
    texts = [(text or "").encode() for _, text, _ in rows]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    found = []
    for (doc_id, _, _), text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(text) else 0
        found.append((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages just below, at and above the limit, at any offset."""
    rng = random.Random(1)
    letters = "abcdefghij éß漢"
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [word(n) for n in (150, 180, 260, 400, 900)] + ["k" * LENGTH, "m" * (LENGTH - 1)]
    rows = [(0, None, "x"), (1, "", "x"), (2, "short", None), (3, "short", None)]
    for i in range(4, 60):
        parts = [word(rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            parts += [rng.choice(passages)[rng.randrange(40) :], word(rng.randrange(50))]
        rows.append((i, "".join(parts), "x"))
    whole = word(700)
    return rows + [(60, whole, "x"), (61, whole, "x"), (61, whole[:500], "x"), (62, "z" * 5000, "x"), (63, word(9000), "x")]


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER.tolist() for b in COVER.tolist()} == set(range(PERIOD))


@pytest.mark.parametrize("length", [8, 68, 134, 200, 256])
def test_hashes_are_equal_where_strings_are(length):
    # Made-up bytes: few letters, and one passage at three offsets.
    data = np.random.default_rng(2).integers(97, 99, 4000).astype(np.uint8)
    data[1000:1500] = data[2003:2503] = data[:500]
    found = hashes_everywhere(data, length, 2)
    strings = [data[i : i + length].tobytes() for i in range(len(data) - length + 1)]
    assert len(found) == len(strings) and len(set(zip(found.tolist(), strings))) == len(set(strings)) == len(set(found.tolist()))
    assert not (found == hashes_everywhere(data, length, 3)).any()
    assert len(hashes_everywhere(data[: length - 1], length, 2)) == 0


def test_digests_equal_brute_force(spark, rows):
    found = passage_digests(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == sorted(row[:5] for row in expected(rows))


def test_texts_lose_the_same_passages(spark, rows):
    found = without_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = sorted((doc_id, kept.decode("utf-8", "ignore")) for doc_id, *_, kept in expected(rows))
    assert sorted((r.doc_id, r.text or "") for r in found) == texts
    assert [r.text for r in found if r.doc_id == 0] == [None]


def test_empty_table(spark):
    assert passage_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    assert without_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_columns_of_any_name_stay(spark):
    names = ["shared", "cut_id", "starts", "ends", "text_id", "row", "n_chars"]
    docs = spark.createDataFrame([(i, "q" * 300, *range(7)) for i in (1, 1, 2)], ["doc_id", "text", *names])
    found = without_passages(docs)
    assert found.columns == docs.columns
    assert [tuple(r) for r in found.collect()] == [(i, "", 0, 1, 2, 3, 4, 5, 0) for i in (1, 1, 2)]
