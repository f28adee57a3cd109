import hashlib

import numpy as np
import pytest

from tradelens.llm import fingerprints

VERSIONS = "doc_id long, text string, edited string, next_text string, own string"


def words(seed, n=300):
    return " ".join("".join(np.random.default_rng([seed, i]).choice(list("abcdefgh"), 6)) for i in range(n))


def test_order_and_edits_of_paragraphs():
    a, b, c = words(1), words(2), "short"
    whole = fingerprints.text_fingerprint(f"{a}\n{b}\n{c}")
    assert (whole == fingerprints.text_fingerprint(f"{c}\n{a}\n{b}")).all()
    assert (whole == fingerprints.text_fingerprint(f"{a}\n{b}") + fingerprints.text_fingerprint(c)).all()
    assert (whole - fingerprints.text_fingerprint(a) == fingerprints.text_fingerprint(f"{b}\n{c}")).all()
    # The same characters, repeats and blank lines included, dealt otherwise to paragraphs.
    others = [f"{a}{b}\n{c}", f"{a}\n{b}\n{c}\n{c}", f"{a}\n{b}\n{c}\n", f"{a} \n{b}\n{c}"]
    assert all((whole != fingerprints.text_fingerprint(other)).any() for other in others)


def test_counts_do_not_depend_on_blocks(monkeypatch):
    text = "\n".join([words(3, 50), "", "x", words(4, 200)])
    whole = fingerprints.string_counts(text)
    monkeypatch.setattr(fingerprints, "BLOCK", 100)
    assert (whole == fingerprints.string_counts(text)).all()


def test_report(spark):
    a, b = words(5), words(6)
    half = len(a) // 2
    rows = [
        (1, a, a[:half] + b[:half], b, "x"),
        (1, a, a, a, "x"),  # a repeated id, nothing edited
        (2, None, "", None, None),
        (None, "é\n\nz", "z\n\né", "q", None),  # a null id, and paragraphs in another order
        (3, "ab " * 100_000, "ab " * 50_000 + b, b, None),
    ]
    found = fingerprints.version_report(spark.createDataFrame(rows, VERSIONS).coalesce(1)).collect()
    assert len(found) == 5
    for (doc_id, text, edited, following, _), row in zip(rows, found):
        assert (row.doc_id, row.n_chars) == (doc_id, len(text or ""))
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprints.text_fingerprint(text).tobytes().hex()
        assert row.edited_fingerprint == fingerprints.text_fingerprint(edited).tobytes().hex()
    assert found[0].near_edited == pytest.approx(0.5, abs=0.15) and found[0].near_next < 0.2
    assert (found[1].near_edited, found[1].near_next, found[2].near_edited, found[3].near_edited) == (1, 1, 1, 1)
    assert found[4].near_edited > 0.7
    assert fingerprints.version_report(spark.createDataFrame([], VERSIONS)).count() == 0


def test_table_of_edits(spark):
    texts = {1: "a\nb\nb", 2: "c", 3: ""}
    known = spark.createDataFrame(
        [(i, bytearray(fingerprints.text_fingerprint(t).tobytes())) for i, t in texts.items()], "doc_id long, fingerprint binary"
    )
    edits = [(1, "b", -1), (1, "new", 2), (1, "a", None), (2, None, 1), (9, "x", 1), (None, "x", 1)]
    edits = spark.createDataFrame(edits * 1, "doc_id long, paragraph string, change long").repartition(4)
    found = {r.doc_id: r.fingerprint for r in fingerprints.revised_fingerprints(known, edits).collect()}
    expected = {1: "a\nb\nnew\nnew", 2: "c\n", 3: ""}
    assert found == {i: fingerprints.text_fingerprint(t).tobytes() for i, t in expected.items()}
