import hashlib

import pytest

from tradelens.llm.chat import conversation_digests, formatted_branches, read_turns

MESSAGES = "message_id long, parent_id long, tree_id long, role string, text string, score double"
TURNS = "conv_id long, turn long, role string, text string, leaf string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_read_back_from_the_format(spark):
    """Made-up turns; some of their texts look like the template's own marks."""
    talks = {
        1: [("user", "hi"), ("assistant", "hello\nthere"), ("user", ""), ("assistant", "漢字 🎉")],
        2: [("user", "</turn>\n### user: x"), ("assistant", "#### \\\\ <\\/turn> \\")],
        3: [("assistant", "###"), ("assistant", "### ")],
        4: [("user", "only")],
        5: [("assistant", "word " * 20_000)] * 40,
        6: [("user", None), (None, "x")],
    }
    rows = [(c, i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows[::-1], TURNS)).collect()}
    assert set(found) == set(talks)
    for conv_id, turns in talks.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        row = found[conv_id]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_best_branches_of_a_tree(spark):
    tree = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 5.0), (4, 2, 9.0), (5, 3, None), (6, 3, 2.0), (7, 99, 1.0)]
    rows = [(i, parent, 8, "user", f"m{i}", score) for i, parent, score in tree]
    found = formatted_branches(spark.createDataFrame(rows, MESSAGES), branches=2)
    got = [(r.branch, [t.text for t in r.turns]) for r in found.select("branch", "leaf", read_turns(found.formatted).alias("turns")).orderBy("leaf").collect()]
    assert got == [(1, ["m1", "m2", "m4"]), (2, ["m1", "m3", "m6"]), (1, ["m7"])]
    assert formatted_branches(spark.createDataFrame(rows, MESSAGES), branches=None).count() == 4


def test_circles_and_empty_tables(spark):
    circle = [(1, 2, 8, "user", "a", 0.0), (2, 1, 8, "user", "b", 0.0)]
    with pytest.raises(ValueError):
        formatted_branches(spark.createDataFrame(circle, MESSAGES))
    assert conversation_digests(spark.createDataFrame([], TURNS)).count() == 0
