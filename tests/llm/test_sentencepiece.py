import itertools
import math
import tracemalloc

import pyarrow as pa
import pytest

from tradelens.llm.sentencepiece import BYTES_PENALTY, Vocabulary, decode_lists, decoded, default_model, encoded

SCHEMA = "doc_id long, text string, decoded string"
TEXTS = ["Hello world", "", None, " ", "  two  spaces ", "a▁b\n\n\tc", "漢字 🎉 é", "x" * 3000, "same", "same", "end\n"]


def test_round_trip_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], SCHEMA)
    ids = encoded(docs, default_model())
    back = {r.doc_id: (r.decoded, r.piece_ids) for r in decoded(ids, default_model()).collect()}
    assert [back[i][0] for i in range(len(TEXTS))] == TEXTS
    assert back[1][1] == [] and back[2][1] is None
    assert encoded(docs.limit(0), default_model()).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    pieces = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.2, "aba": -6.0, " a": -2.2, " ": -4.0, "bab": -5.1}
    octets = list(range(100, 356))
    return Vocabulary({piece: (i, score) for i, (piece, score) in enumerate(pieces.items())}, octets, [])


def test_best_score_equals_all_ways_to_cut(vocabulary):
    last_resort = min(score for _, score in vocabulary.pieces.values()) + BYTES_PENALTY
    scores = {i: score for i, score in vocabulary.pieces.values()}

    def total(text):
        options = [total(text[n:]) + vocabulary.pieces[text[:n]][1] for n in (1, 2, 3) if text[:n] in vocabulary.pieces and len(text) >= n]
        return max([*options, total(text[1:]) + last_resort]) if text else 0.0

    for letters in itertools.product(" abc", repeat=5):
        text = "".join(letters)
        found = vocabulary.best_pieces(text)
        assert math.isclose(sum(scores.get(i, last_resort) for i in found), total(text))


def test_long_text_without_spaces_needs_little_memory(vocabulary):
    vocabulary.automaton
    text = "abacab" * 100_000
    tracemalloc.start()
    found = vocabulary.best_pieces(text)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(found) and most < 40 * len(text)


def test_rows_are_decoded_together():
    written = [b" a", b"b", b" ", "é".encode(), b"\xc3"]
    octets = pa.array(written, pa.large_binary())
    ids = pa.array([[9], [0, 1], None, [], [2, 3, 1], [2], [0]], pa.list_(pa.int32())).slice(1)
    # No single piece is looked up in ``written``.
    assert decode_lists(ids, [], octets).to_pylist() == ["ab", None, "", "éb", "", "a"]
    # A made-up row that is cut inside a character.
    cut = pa.array([[0, 4], None, [0]], pa.list_(pa.int32()))
    assert decode_lists(cut, written, octets).to_pylist() == ["a\ufffd", None, "a"]
