"""Encode texts into SentencePiece ids and back, by Viterbi over an Aho-Corasick automaton of the pieces."""

from __future__ import annotations

import itertools
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tradelens.session import read_table

#: Added to the lowest piece score for a character that only byte pieces can write.
BYTES_PENALTY = -10.0
#: Length, score and id of nothing: it improves no score.
NO_PIECE = (0, -math.inf, -1)
#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Ids that are decoded at once.
DECODED_IDS = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a model, with plain spaces for its space marks."""

    pieces: dict[str, tuple[int, float]]
    octets: list[int]
    written: list[bytes]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model with byte fallback.

        Scores of a unigram model are log-probabilities and are used as they
        are.  A BPE model stores the order of its merges instead; by Zipf's law
        the piece of rank r then has a probability of about 1 / (r ln(n)).
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(score == int(score) for score in scores.values()):
            scores = {i: -math.log((1 - score) * math.log(len(ids))) for i, score in scores.items()}
        octets = [model.piece_to_id(f"<0x{octet:02X}>") for octet in range(256)]
        if not all(map(model.is_byte, octets)):
            raise ValueError(f"{path} has no byte pieces, so it can't write every text")
        text = {i: model.id_to_piece(i).replace("▁", " ") for i in plain}
        written = [text[i].encode() if i in text else b"" for i in ids]
        for octet, i in enumerate(octets):
            written[i] = bytes([octet])
        return cls({text[i]: (i, scores[i]) for i in plain}, octets, written)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, (i, score) in self.pieces.items():
            automaton.add_word(piece, (len(piece), score, i))
        automaton.make_automaton()
        return automaton

    @cached_property
    def words(self) -> re.Pattern:
        """Cuts a text where no piece crosses: before a word's spaces and around line breaks."""
        crossed = any(" " in piece.lstrip(" ") or ("\n" in piece and piece != "\n") for piece in self.pieces)
        return re.compile(r"(?s).+" if crossed else r"\n| *[^ \n]+| +")

    def best_pieces(self, text: str) -> array:
        """Ids of the pieces that write ``text`` with the highest total score.

        The automaton runs over the text once.  At each position its output
        links list the pieces that end there, and each may improve the best
        score of that position as it arrives.  A character that no piece writes is
        written as its bytes.  Of equally good ways to write a position's text, the
        first one found stays.  Only three numbers are kept for each character, so
        long texts without spaces fit too.
        """
        last_resort = self._last_resort
        best, lengths, pieces = array("d", [0.0]), array("i", [0]), array("i", [-1])
        reached, top = 0, 0.0
        for last, (length, score, piece) in itertools.chain(self.automaton.iter(text), [(len(text) - 1, NO_PIECE)]):
            while reached <= last:
                top += last_resort
                best.append(top)
                lengths.append(1)
                pieces.append(-1)
                reached += 1
            total = best[reached - length] + score
            if total > top:
                best[reached] = top = total
                lengths[reached], pieces[reached] = length, piece
        found, at = array("i"), len(text)
        while at:
            if pieces[at] < 0:
                found.extend(self.octets[octet] for octet in reversed(text[at - 1].encode("utf-8", "replace")))
            else:
                found.append(pieces[at])
            at -= lengths[at]
        found.reverse()
        return found

    @cached_property
    def _last_resort(self) -> float:
        return min(score for _, score in self.pieces.values()) + BYTES_PENALTY


class WordMemory(dict):
    """Ids of words seen before, as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        packed = self.vocabulary.best_pieces(word).tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed


def encode(text: str | None, memory: WordMemory) -> bytes | None:
    """Packed ids of a text, which gets one space in front as the models expect; an empty text has none."""
    if not text:
        return None if text is None else b""
    return b"".join(map(memory.__getitem__, memory.vocabulary.words.findall(" " + text)))


def decode(ids: pa.Array, written: list[bytes]) -> str:
    """The text that was encoded as ``ids``."""
    parts = (ids.slice(start, DECODED_IDS).to_pylist() for start in range(0, len(ids), DECODED_IDS))
    return b"".join(b"".join(map(written.__getitem__, part)) for part in parts)[1:].decode("utf-8", "replace")


def decode_lists(ids: pa.ListArray, written: list[bytes], octets: pa.LargeBinaryArray) -> pa.Array:
    """The texts that were encoded as the rows of ``ids``; ``octets`` is ``written`` as an Arrow array.

    All pieces of the rows are laid end to end at once, and the texts cut from that.
    If that is no UTF-8, or some id is not in ``octets``, the rows are decoded one by one.
    """
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    try:
        pieces = octets.take(ids.flatten())
        places = np.frombuffer(pieces.buffers()[1], dtype=np.int64, count=len(pieces) + 1)
        cuts = places[np.concatenate([[0], np.cumsum(sizes)])]
        # Each text's first byte is the space that encoding put in front.
        filled = np.diff(cuts) > 0
        line = np.delete(np.frombuffer(pieces.buffers()[2], dtype=np.uint8, count=cuts[-1]), cuts[:-1][filled])
        cuts = cuts - np.concatenate([[0], np.cumsum(filled)])
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(cuts), pa.py_buffer(line)])
        texts = whole.cast(pa.large_string()).cast(pa.string())
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))
    except (pa.ArrowInvalid, pa.ArrowIndexError):
        return pa.array([decode(row.values, written) if row.is_valid else None for row in ids], pa.string())


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, as their Python values take many times the space."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of the pieces of ``text``, in place of any column of that name.

    Every text comes back unchanged from ``decoded``.  A null text has null ids,
    an empty one an empty list.  All rows, repeated ones too, and other columns are
    kept; an empty table gives an empty result.  The model file is read once, where
    the job is started.
    """
    vocabulary = Vocabulary.load(model_file)
    others = docs.drop("piece_ids")
    schema = StructType([*others.schema.fields, StructField("piece_ids", ArrayType(IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(vocabulary)
        for batch in in_slices(batches):
            packed = [encode(text, memory) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *(len(p or b"") // 4 for p in packed)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(p or b"" for p in packed), dtype=np.int32))
            empty = pa.array([p is None for p in packed])
            lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=empty)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "piece_ids"])

    return others.mapInArrow(run, schema)


def decoded(ids: DataFrame, model_file: str) -> DataFrame:
    """``ids`` with ``decoded``, the text that ``piece_ids`` write; null ids give a null text."""
    written = Vocabulary.load(model_file).written
    others = ids.drop("decoded")
    schema = StructType([*others.schema.fields, StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        octets = pa.array(written, pa.large_binary())
        for batch in in_slices(batches):
            texts = decode_lists(batch["piece_ids"], written, octets)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return others.mapInArrow(run, schema)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every text of ``documents``, and the checksum of the text decoded from them."""
    model = default_model()
    found = decoded(encoded(read_table(spark, root, "documents").select("doc_id", "text"), model).drop("text"), model)
    return found.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
