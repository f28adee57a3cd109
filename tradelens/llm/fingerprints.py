"""Document fingerprints that add up: a multiset hash over the paragraphs of a text.

Every paragraph (line) is hashed to a vector of 32-bit words, and a text's
fingerprint is the sum of its paragraphs' vectors modulo 2^32.  So the order of
paragraphs doesn't matter, and a paragraph is put in or taken out by adding or
subtracting its vector, without the rest of the text.

The first words come from a cryptographic digest and decide equality.  The others
count the paragraph's short strings, each up or down in one place, as its hash
says.  What two texts share cancels out in the difference of their counts, whose
length therefore tells how much differs.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

#: Words that decide equality (512 bits), and places that count strings.
IDENTITY, COUNTS = 16, 256
#: Characters of the counted strings; near its end a paragraph's are shorter.
STRING = 12
#: Characters that are hashed at once.
BLOCK = 1 << 18


def string_counts(text: str) -> np.ndarray:
    """Counts of the short strings at every character of ``text``, none reaching into the next paragraph."""
    counts = np.zeros(COUNTS)
    for start in range(0, len(text), BLOCK):
        block = text[start : start + BLOCK + STRING - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(block, dtype="<u4").astype(np.uint64)
        size = min(BLOCK, len(codes))
        codes = np.concatenate([codes, np.full(STRING, 10, dtype=np.uint64)])
        inside = np.ones(size, dtype=bool)
        hashes = np.zeros(size, dtype=np.uint64)
        for step in range(STRING):
            ahead = codes[step : step + size]
            inside &= ahead != 10
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += ahead * inside
        hashes = hashes[codes[:size] != 10]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        place = (hashes >> np.uint64(55)).astype(np.int64)
        both = np.bincount(place, minlength=2 * COUNTS)
        counts += both[:COUNTS] - both[COUNTS:]
    return counts


def fingerprint(paragraphs: Iterable[str]) -> np.ndarray:
    """Sum of the paragraphs' vectors."""
    paragraphs = list(paragraphs)
    total = np.zeros(IDENTITY + COUNTS, dtype=np.uint32)
    for start in range(0, len(paragraphs), 10_000):
        some = paragraphs[start : start + 10_000]
        digests = b"".join(hashlib.blake2b(p.encode("utf-8", "surrogatepass")).digest() for p in some)
        total[:IDENTITY] += np.frombuffer(digests, dtype="<u4").reshape(-1, IDENTITY).sum(axis=0, dtype=np.uint32)
    total[IDENTITY:] = string_counts("\n".join(paragraphs)).astype(np.int64).astype(np.uint32)
    return total


def text_fingerprint(text: str | None) -> np.ndarray:
    """Fingerprint of a whole text; a null one is empty."""
    return fingerprint((text or "").split("\n"))


def edited_fingerprint(known: np.ndarray, before: str, after: str) -> np.ndarray:
    """Fingerprint after an edit from the one before it: only paragraphs put in or taken out are hashed."""
    was, now = Counter(before.split("\n")), Counter(after.split("\n"))
    if was == now:
        return known
    return known + fingerprint((now - was).elements()) - fingerprint((was - now).elements())


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of their strings that two texts have in common, from 0 to 1, estimated from their fingerprints.

    Equal fingerprints give 1.  The standard error is about 0.06 at most.  A
    string that occurs n times counts n squared times, so boilerplate weighs more.
    """
    if np.array_equal(left, right):
        return 1.0
    x, y = left[IDENTITY:], right[IDENTITY:]
    apart, x, y = (v.view(np.int32).astype(np.float64) for v in (x - y, x, y))
    size = x @ x + y @ y
    return float(np.clip(1 - apart @ apart / size, 0, 1)) if size else 0.0


def revised_fingerprints(known: DataFrame, edits: DataFrame) -> DataFrame:
    """``known`` (``doc_id, fingerprint``) brought up to date by a table of paragraph edits.

    ``edits`` has ``doc_id, paragraph, change``: how many copies of a paragraph
    were put in (above 0) or taken out (below 0).  The order of edits doesn't
    matter, nor do their other columns; null paragraphs are empty, edits without
    a change or for unknown documents have no effect, and documents without edits
    stay as they are.  Each task sums up the edits that it sees of a document, so
    a document with very many edits isn't gathered anywhere.
    """

    def sums(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, mine in batch.groupby("doc_id"):
                total = np.zeros(IDENTITY + COUNTS, dtype=np.uint32)
                for paragraph, change in zip(mine["paragraph"], mine["change"]):
                    total += text_fingerprint(paragraph) * np.uint32(int(change) % (1 << 32))
                rows.append((doc_id, total.tolist()))
            yield pd.DataFrame(rows, columns=["doc_id", "words"])

    kind = known.schema["doc_id"].dataType.simpleString()
    known_edits = edits.where("change != 0 and doc_id is not null").select("doc_id", "paragraph", "change")
    parts = known_edits.mapInPandas(sums, f"doc_id {kind}, words array<long>")
    total = parts.groupBy("doc_id").agg(
        F.array(*[F.sum(F.col("words")[i]) % (1 << 32) for i in range(IDENTITY + COUNTS)]).alias("words")
    )

    @F.pandas_udf("binary")
    def add(old: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series(
            [a if w is None else (np.frombuffer(a, dtype=np.uint32) + np.asarray(w).astype(np.uint32)).tobytes() for a, w in zip(old, words)],
            dtype=object,
        )

    found = known.select("doc_id", "fingerprint").join(total, "doc_id", "left")
    return found.select("doc_id", add("fingerprint", "words").alias("fingerprint"))


def hex_text(c: str | Column) -> Column:
    """Lowercase hex digits of a binary column."""
    return F.lower(F.hex(c))


def version_report(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts before and after an edit, and how alike they and the following texts are.

    ``versions`` has ``doc_id, text, edited, next_text``.  Returns for each row
    ``doc_id, n_chars`` (of ``text``), ``edited_sha256, fingerprint,
    edited_fingerprint`` (hex), and ``near_edited`` and ``near_next``: likeness of
    the text to its edited form and to ``next_text``.  Null texts are empty;
    repeated rows and ids are kept, other columns ignored, and an empty table gives
    an empty result.
    """

    @F.pandas_udf("own binary, new binary, near_edited double, near_next double")
    def compare(texts: pd.Series, edited: pd.Series, following: pd.Series) -> pd.DataFrame:
        rows = []
        for text, after, other in zip(texts, edited, following):
            own = text_fingerprint(text)
            new = edited_fingerprint(own, text, after)
            rows.append((own.tobytes(), new.tobytes(), likeness(own, new), likeness(own, text_fingerprint(other))))
        return pd.DataFrame(rows, columns=["own", "new", "near_edited", "near_next"])

    whole = versions.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited", "next_text")])
    marked = whole.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        compare("text", "edited", "next_text").alias("found"),
    )
    # Written here, so that Python gets few long texts at a time.
    return stored(marked, "fingerprints").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hex_text("found.own").alias("fingerprint"),
        hex_text("found.new").alias("edited_fingerprint"),
        "found.near_edited",
        "found.near_next",
    )
