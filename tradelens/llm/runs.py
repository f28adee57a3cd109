"""Find where texts repeat themselves word for word, and cut such runs down to one period.

A run is a maximal stretch of words with a period, at least three times as long
as it.  For every possible period, grid points that many words apart are compared:
a run of that period covers two neighbouring points, and how far the words after
and before these agree gives the whole run.  A text of n words has about n ln n
grid points in all, most of which a few words rule out.

How far two places agree is looked up.  Only suffixes at a difference cover, 4 of
every 13 places, are sorted.  Two places reach such samples together after at most
12 words, which are compared; from there on, the smallest common prefix between the
samples' ranks counts, kept in a sparse table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Shortest run in words, and in periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: A perfect difference set: every difference modulo the period occurs exactly once.
CYCLE = 13
COVER = np.array([0, 1, 3, 9])
#: Words of short texts that are worked on together, and grid points that are looked at together.
BLOCK_WORDS, GRID_POINTS = 100_000, 500_000


def cover_shifts() -> np.ndarray:
    """For two places modulo the cycle, the words until both are in the cover."""
    places = np.arange(CYCLE)
    inside = np.isin(places, COVER)
    ahead = inside[(places[:, None] + places) % CYCLE]
    return (ahead[:, None] & ahead[None]).argmax(axis=2)


SHIFTS = cover_shifts()


def dense_ranks(keys: list[np.ndarray]) -> np.ndarray:
    """Rank of each row by ``keys``, the last one first; equal rows share a rank."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), dtype=np.int32)
    ranks[order] = np.cumsum(new)
    return ranks


class CommonPrefixes:
    """How many words agree from two places of ``words`` on.

    ``words`` are numbers from 0; the last one must not occur elsewhere.
    """

    def __init__(self, words: np.ndarray) -> None:
        rounds = -(-len(words) // CYCLE)
        self.words = np.concatenate([words, np.full((rounds + 2) * CYCLE - len(words), -1)]).astype(np.int32)
        places = (np.arange(rounds)[:, None] * CYCLE + COVER).ravel()
        places = places[places < len(words)]
        bits = int(self.words.max() + 1).bit_length()
        keys = []
        for first in range(0, CYCLE, 62 // bits):
            key = np.zeros(len(places), dtype=np.int64)
            for step in range(first, min(CYCLE, first + 62 // bits)):
                key = (key << bits) + self.words[places + step] + 1
            keys.append(key)
        levels = [dense_ranks(keys[::-1])]
        jump = len(COVER)
        while levels[-1].max() + 1 < len(places):
            ahead = np.zeros(len(places), dtype=np.int32)
            ahead[:-jump] = levels[-1][jump:] + 1
            levels.append(dense_ranks([ahead, levels[-1]]))
            jump *= 2
        self.ranks = levels[-1]
        self.lows = self.sparse_table(self.neighbour_prefixes(levels, places))

    def neighbour_prefixes(self, levels: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """Words shared by each sample and the next in order, found from the ranks of ever shorter prefixes."""
        order = np.argsort(self.ranks)
        left, right = order[:-1].copy(), order[1:].copy()
        start = left.copy()
        for level in range(len(levels) - 1, -1, -1):
            fits = np.flatnonzero(np.maximum(left, right) < len(places))
            same = fits[levels[level][left[fits]] == levels[level][right[fits]]]
            left[same] += len(COVER) << level
            right[same] += len(COVER) << level
        shared = (left - start) // len(COVER) * CYCLE
        a, b = places[order[:-1]] + shared, places[order[1:]] + shared
        return shared + self.compared(a, b, np.full(len(a), CYCLE))

    def compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from ``a`` and ``b`` on, one by one, up to ``most``."""
        found = np.zeros(len(a), dtype=np.int64)
        going = np.arange(len(a))
        for step in range(int(most.max(initial=0))):
            going = going[most[going] > step]
            going = going[self.words[a[going] + step] == self.words[b[going] + step]]
            found[going] += 1
        return found

    @staticmethod
    def sparse_table(values: np.ndarray) -> list[np.ndarray]:
        """Minima of every 1, 2, 4, ... neighbouring values."""
        table = [values.astype(np.int32)]
        while len(table[-1]) > 1 << (len(table) - 1):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from each of ``a`` and ``b`` (elsewhere) on."""
        shift = SHIFTS[a % CYCLE, b % CYCLE]
        found = self.compared(a, b, shift)
        left = np.flatnonzero(found == shift)
        where = np.searchsorted(COVER, (a[left] + shift[left]) % CYCLE), np.searchsorted(COVER, (b[left] + shift[left]) % CYCLE)
        first = (a[left] + shift[left]) // CYCLE * len(COVER) + where[0]
        second = (b[left] + shift[left]) // CYCLE * len(COVER) + where[1]
        first, second = self.ranks[first], self.ranks[second]
        low, high = np.minimum(first, second), np.maximum(first, second)
        level = np.frexp(high - low)[1] - 1
        for step in np.unique(level):
            rows = level == step
            minima = self.lows[step]
            found[left[rows]] += np.minimum(minima[low[rows]], minima[high[rows] - (1 << step)])
        return found


def grid_points(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of grid points where a run may begin, a block at a time.

    ``words`` holds the texts one after another, each followed by a number of its
    own, and ends with as many others as the shortest run is long.
    """
    most = sizes // LEAST_PERIODS
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    points = sizes[text] // period - 1
    ends = np.cumsum(points)
    first = 0
    while first < len(text):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + GRID_POINTS, side="right")))
        counts = points[first:last]
        row = np.repeat(np.arange(first, last), counts)
        q = period[row]
        place = starts[text[row]] + (np.arange(len(row)) - np.repeat(ends[first:last] - counts - done, counts)) * q
        # The first point in a run is followed by so many words that recur one period on.
        reach = np.maximum(q, LEAST_WORDS + 1 - 2 * q) - 1
        for part in (0, 4, 2, 1, 3):
            at = place + reach * part // 4
            same = words[at] == words[at + q]
            row, place, q, reach = row[same], place[same], q[same], reach[same]
        if len(row):
            yield text[row], place, q
        first = last


def joined(texts: list[np.ndarray], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, each followed by a number of its own, which ``words`` and more are; and their starts."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    whole = np.empty(int(sizes.sum()) + len(texts), dtype=np.int32)
    for i, (start, text) in enumerate(zip(starts, texts)):
        whole[start : start + len(text)] = text
        whole[start + len(text)] = words + i
    return whole, starts


def find_runs(texts: list[np.ndarray], words: int) -> list[np.ndarray]:
    """Runs of each text, given as word numbers below ``words``: rows of start, length and smallest period."""
    found = [np.zeros((0, 3), dtype=np.int64)] * len(texts)
    whole, starts = joined(texts, words)
    sizes = np.array([len(t) for t in texts])
    padded = np.concatenate([whole, words + len(texts) + np.arange(LEAST_WORDS + 1)])
    points = list(grid_points(padded, starts, sizes))
    if not points:
        return found
    text, place, period = (np.concatenate(column) for column in zip(*points))
    suspects, text = np.unique(text, return_inverse=True)
    place -= starts[suspects][text]
    whole, starts = joined([texts[i] for i in suspects], words)
    place += starts[text]
    after = CommonPrefixes(whole)(place, place + period)
    # Backwards, a number of its own must end the words too.
    turned = np.concatenate([whole[::-1][1:], [words + len(suspects)]])
    before = CommonPrefixes(turned)(len(whole) - 1 - place, len(whole) - 1 - place - period)
    length = before + period + after
    runs = np.column_stack([text, place - before - starts[text], length, period])
    runs = runs[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
    runs = runs[np.lexsort(runs.T[::-1])]
    # A run also has multiples of its period; the smallest comes first.
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[new]
    for i in np.unique(runs[:, 0]):
        mine = runs[runs[:, 0] == i, 1:]
        found[suspects[i]] = mine[np.lexsort((mine[:, 2], mine[:, 0]))]
    return found


def collapsed(text: str, runs: np.ndarray) -> str:
    """Words of ``text``, joined by one space, without those that a run repeats."""
    words = WORDS.findall(text)
    if len(runs):
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return " ".join(words)


class WordNumbers(dict):
    """Numbers of words, from 0 in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def text_runs(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Runs of each text; short texts are worked on together."""
    numbers = WordNumbers()
    block: list[np.ndarray] = []
    size = 0
    for text in texts:
        block.append(np.fromiter(map(numbers.__getitem__, WORDS.findall(text or "")), dtype=np.int32))
        size += len(block[-1])
        if size >= BLOCK_WORDS:
            yield from find_runs(block, len(numbers))
            numbers, block, size = WordNumbers(), [], 0
    if block:
        yield from find_runs(block, len(numbers))


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, in place of columns of these names.

    ``runs`` lists every maximal stretch of at least 24 words and three periods
    (``start, length, period``, in words from 0), by start, then period.
    ``collapsed`` holds the words, joined by one space, without those that repeat
    a run's first period.  Words are what white space separates.  A text is worked
    on as a whole, in one task.  A null text has no runs and leaves empty text.  All
    rows are kept, repeated ones too; an empty table gives an empty result.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = list(text_runs(texts.to_list()))
        return pd.DataFrame(
            {
                "runs": [[dict(zip(("start", "length", "period"), run)) for run in runs.tolist()] for runs in found],
                "collapsed": [collapsed(text or "", runs) for text, runs in zip(texts, found)],
            }
        )

    others = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = docs.select(F.struct(*others).alias("row"), find("text").alias("found"))
    return found.select("row.*", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of every text of ``docs`` (``doc_id, text``) as digests, with the run that repeats most often.

    Returns for each row ``doc_id, n_runs``; ``start, length, period`` and
    ``exponent_milli`` (thousandths of length by period, rounded down) of the run
    with the most periods, the earliest of equals, or nulls; ``runs_sha256`` of all
    runs as lines of numbers, and ``collapsed_sha256`` of the text without repeats.
    """
    found = with_runs(docs.select("doc_id", "text"))
    best = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda top, run: F.when(run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
