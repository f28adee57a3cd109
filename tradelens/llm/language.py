"""Language identification word by word, with a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import read_table

WORDS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
#: Scored words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
#: New words that are scored together.
NEW_WORDS = 2000
#: Words of a text that are labelled at once, windows that are labelled side by side, and texts taken up together.
WINDOW, SIDE_BY_SIDE, TEXTS = 500, 500, 1000


def word_features(word: str, lexicon: dict[str, str]) -> list[str]:
    """Affixes, letter pairs and triples, the word itself and the language whose lexicon has it."""
    framed = f"^{word}$"
    return [
        f"word {word}",
        f"lexicon {lexicon.get(word, '')}",
        *(f"start {word[:n]}" for n in (1, 2, 3)),
        *(f"end {word[-n:]}" for n in (1, 2, 3)),
        *{framed[i : i + n] for n in (2, 3) for i in range(len(framed) - n + 1)},
    ]


def posteriors(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once.

    ``scores`` has a row of language scores for each word, text after text;
    ``lengths`` are the texts' word counts, longest first, none 0.  Returns each
    word's language probabilities, and the expected number of each transition.
    """
    starts = np.cumsum(lengths) - lengths
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    state = np.ones((len(lengths), scores.shape[1]))
    for step, n in enumerate(running):
        rows = starts[:n] + step
        state = (state[:n] @ move if step else state[:n]) * emit[rows]
        state /= state.sum(axis=1, keepdims=True)
        forward[rows] = state
    pairs = np.zeros_like(move)
    for step in range(len(running) - 1, 0, -1):
        rows = starts[: running[step]] + step
        ahead = emit[rows] * backward[rows]
        behind = ahead @ move.T
        total = (forward[rows - 1] * behind).sum(axis=1, keepdims=True)
        pairs += move * (forward[rows - 1].T @ (ahead / total))
        backward[rows - 1] = behind / behind.sum(axis=1, keepdims=True)
    found = forward * backward
    return found / found.sum(axis=1, keepdims=True), pairs


@dataclass(frozen=True)
class WordTagger:
    """Learned weights: a row of language scores for each feature, and for each language what may follow it.

    ``weights`` ends with a row of zeros, which unknown features get.
    """

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, str]

    def scores(self, words: list[str]) -> np.ndarray:
        """A row of language scores for each word."""
        rows, starts = [], []
        for word in words:
            starts.append(len(rows))
            rows += [self.features.get(feature, -1) for feature in word_features(word, self.lexicon)]
        return np.add.reduceat(self.weights[rows], starts)

    @property
    def memory(self) -> int:
        """Words after which what came before changes a word's probabilities by less than one in a billion.

        Each step along the chain shrinks such differences by a factor that only
        depends on the transitions (Birkhoff's contraction coefficient).
        """
        moves = self.transitions
        spread = (moves[:, None, :, None] + moves[None, :, None, :] - moves[:, None, None, :] - moves[None, :, :, None]).max()
        return 1 if spread <= 0 else int(np.ceil(np.log(1e-9) / np.log(np.tanh(spread / 4))))


def train_tagger(
    excerpts: list[tuple[str, list[str]]], *, lexicon_words: int = 500, length: int = 60, steps: int = 30, seed: int = 42
) -> WordTagger:
    """Fit the field to excerpts ``(language, words)`` by gradient ascent on the likelihood of the labels.

    Excerpts are strung together in random order, so that training texts switch
    languages and the transitions between them are learned.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in excerpts})
    counts = {language: Counter() for language in languages}
    for language, words in excerpts:
        counts[language].update(words)
    lexicon: dict[str, str] = {}
    for language in languages:
        for word, n in counts[language].most_common(lexicon_words):
            if n > max((counts[o][word] for o in languages if o != language), default=0):
                lexicon[word] = language
    order = rng.permutation(len(excerpts))
    words = [word for i in order for word in excerpts[i][1]]
    truth = np.array([languages.index(excerpts[i][0]) for i in order for _ in excerpts[i][1]])
    n = max(1, len(words) // length) * length
    if len(words) < n:
        n = length = len(words)
    words, truth = words[:n], truth[:n]

    vocabulary: dict[str, int] = {}
    which = np.array([vocabulary.setdefault(word, len(vocabulary)) for word in words])
    found = [word_features(word, lexicon) for word in vocabulary]
    common = Counter(f for features in found for f in features)
    features = {f: i for i, f in enumerate(f for f, k in common.items() if k > 1 or f.startswith("word"))}
    of_word = np.array([(w, features[f]) for w, fs in enumerate(found) for f in fs if f in features])
    weights = np.zeros((len(features), len(languages)))
    moves = np.zeros((len(languages), len(languages)))
    lengths = np.full(n // length, length)
    inner = np.arange(n) % length > 0
    actual = np.zeros_like(moves)
    np.add.at(actual, (truth[:-1][inner[1:]], truth[1:][inner[1:]]), 1)
    right = np.eye(len(languages))[truth]

    def summed(rows: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
        return np.column_stack([np.bincount(groups, column, minlength=size) for column in rows.T])

    speed_w, speed_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(steps):
        by_word = summed(weights[of_word[:, 1]], of_word[:, 0], len(vocabulary))
        guess, pairs = posteriors(by_word[which], lengths, moves)
        errors = summed(right - guess, which, len(vocabulary))
        up_w = summed(errors[of_word[:, 0]], of_word[:, 1], len(features)) - 0.1 * weights
        up_m = actual - pairs - 0.1 * moves
        speed_w += up_w**2
        speed_m += up_m**2
        weights += 0.3 * up_w / np.sqrt(speed_w)
        moves += 0.3 * up_m / np.sqrt(speed_m)
    return WordTagger(languages, features, np.vstack([weights, np.zeros(len(languages))]), moves, lexicon)


def labelled_excerpts(
    docs: DataFrame, per_language: int = 200, windows: int = 4, width: int = 30, seed: int = 42
) -> list[tuple[str, list[str]]]:
    """Training excerpts ``(lang, words)`` from about ``per_language`` documents of each language.

    ``windows`` runs of up to ``width`` words, spread over the whole text, are
    taken from each drawn document.  These parameters bound what is collected.
    Documents are drawn by id and text, so that those without an id aren't all
    drawn together.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    drawn = labelled.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / (1 << 30) < chance[F.col("lang")])
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(windows - 1)),
        lambda i: F.floor(i * F.greatest(F.size("words") - width, F.lit(0)) / max(1, windows - 1)).cast("int"),
    )
    runs = drawn.select("doc_id", "lang", words.alias("words")).select(
        "doc_id", "lang", F.explode(F.array_distinct(starts)).alias("start"), "words"
    )
    rows = runs.select("doc_id", "start", "lang", F.slice("words", F.col("start") + 1, width).alias("words")).collect()
    place = lambda r: (r.doc_id is None, r.doc_id, r.start, r.words, r.lang)
    return [(r.lang, r.words) for r in sorted(rows, key=place) if r.words]


class ScoredWords(dict):
    """Row of each word seen before in ``table``, which holds the words' language scores once ``score_new`` has run."""

    def __init__(self, tagger: WordTagger) -> None:
        super().__init__()
        self.tagger = tagger
        self.table = np.empty((1024, len(tagger.languages)))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        if len(self.new) == NEW_WORDS:
            self.score_new()
        row = self[word] = len(self)
        self.new.append(word)
        return row

    def score_new(self) -> None:
        if not self.new:
            return
        while len(self) > len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[len(self) - len(self.new) : len(self)] = self.tagger.scores(self.new)
        self.new = []


def predict(texts: list[str | None], seen: ScoredWords) -> list[tuple[str, float]]:
    """Language and score of each text: the one with the largest share of the words' probabilities.

    Long texts are labelled in windows that overlap by the chain's memory on
    either side, which gives the probabilities of the whole text.
    """
    result = [(UNDETERMINED, 0.0)] * len(texts)
    if not seen.tagger.languages:
        return result
    if len(seen) > REMEMBERED_WORDS:
        seen.clear()
    margin = seen.tagger.memory
    windows, totals = [], np.zeros((len(texts), len(seen.tagger.languages)))
    for i, text in enumerate(texts):
        words = WORDS.findall(text.lower()) if text else []
        if words and (any(map(str.isalpha, words)) or any(map(str.isalpha, text))):
            rows = np.fromiter(map(seen.__getitem__, words), dtype=np.int32, count=len(words))
            for start in range(0, len(rows), WINDOW):
                first, last = max(0, start - margin), start + WINDOW + margin
                windows.append((i, rows[first:last], start - first))
    seen.score_new()
    windows.sort(key=lambda window: -len(window[1]))
    for at in range(0, len(windows), SIDE_BY_SIDE):
        some = windows[at : at + SIDE_BY_SIDE]
        lengths = np.array([len(rows) for _, rows, _ in some])
        ends = np.cumsum(lengths)
        scores = seen.table[np.concatenate([rows for _, rows, _ in some])]
        shares, _ = posteriors(scores, lengths, seen.tagger.transitions)
        for (i, _, skip), start, end in zip(some, ends - lengths, ends):
            totals[i] += shares[start + skip : min(end, start + skip + WINDOW)].sum(axis=0)
    for i in {i for i, _, _ in windows}:
        best = int(totals[i].argmax())
        result[i] = (seen.tagger.languages[best], float(min(1.0, totals[i, best] / totals[i].sum())))
    return result


def with_language(docs: DataFrame, tagger: WordTagger) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), in place of columns of these names.

    Every word of a text is labelled in the light of its neighbours, so texts
    may switch languages; the text gets the language with the largest share of
    its words, and that share as its score.  ``und`` with score 0 stands for a
    null text, one without letters, or a tagger that has learned no language.
    All rows are kept.
    """

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen = ScoredWords(tagger)
        for texts in batches:
            found = []
            for start in range(0, len(texts), TEXTS):
                found += predict(texts[start : start + TEXTS].to_list(), seen)
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    others = docs.drop("lang_pred", "score")
    return others.select(F.struct("*").alias("row"), label("text").alias("found")).select("row.*", "found.*")


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept apart for testing: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_tagger(docs: DataFrame, **options) -> WordTagger:
    """A tagger trained on labelled documents that are not held out."""
    excerpts = labelled_excerpts(docs.where(~held_out("doc_id")), **options)
    if not excerpts:
        return WordTagger([], {}, np.zeros((0, 0)), np.zeros((0, 0)), {})
    return train_tagger(excerpts)


def identified_documents(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``docs`` without those whose language can't be told: no letters, or no language with ``min_score`` of the words."""
    known = with_language(docs, language_tagger(docs)).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score))
    return known.select(*docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every text of ``documents``."""
    docs = read_table(spark, root, "documents")
    found = with_language(docs.select("doc_id", "text"), language_tagger(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
