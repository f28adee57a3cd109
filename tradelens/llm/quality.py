"""Quality rules: plain counts, and how far a text's letters and common words are from those of any language.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: What makes up most of a text: letters that aren't capitals, and spaces.
SMALL_LETTERS_AND_SPACES = r"[\p{Ll}\p{Lo}\p{M} ]+"
#: The rarer kinds of characters, each as a pattern of all that it is not: other blanks, capitals, digits, punctuation.
RARER_KINDS = (r"[^\x09-\x0D]+", r"[^\p{Lu}\p{Lt}]+", r"[^0-9]+", r"[^.,;:?'()-]+")


@dataclass(frozen=True)
class LanguageReference:
    """Shares of the character kinds in a language's texts, and of its common words."""

    kinds: list[float]
    words: dict[str, float]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: str | Column) -> Column:
    """The words of a text, none for a null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def kind_counts(text: Column) -> Column:
    """How many characters of each kind a text has: small letters, blanks, capitals, digits, punctuation, others.

    Only what is left without small letters and spaces is searched for the rarer kinds.
    """
    spaces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    def counts(rest: Column) -> Column:
        found = F.struct(
            spaces.alias("spaces"),
            F.length(rest).alias("rest"),
            F.array(*[F.length(F.regexp_replace(rest, others, "")) for others in RARER_KINDS]).alias("rarer"),
        )
        return bound(
            found,
            lambda n: F.array(
                F.length(text) - n["rest"] - n["spaces"],
                n["spaces"] + n["rarer"][0],
                *[n["rarer"][i] for i in range(1, len(RARER_KINDS))],
                n["rest"] - F.aggregate(n["rarer"], F.lit(0), lambda a, b: a + b),
            ),
        )

    return bound(F.regexp_replace(text, SMALL_LETTERS_AND_SPACES, ""), counts)


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a run of ``window`` words that the text has twice or more, the first time included.

    Most texts have no such run, which their distinct hashes tell.  In others
    the runs are sorted by their hashes, so equal ones become neighbours; each
    repeated run then covers the words from its place up to the next one's.
    """
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - window + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, window)]),
    )
    twins = lambda ordered: F.filter(
        ordered,
        lambda x, i: F.coalesce(x["run"] == F.get(ordered, i - 1)["run"], F.lit(False))
        | F.coalesce(x["run"] == F.get(ordered, i + 1)["run"], F.lit(False)),
    )

    def covered(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        places = bound(F.sort_array(placed), lambda ordered: F.sort_array(F.transform(twins(ordered), lambda x: x["at"])))
        reach = lambda at: F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return F.aggregate(bound(places, reach), F.lit(0), lambda a, b: a + b)

    return bound(
        runs, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)
    ).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def language_references(docs: DataFrame, common_words: int = 30) -> list[LanguageReference]:
    """A reference for each value of ``lang``, from all texts that have one.

    Only ``common_words`` words of each language reach the driver.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = labelled.select("lang", kind_counts(F.col("text")).alias("kinds"))
    sums = [F.sum(F.col("kinds")[i]).alias(f"k{i}") for i in range(len(RARER_KINDS) + 2)]
    kinds = {row.lang: [float(n or 0) for n in row[1:]] for row in counts.groupBy("lang").agg(*sums).collect()}
    words = labelled.select("lang", F.explode(words_of("text")).alias("word")).groupBy("lang", "word").count()
    totals = words.groupBy("lang").agg(F.sum("count").alias("total"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    ranked = words.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= common_words)
    top: dict[str, dict[str, float]] = {lang: {} for lang in kinds}
    for row in ranked.join(totals, "lang").collect():
        top[row.lang][row.word] = row["count"] / row.total
    return [
        LanguageReference([n / max(1.0, sum(kinds[lang])) for n in kinds[lang]], top[lang]) for lang in sorted(kinds)
    ]


def _term(p: Column, q: Column) -> Column:
    """What one outcome adds to the Jensen-Shannon divergence of two distributions, in bits."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def _root(divergence: Column) -> Column:
    """The distance is the divergence's square root; rounding may leave that just below 0."""
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def shares_distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 to 1, between an array of shares and a reference."""
    terms = F.zip_with(shares, F.lit(reference), _term)
    return _root(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b))


def nearest_kinds(text: Column, references: list[LanguageReference]) -> Column:
    """Distance of a text's character kinds to the nearest language."""
    shares = F.transform(kind_counts(text), lambda n: n / F.greatest(F.length(text), F.lit(1)))
    return bound(shares, lambda p: F.array_min(F.array(*[shares_distance(p, r.kinds) for r in references])))


def nearest_words(words: Column, references: list[LanguageReference]) -> Column:
    """How a text's common words differ from the nearest language's: ``distance`` and ``missing``.

    ``distance`` takes all other words together.  A word that the text lacks
    adds half its share in the language to the divergence, so only those that the text has are
    looked at one by one.  As common words make up a small part of any text,
    only overused ones bring the distance near 1.

    ``missing`` is the part, from 0 to 1, of the language's common words that the
    text lacks.  A word counts for no more than its share in the language, or one
    occurrence if that is more, so no overused word makes up for the others.
    """
    listed = sorted({word for r in references for word in r.words})
    common = F.sort_array(F.filter(words, lambda word: word.isin(listed)))
    size = F.greatest(F.size(words), F.lit(1))

    def shares(found: Column) -> Column:
        """Each common word's place in the list and its share, from where its run ends in the sorted words."""
        ends = F.filter(F.sequence(F.lit(0), F.size(found)), lambda i: (i > 0) & ~F.get(found, i - 1).eqNullSafe(F.get(found, i)))
        return bound(
            ends,
            lambda e: F.transform(
                e,
                lambda x, i: F.struct(
                    (F.array_position(F.lit(listed), F.get(found, x - 1)).cast("int") - 1).alias("word"),
                    ((x - F.coalesce(F.get(e, i - 1), F.lit(0))) / size).alias("share"),
                ),
            ),
        )

    def distance(found: Column, reference: LanguageReference) -> Column:
        row = F.lit([reference.words.get(word, 0.0) for word in listed])
        known = sum(reference.words.values())
        rest = _term(1 - F.aggregate(found, F.lit(0.0), lambda total, x: total + x["share"]), F.lit(1 - known))
        excess = lambda x: bound(F.get(row, x["word"]), lambda q: _term(x["share"], q) - q / 2)
        return _root(F.aggregate(found, rest + known / 2, lambda total, x: total + excess(x)))

    def missing(found: Column, reference: LanguageReference) -> Column:
        known = sum(reference.words.values())
        if not known:
            return F.lit(1.0)
        row = F.lit([reference.words.get(word, 0.0) for word in listed])
        most = lambda q: F.when(q > 0, F.greatest(q, 1 / size)).otherwise(0.0)
        usual = lambda x: bound(F.get(row, x["word"]), lambda q: F.least(x["share"], most(q)))
        return F.greatest(F.lit(0.0), 1 - F.aggregate(found, F.lit(0.0), lambda total, x: total + usual(x)) / known)

    nearest = lambda measure, found: F.array_min(F.array(*[measure(found, r) for r in references]))
    return bound(
        bound(common, shares),
        lambda found: F.struct(nearest(distance, found).alias("distance"), nearest(missing, found).alias("missing")),
    )


def judged_quality(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeated: float = 0.5,
    max_kinds: float = 0.245,
    max_words: float = 0.5,
    max_missing: float = 0.65,
    references: list[LanguageReference] | None = None,
) -> DataFrame:
    """Counts and verdict for every document.

    Returns for each input row: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, kinds_distance,
    words_distance, words_missing``.  A text fails at once with under
    ``min_words`` words or over ``max_repeated`` of them in repeated runs.  Others
    are kept if their character kinds and their common words are near enough to
    one of the languages, and if they lack no more than ``max_missing`` of one
    language's common words.  A shorter text has too few words to compare and
    its last three values are null.  They are null, too, when no language is
    known.  A null text is empty.  References come from all texts with a ``lang``
    unless they are given.
    """
    references = language_references(docs) if references is None else references
    text = F.coalesce("text", F.lit(""))
    words = bound(
        words_of("text"),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
            (
                F.when(F.size(w) >= min_words, nearest_words(w, references))
                if references
                else F.lit(None).cast("struct<distance: double, missing: double>")
            ).alias("nearest"),
        ),
    )
    long_enough = F.col("w.n_words") >= min_words
    kinds = F.when(long_enough, nearest_kinds(text, references)) if references else F.lit(None).cast("double")
    measured = docs.select("doc_id", "text", words.alias("w")).select(
        "doc_id",
        "w.*",
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        kinds.alias("kinds_distance"),
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    limits = {"kinds_distance": max_kinds, "nearest.distance": max_words, "nearest.missing": max_missing}
    near = reduce(and_, [F.coalesce(name, F.lit(0.0)) <= limit for name, limit in limits.items()])
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & near).alias("kept"),
        "kinds_distance",
        F.col("nearest.distance").alias("words_distance"),
        F.col("nearest.missing").alias("words_missing"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every row of ``documents``."""
    return judged_quality(read_table(spark, root, "documents"))
