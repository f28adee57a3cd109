"""Naive Bayes over words, each row scored by a model that hasn't seen it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import checkpointed


def ascii_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits, in order; none for a null text."""
    found = F.regexp_extract_all(text, F.lit("([A-Za-z0-9]+)"))
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), F.lower)


def out_of_fold_scores(docs: DataFrame, folds: int = 5, smoothing: float = 1.0) -> DataFrame:
    """Log-odds of label 1 for every row of ``docs`` (``id, label, words``): ``id, label, words, score``.

    A row's fold is its id modulo ``folds``; its score comes from multinomial naive
    Bayes trained on the other folds.  Words that those don't hold are ignored.

    Each word is counted once, by fold and label.  What a model knows is the total
    less the counts of the fold left out, so all models come from one pass, and only
    a few sums per fold reach the driver.  Words are counted within a row before they
    are shuffled.
    """
    fold = F.pmod("id", F.lit(folds)).cast("int")
    docs = checkpointed(docs.select("id", "label", "words", fold.alias("fold")), "labelled-words")
    terms = docs.select("id", "fold", "label", F.explode("words").alias("word")).groupBy("id", "fold", "label", "word")
    terms = checkpointed(terms.agg(F.count(F.lit(1)).alias("n")), "word-counts")

    def others(label: int, fold: int) -> Column:
        """Occurrences of a word in rows of ``label`` outside ``fold``."""
        return F.coalesce(F.sum(F.when((F.col("label") == label) & (F.col("fold") != fold), F.col("n"))), F.lit(0))

    counts = [F.struct(others(0, f).alias("no"), others(1, f).alias("yes")) for f in range(folds)]
    known = checkpointed(terms.groupBy("word").agg(F.array(*counts).alias("seen")), "word-models")
    size = lambda f: F.struct(
        F.sum(F.col("seen")[f]["no"]).alias("no"),
        F.sum(F.col("seen")[f]["yes"]).alias("yes"),
        F.count_if(F.col("seen")[f]["no"] + F.col("seen")[f]["yes"] > 0).alias("words"),
    )
    sizes = known.agg(*[size(f) for f in range(folds)]).first()
    rows = {(r.fold, r.label): r.n for r in docs.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}

    prior, per_word = [], []
    for f in range(folds):
        no, yes = (sum(n for (g, label), n in rows.items() if g != f and label == c) for c in (0, 1))
        prior.append(math.log((yes + 1) / (no + 1)))
        total = [(sizes[f][c] or 0) + smoothing * sizes[f]["words"] for c in ("no", "yes")]
        per_word.append(math.log(total[0] / total[1]) if sizes[f]["words"] else 0.0)
    of_fold = lambda values: F.array(*[F.lit(v) for v in values])[F.col("fold")]
    seen = F.col("seen")[F.col("fold")]
    weight = F.ln((seen["yes"] + smoothing) / (seen["no"] + smoothing)) + of_fold(per_word)
    added = terms.join(known, "word").where(seen["no"] + seen["yes"] > 0).groupBy("id").agg(F.sum(F.col("n") * weight).alias("added"))
    score = of_fold(prior) + F.coalesce("added", F.lit(0.0))
    return docs.join(added, "id", "left").select("id", "label", F.size("words").cast("bigint").alias("words"), score.alias("score"))
