"""Classify web pages by the words of their title and body, as a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.ml.text_bayes import ascii_words, out_of_fold_scores
from tradelens.session import read_table

PAGE_TEXT_CLASSIFIER_SQL = """
WITH texts AS (
  SELECT page_id, label, page_id % 5 AS fold,
         CASE WHEN json_valid(boilerplate) THEN json_extract_string(boilerplate, ['$.title', '$.body']) END AS parts
  FROM page_features
), pages AS (
  SELECT page_id, label, fold,
         regexp_extract_all(COALESCE(parts[1], '') || ' ' || COALESCE(parts[2], ''), '[A-Za-z0-9]+') AS words
  FROM texts
), terms AS (SELECT page_id, label, fold, LOWER(UNNEST(words)) AS word FROM pages),
folds AS (SELECT DISTINCT fold AS test FROM pages),
seen AS (
  SELECT test, word, COUNT(*) FILTER (WHERE label = 0) AS no, COUNT(*) FILTER (WHERE label = 1) AS yes
  FROM folds JOIN terms ON fold <> test GROUP BY 1, 2
), sizes AS (SELECT test, SUM(no) + COUNT(*) AS no, SUM(yes) + COUNT(*) AS yes FROM seen GROUP BY 1),
priors AS (
  SELECT test, LN((COUNT(*) FILTER (WHERE label = 1) + 1) / (COUNT(*) FILTER (WHERE label = 0) + 1)) AS prior
  FROM folds LEFT JOIN pages ON fold <> test GROUP BY 1
), added AS (
  SELECT page_id, SUM(LN((s.yes + 1) / z.yes) - LN((s.no + 1) / z.no)) AS added
  FROM terms t JOIN seen s ON t.fold = s.test AND t.word = s.word JOIN sizes z ON t.fold = z.test GROUP BY 1
)
SELECT p.page_id, p.label, LEN(words) AS words, prior + COALESCE(added, 0) AS score
FROM pages p JOIN priors ON fold = test LEFT JOIN added a ON p.page_id = a.page_id
"""


def page_text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Log-odds that a page is evergreen, from its words and the pages of the other folds."""
    pages = read_table(spark, root, "page_features")
    text = F.from_json("boilerplate", "title string, body string")
    words = F.concat(ascii_words(text["title"]), ascii_words(text["body"])).alias("words")
    scores = out_of_fold_scores(pages.select(F.col("page_id").alias("id"), "label", words))
    return scores.withColumnRenamed("id", "page_id")
