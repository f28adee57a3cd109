import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm.mixing import mixed_corpus, mixed_documents, shard_quotas, source_targets

SCHEMA = "doc_id long, text string, source string, size string"


def slow_targets(sizes, weights=(3.0, 1.0, 2.0)):
    """Share out what is left, source by source, until no target exceeds its ceiling."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    held = {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(held.values())
        free = sum(w for s, w in weight.items() if s not in held)
        target = {s: held.get(s, left * w / free if free else 0.0) for s, w in weight.items()}
        over = {s: 2.0 * sizes[s] for s in sizes if s not in held and target[s] > 2 * sizes[s]}
        if not over:
            return target
        held |= over


@pytest.fixture(scope="module")
def rows():
    rows = [(i, "w " * (i * 7 % 90 + 1), ["a", "b", "b", "b", "B", None][i % 6], "x") for i in range(1500)]
    odd = [(2000, None, "a", "x"), (2001, "", "empty", "x"), (2002, " \n", None, None), (None, "one two", "a", "x")]
    return rows + odd + [(2003, "again and again", "b", "x")] * 2 + [(2004, "long " * 3000, "b", "x")]


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 500}, {"a": 100, "b": 100, "c": 100, None: 3}, {"a": 0, "b": 7}])
def test_targets(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(slow_targets(sizes))


def test_quotas_are_exact():
    drawn = np.array([1000, 37, 0, 5])
    quotas = shard_quotas(drawn, 7, seed=1)
    assert (quotas.sum(axis=0) == drawn).all() and (quotas >= 0).all()
    assert np.ptp(quotas.sum(axis=1)) <= 3


def test_sources_meet_their_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixed_documents(docs).collect()
    assert sorted(r.doc_id or -1 for r in found) == sorted(row[0] or -1 for row in rows)
    for source in {row[2] for row in rows}:
        mine = [r for r in found if r.source == source]
        taken, longest = sum(r.size * len(r.shards) for r in mine), max(r.size for r in mine)
        assert sum(r.size for r in mine) == mine[0].source_size
        assert abs(taken - mine[0].target) <= longest
    assert max(len(r.shards) for r in found) <= 2
    again = mixed_documents(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_the_corpus_repeats_documents_as_planned(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[0] != 2003], SCHEMA)
    planned = {r.doc_id: len(r.shards) for r in mixed_documents(docs).collect() if r.shards}
    corpus = mixed_corpus(docs)
    assert corpus.columns == docs.columns
    assert {r.doc_id: r["count"] for r in corpus.groupBy("doc_id").count().collect()} == planned


def test_every_written_file_is_a_shard_with_its_quotas(spark, scratch):
    rows = [(i, "w " * (i * 7 % 90 + 1), "abc"[i // 1000], "x") for i in range(3000)]
    docs, options = spark.createDataFrame(rows, SCHEMA), {"shards": 3, "shard_words": 30_000}
    mixed_corpus(docs, **options).write.parquet(f"{scratch}/mixed")
    files = {}
    for r in spark.read.parquet(f"{scratch}/mixed").select("doc_id", F.input_file_name().alias("file")).collect():
        files.setdefault(r.file, []).append(r.doc_id)

    planned = mixed_documents(docs, **options).collect()
    shards = {}
    for r in planned:
        for shard in r.shards:
            shards.setdefault(shard, []).append(r.doc_id)
    assert len(shards) == math.ceil(sum(r.size for r in planned) * 1.5 / 30_000) > 3
    assert sorted(map(sorted, files.values())) == sorted(map(sorted, shards.values()))
    assert all(ids != sorted(ids) for ids in files.values())

    sources = sorted({(r.source, r.source_size, r.target) for r in planned})
    quotas = shard_quotas(np.array([math.ceil(target * 1000 / size) for _, size, target in sources]), len(shards), seed=42)
    for shard, ids in shards.items():
        for (source, size, _), quota in zip(sources, quotas[shard]):
            words = sum(i * 7 % 90 + 1 for i in ids if rows[i][2] == source)
            assert abs(words - quota * size / 1000) <= 90 + size / 1000


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixed_corpus(spark.createDataFrame([], SCHEMA)).count() == 0
