import zlib
from collections import defaultdict

import pytest

from tradelens.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, size string"


@pytest.fixture(scope="module")
def rows():
    """Texts of many sizes, a third of them equal."""
    rows = [(i, f"{i} " + "é" * (i * 37 % 400), "x") for i in range(2000)]
    rows += [(i, "the same text again and again " * 5, "x") for i in range(2000, 3000)]
    return rows + [(3000, None, None), (3001, "", "x"), (3001, "", "x"), (None, "no id", "x"), (3002, "z" * 9000, "x")]


@pytest.mark.parametrize("range_rows", [40, 500_000])
def test_shards_are_whole_and_near_equal(spark, rows, range_rows):
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), shards=10, min_ranges=30, range_rows=range_rows).collect()
    sizes = lambda text: (len((text or "").encode()) + 16, zlib.crc32((text or "").encode()))
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == sorted((i or -1, *sizes(text)) for i, text, _ in rows)
    slots, filled = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r.shard].append(r.slot)
        filled[r.shard] += r.size
    assert set(slots) == set(range(10))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(filled.values()) / 10
    assert all(abs(n - mean) < 9100 for n in filled.values())


def test_small_groups_of_equal_texts_stay_together(spark):
    rows = [(i, f"text {i // 3} " + "x" * 50, "x") for i in range(3000)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), shards=10).collect()
    shard = {r.doc_id: r.shard for r in found}
    assert all(shard[i] == shard[i - i % 3] for i in range(3000))


def test_written_shards_hold_all_rows(spark, rows, scratch):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA + ", shard int, slot int")
    write_shards(docs, f"{scratch}/shards", shards=5)
    written = spark.read.parquet(f"{scratch}/shards")
    kept = docs.drop("shard")
    assert written.select(kept.columns).exceptAll(kept).count() == kept.exceptAll(written.select(kept.columns)).count() == 0
    assert {r.shard for r in written.select("shard").distinct().collect()} == set(range(5))


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
