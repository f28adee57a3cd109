import random

import xxhash

from tradelens.llm.graph import connected_components
from tradelens.llm.simhash import fingerprint, near_duplicates, unique_documents
from tradelens.llm.storage import stored
from tradelens.llm.substrings import without_passages

SCHEMA = "doc_id long, text string, component string"


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_force(rows):
    prints = {i: slow_fingerprint(text) for i, text, _ in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {(i, prints[i], group[i]) for i in prints}


def sample_rows():
    """Made-up texts with copies, near copies, empty and null texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \n\t", None), (3, "One", "x"), (4, "one two", "x"), (5, "ONE", "x")]
    for i in range(6, 60, 3):
        text = [rng.choice(words) for _ in range(400)]
        near = text[:]
        near[rng.randrange(400)] = "changed"
        rows += [(i, " ".join(text), "x"), (i + 1, "  ".join(near).upper(), "x"), (i + 2, " ".join(text[:-1]), "x")]
    return rows


def test_groups_equal_brute_force(spark):
    rows = sample_rows()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found} == brute_force(rows)
    assert len(found) == len(rows)


def test_one_document_of_each_group_stays(spark):
    rows = sample_rows()
    kept = unique_documents(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component"]
    assert {r.doc_id for r in kept.collect()} == {group for _, _, group in brute_force(rows)}


def test_one_row_stays_of_rows_with_equal_or_no_ids(spark):
    """Made-up texts, stored several times under one id or none."""
    texts = [" ".join(f"{name}{i}" for i in range(100)) for name in "abcd"]
    rows = [(1, texts[0], "x")] * 3 + [(None, texts[1], "x")] * 2 + [(None, texts[2], "x"), (5, texts[2], "x")]
    rows += [(1, texts[3], "x"), (0, texts[3], "x")]
    kept = unique_documents(spark.createDataFrame(rows, SCHEMA).repartition(4))
    expected = [(0, texts[3]), (1, texts[0]), (5, texts[2]), (None, texts[1])]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == expected
    whole = without_passages(stored(kept, "unique"))
    assert sorted(((r.doc_id, r.text) for r in whole.collect()), key=str) == expected


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert unique_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprint_of_few_words():
    assert fingerprint(b"Two  words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None) == fingerprint(b" ") == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, i) for i in range(900, 1000)] + [(900, 900), (1000, 900)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 900 for i in range(900, 1001)}
