import os
import random
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tradelens.functions.columns import percent_text
from tradelens.operators import offers, tables
from tradelens.plans import checks, vendors

CASES = [
    (vendors.order_price_in_force, vendors.ORDER_PRICE_IN_FORCE_SQL),
    (vendors.item_offer_ranking, vendors.ITEM_OFFER_RANKING_SQL),
    (vendors.vendor_scorecard, vendors.VENDOR_SCORECARD_SQL),
    (checks.export_key_check, checks.EXPORT_KEY_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), root, sql)


def test_price_in_force_equals_search_of_all_changes(spark):
    rng = random.Random(5)
    start = datetime(2024, 2, 27, tzinfo=timezone.utc)
    # Midnights, the last microsecond of a day, repeated times and missing prices.
    times = [start + timedelta(days=d) + t for d in range(6) for t in (timedelta(0), timedelta(hours=9), timedelta(days=1, microseconds=-1))]
    changes = [(rng.choice([1, 2, 3, None]), rng.choice([None, 5.0, 7.0, 9.0]), rng.choice(times)) for _ in range(60)]
    days = [20240226, 20240228, 20240229, 20240301, 20240303, 20240305, 20240230, None]
    lines = [(i, day, item, 1.0) for i, (item, day) in enumerate((i, d) for i in (1, 2, 3, 4, None) for d in days * 2)]
    lines += lines[:5]

    def expected(day, item):
        try:
            end = datetime.strptime(str(day), "%Y%m%d").replace(tzinfo=timezone.utc) + timedelta(days=1)
        except ValueError:
            return None, None
        found = [(at, price) for i, price, at in changes if item is not None and i == item and price is not None and at < end]
        at, price = max(found, default=(None, None))
        return price, at and at.timestamp()

    found = offers.price_in_force(
        spark.createDataFrame(lines, "serial_no long, sale_day int, vendor_item_id long, price double"),
        spark.createDataFrame(changes + changes[:9], "vendor_item_id long, price double, changed_at timestamp"),
    ).collect()
    got = [(r.serial_no, r.price_in_force, r.changed_at and r.changed_at.timestamp()) for r in found]
    none_last = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(got, key=none_last) == sorted(((i, *expected(day, item)) for i, day, item, _ in lines), key=none_last)


def test_ranks_of_a_group_in_many_ranges(spark):
    rows = [(None if i % 7 == 0 else i % 3 // 2, (i * 7919) % 1000, "x") for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, v int, place string").repartition(5)
    found = tables.ranked_in_groups(df, "g", [F.col("v").desc()]).collect()
    for group in (None, 0, 1):
        mine = sorted((r.rank, -r.v) for r in found if r.g == group)
        assert [rank for rank, _ in mine] == list(range(1, len(mine) + 1)) and mine == sorted(mine, key=lambda m: m[1])
    assert len(found) == 1000


def test_percent_text_rounds_halves_up(spark):
    rows = [(1, 16), (1, 32_000_000), (0, 5), (3, 3), (2, 3), (0, 0), (1, 2_000_000), (3, 2_000_000)]
    found = spark.createDataFrame(rows, "a long, b long").select(percent_text("a", "b").alias("p")).collect()
    assert [r.p for r in found] == ["6.2500%", "0.0000%", "0.0000%", "100.0000%", "66.6667%", None, "0.0001%", "0.0002%"]


def test_key_check_without_faults_and_rows(spark):
    keys = spark.createDataFrame([(1,), (1,), (0,), (None,)], "k long")
    assert tuple(tables.unmatched_keys(keys, "k", keys, "k").first()) == (4, 2, 0, 0)
    assert tuple(tables.unmatched_keys(keys.limit(0), "k", keys, "k").first()) == (0, 0, 0, 0)
    assert tuple(tables.unmatched_keys(keys, "k", keys.limit(0), "k").first()) == (4, 2, 2, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_column_catalogue(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    found = {(r.table_name, r.column_name): r for r in checks.export_column_catalogue(spark, root).collect()}
    types = {"INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "DOUBLE[]": "array<double>"}
    n = 0
    for table in checks.EXPORTS:
        source = f"'{root}/{table}.parquet'"
        for position, (name, kind, *_) in enumerate(duckdb.sql(f"describe select * from {source}").fetchall(), 1):
            marked = f"count_if({name} in ('', '?', 'NULL'))" if kind == "VARCHAR" else "0"
            counts = duckdb.sql(f"select count(*), count_if({name} is null), {marked} from {source}").fetchall()[0]
            kind = "timestamp" if kind.startswith("TIMESTAMP") else types[kind]
            assert tuple(found[table, name]) == (table, position, name, kind, *counts)
            n += 1
    assert len(found) == n
