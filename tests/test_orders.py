import os

import pytest
from pyspark.sql import Row

from tests.oracle import assert_same_rows
from tradelens.operators import orders as ops
from tradelens.plans import orders as q

ORACLE_CASES = [
    (q.order_cancel_join, q.ORDER_CANCEL_JOIN_SQL),
    (q.cancel_flag_lines, q.CANCEL_FLAG_LINES_SQL),
    (q.item_cancel_rate, q.ITEM_CANCEL_RATE_SQL),
    (q.daily_item_demand, q.DAILY_ITEM_DEMAND_SQL),
    (q.demand_training_set, q.DEMAND_TRAINING_SET_SQL),
    (q.order_lines_with_item_rate, q.ORDER_LINES_WITH_ITEM_RATE_SQL),
    (q.top_vendor_items, q.TOP_VENDOR_ITEMS_SQL),
    (q.order_delivery_times, q.ORDER_DELIVERY_TIMES_SQL),
    (q.order_profile, q.ORDER_PROFILE_SQL),
    (q.distinct_order_lines, q.DISTINCT_ORDER_LINES_SQL),
    (q.order_sale_type_encoding, q.ORDER_SALE_TYPE_ENCODING_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_order_jobs_match_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", ORACLE_CASES[:6], ids=[j.__name__ for j, _ in ORACLE_CASES[:6]])
def test_order_jobs_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def _small_case(spark):
    lines = spark.createDataFrame(
        [
            Row(serial_no=1, sale_day=20240101, order_id=1, vendor_item_id=10, price=100.0, quantity=1),
            Row(serial_no=2, sale_day=20240101, order_id=2, vendor_item_id=10, price=200.0, quantity=2),
            Row(serial_no=3, sale_day=20240102, order_id=3, vendor_item_id=10, price=-100.0, quantity=-1),
            Row(serial_no=4, sale_day=20240101, order_id=4, vendor_item_id=20, price=50.0, quantity=1),
        ],
        "serial_no long, sale_day int, order_id long, vendor_item_id long, price double, quantity int",
    )
    cancels = spark.createDataFrame(
        [(1, 1, "COM"), (2, 1, "CUS"), (3, 4, "CUS"), (4, 9, "COM")],
        "cancel_id long, order_id long, duty string",
    )
    return lines, cancels


def test_rate_counts_fan_out(spark):
    lines, cancels = _small_case(spark)
    assert ops.order_cancel_join(lines, cancels).count() == 5
    assert ops.cancel_flag_lines(lines, cancels).count() == 5
    rates = [tuple(r) for r in ops.item_cancel_rate(lines, cancels).collect()]
    assert rates == [(10, 1, 4, 0.25)]


def test_daily_demand_small_case(spark):
    lines, cancels = _small_case(spark)
    got = sorted(tuple(r) for r in ops.daily_item_demand(lines, cancels).collect())
    assert got == [
        (20240101, 10, 0.25, 150.0, 3),
        (20240101, 20, None, 50.0, 1),
        (20240102, 10, 0.25, -100.0, -1),
    ]
    train = sorted(tuple(r) for r in ops.demand_training_set(lines, cancels).collect())
    assert train == [(20240101, 10, 0.25, 150.0, 3), (20240102, 10, 0.25, -100.0, -1)]


def test_duty_is_compared_exactly(spark):
    lines, _ = _small_case(spark)
    cancels = spark.createDataFrame(
        [(1, 1, " COM"), (2, 2, "com"), (3, 3, None), (4, 3, "")],
        "cancel_id long, order_id long, duty string",
    )
    assert ops.item_cancel_rate(lines, cancels).count() == 0


def test_rate_plan_has_no_python_or_cartesian(spark, small):
    df = q.daily_item_demand(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_offers_and_scaling_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same_rows(q.current_vendor_offers(spark, root), root, q.CURRENT_VENDOR_OFFERS_SQL)
    assert_same_rows(q.price_quantity_scaling(spark, root), root, q.PRICE_QUANTITY_SCALING_SQL)


def test_offer_upsert_is_idempotent(spark, small):
    from tradelens.operators import offers
    from tradelens.session import read_table

    incoming = read_table(spark, small, "vendor_offers")
    once = offers.current_offers(None, incoming)
    twice = offers.current_offers(once, incoming)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == once.select("vendor_item_id").distinct().count()


def test_second_batch_is_merged_into_the_stored_offers(spark, scratch):
    columns = "vendor_item_id long, item_id long, vendor_id string, created_at string, offer_title string"
    first = [(1, 1, "v", "2024-01-02 00:00:00", "a"), (2, 1, "v", "2024-01-02 00:00:00", "b")]
    second = [(1, 1, "v", "2024-01-01 00:00:00", "older"), (2, 1, "v", "2024/01/03", "newer"), (3, 1, "v", "", "c")]
    for name, batch in (("first", first), ("second", second)):
        spark.createDataFrame(batch, columns).write.parquet(f"{scratch}/{name}/vendor_offers.parquet")
        found = q.current_vendor_offers(spark, f"{scratch}/{name}", f"{scratch}/offers")
    assert found.columns == ["vendor_item_id", "item_id", "vendor_id", "created_at", "offer_title"]
    assert sorted(map(tuple, found.collect())) == [first[0], *second[1:]]


def test_holdout_split_is_reproducible_and_close(spark, small):
    a = q.holdout_split(spark, small)
    b = q.holdout_split(spark, small).repartition(3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = a.count()
    share = a.where("split = 'test'").count() / n
    assert abs(share - 0.2) <= 3 * (0.16 / n) ** 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_time_summary(spark, data_root, folder):
    import duckdb

    root = os.path.join(data_root, folder)
    got = {r.carrier: r for r in q.delivery_time_summary(spark, root).collect()}
    con = duckdb.connect()
    exact = con.execute(
        f"""SELECT carrier, COUNT(*), COUNT(DISTINCT l.delivery_id), COUNT_IF(time_used >= 0),
                   AVG(CASE WHEN time_used >= 0 THEN time_used END),
                   list(time_used ORDER BY time_used) FILTER (WHERE time_used >= 0)
            FROM '{root}/order_lines.parquet' l JOIN '{root}/deliveries.parquet' d ON l.delivery_id = d.delivery_id
            GROUP BY carrier"""
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    for carrier, lines, deliveries, timed, mean, values in exact:
        g = got[carrier]
        assert (g.lines, g.deliveries, g.timed_lines) == (lines, deliveries, timed)
        if timed:
            assert abs(g.mean_time_used - mean) <= 1e-9 * max(1.0, abs(mean))
            for p, v in ((0.5, g.median_time_used), (0.9, g.p90_time_used)):
                below = sum(1 for x in values if x < v) / timed
                at_most = sum(1 for x in values if x <= v) / timed
                tol = 0.01 + 1.0 / timed
                assert below <= p + tol and at_most >= p - tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vendor_item_price_changes_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same_rows(q.vendor_item_price_changes(spark, root), root, q.VENDOR_ITEM_PRICE_CHANGES_SQL)
