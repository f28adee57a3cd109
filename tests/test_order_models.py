import os

import duckdb
import numpy as np
import pytest

from tests.oracle import assert_same_rows
from tradelens.plans import order_models as m

SQL_CASES = [
    (m.demand_model, m.DEMAND_MODEL_SQL),
    (m.demand_scoring, m.DEMAND_SCORING_SQL),
    (m.demand_training_export, m.DEMAND_TRAINING_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_demand_jobs_match_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), root, sql, digits=7)


def test_demand_residuals_sum_to_zero(spark, small):
    rows = m.demand_scoring(spark, small).collect()
    total = sum(abs(r.actual) for r in rows)
    assert abs(sum(r.residual for r in rows)) <= 1e-6 * total


def test_quantity_model_sse_is_the_least_squares_minimum(spark, small):
    got = m.quantity_model(spark, small).first()
    rows = duckdb.connect().execute(
        f"SELECT COALESCE(sale_day, 0), COALESCE(serial_no, 0), COALESCE(kind, 0), COALESCE(channel_code, 0), "
        f"COALESCE(order_id, 0), COALESCE(price, 0), sale_type, COALESCE(quantity, 0) "
        f"FROM '{small}/order_lines.parquet'"
    ).fetchall()
    types = sorted({r[6] for r in rows})
    a = np.array([[float(v) for v in r[:6]] + [1.0 if r[6] == t else 0.0 for t in types] for r in rows])
    # Centre and scale the columns so the NumPy solve is well conditioned; the column space is unchanged.
    sd = a.std(axis=0)
    a = np.hstack([(a - a.mean(axis=0)) / np.where(sd == 0, 1.0, sd), np.ones((len(a), 1))])
    y = np.array([r[7] for r in rows], dtype=float)
    w, *_ = np.linalg.lstsq(a, y, rcond=None)
    sse = float(((a @ w - y) ** 2).sum())
    assert got.rows == len(rows)
    assert abs(got.sse - sse) <= 1e-6 * sse


def test_hold_out_jobs_laws(spark, small):
    n = duckdb.connect().execute(f"SELECT COUNT(*) FROM '{small}/order_lines.parquet'").fetchall()[0][0]
    r = m.order_regression(spark, small).first()
    assert r.train_rows + r.test_rows == n and r.test_mse >= 0
    rows = {x.split: x for x in m.cancellation_model(spark, small).collect()}
    assert set(rows) == {"train", "test"}
    total = rows["train"].rows + rows["test"].rows
    assert abs(rows["test"].rows / total - 0.2) <= 0.01
    assert all(0 <= x.accuracy <= 1 for x in rows.values())
