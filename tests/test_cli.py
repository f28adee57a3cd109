import os

from tradelens.__main__ import jobs, main


def test_cli_lists_and_runs_a_job(spark, small, scratch, capsys):
    available = jobs()
    assert "orders.daily_item_demand" in available and "ingest.ingest_orders" not in available
    assert main(["--list"]) == 0
    assert "orders.top_vendor_items" in capsys.readouterr().out
    out = os.path.join(scratch, "top")
    assert main(["orders.top_vendor_items", small, out]) == 0
    assert spark.read.parquet(out).count() == 7
    assert main(["no.such_job", small, out]) == 2
