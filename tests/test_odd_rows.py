"""Hand-built rows with the awkward values the exports carry."""

from tradelens.operators import contacts, offers, profiling


def test_latest_offer_version_rules(spark):
    cols = "vendor_item_id long, item_id long, vendor_id string, created_at string, offer_title string"
    rows = [
        (1, 10, "A1", "2024-01-02 10:00:00", "old"),
        (1, 10, "A1 ", "2024/01/03", "new date-only format wins"),
        (2, 20, "B2", "", "empty time ranks lowest"),
        (2, 20, "B2", "not a time", "unparsable also lowest, but greater text"),
        (3, 30, "C3", "2024-05-05 00:00:00", "a"),
        (3, 30, "C3", "2024/05/05", "b"),  # same instant: the greater text wins
        (4, 40, "D4", "2024-06-01 00:00:00", "x"),
        (4, 40, "D4", "2024-06-01 00:00:00", "y"),  # same text: the greater title wins
    ]
    got = {r.vendor_item_id: r for r in offers.current_offers(None, spark.createDataFrame(rows, cols)).collect()}
    assert got[1].offer_title == "new date-only format wins" and got[1].vendor_id == "A1 "
    assert got[2].created_at == "not a time"
    assert got[3].created_at == "2024/05/05"
    assert got[4].offer_title == "y"


def test_contact_filters_on_awkward_values(spark):
    # Made-up contacts, including a one-space name, the text NULL and a non-numeric score.
    rows = [
        ("C1", "Jane", "", " 600 "),
        ("C2", " ", "NULL", "n/a"),
        ("C3", "jack", "null", "500"),
        ("C4", "Jo", None, "501"),
        ("C5", "Zed", " NULL", ""),
    ]
    df = spark.createDataFrame(rows, "id string, name string, email string, score string")
    assert sorted(r.id for r in contacts.missing_email(df).collect()) == ["C1", "C2", "C4"]
    assert [r.id for r in contacts.by_initial(df, "J").collect()] == ["C4", "C1"]
    assert sorted((r.id, r.score_value) for r in contacts.score_above(df, 500).collect()) == [("C1", 600), ("C4", 501)]
    top = contacts.top_by_email(df, 7).collect()
    assert [r.id for r in top] == ["C3", "C5", "C1", "C4"] and [r.rank for r in top] == [1, 2, 3, 4]


def test_breakdown_skips_unreadable_amounts(spark):
    dims = ("business_type", "retailer_status", "footfall", "market_type", "pay_kind")
    rows = [("a", "s", "f", "m", "p", " 10.5 "), ("a", "s", "f", "m", "q", ""), ("b", "s", "f", "m", "p", "x")]
    df = spark.createDataFrame(rows, ", ".join(f"{d} string" for d in dims) + ", amount string")
    got = {(r.dimension, r.value): (r.total, r.rows) for r in profiling.retailer_breakdown(df).collect()}
    assert got[("business_type", "a")] == (10.5, 2)
    assert got[("business_type", "b")] == (None, 1)
    assert got[("pay_kind", "q")] == (None, 1)
    assert sum(n for (d, _), (_, n) in got.items() if d == "footfall") == 3
