import os
import re

import pytest

from tradelens.functions.columns import field_count
from tradelens.sources.delimited import Field, Layout, classify, ingest_export


@pytest.mark.parametrize(
    "line,n",
    [
        ("a,b,c", 3), ("a,,c", 3), ("a,b,,", 2), ('"a","b",""', 3), ('"a","b,c","d"', 4), (",,,", 0), ("", 1),
        (",,店", 3), ("a,b,-", 3), ("a,, ", 3), (",", 0), (" ", 1),
    ],
)
def test_field_count(spark, line, n):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(field_count("value")).first()[0] == n


@pytest.mark.parametrize("line,n", [("a|b|c", 3), ("a||c||", 3), ("|", 0), ("a,b", 1)])
def test_field_count_of_a_separator_with_a_meaning_in_patterns(spark, line, n):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(field_count("value", "|")).first()[0] == n


LAYOUT = Layout(
    fields=(Field("id", 0, "bigint"), Field("name", 1, "string"), Field("qty", 2, "int", 0)),
    header_token="IDCOL",
    exact_width=3,
)


def test_width_comes_from_the_split_that_gives_the_fields(spark):
    lines = spark.createDataFrame([("1,a,2",)], "value string")
    plan = re.sub(r"#\d+L?", "", classify(lines, LAYOUT)._jdf.queryExecution().optimizedPlan().toString())
    assert "size(split(value, ,, -1)" in plan


def _write(scratch, name, text):
    path = os.path.join(scratch, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_ingest_classifies_every_line(spark, scratch):
    # Made-up export: a header, a repeated header mid-file, a data line that contains the header token,
    # an uncastable number, short lines (a trailing empty field does not count), an empty number and non-ASCII text.
    text = "\n".join(
        [
            "IDCOL,NAME,QTY",
            '1,"烟酒店",5',
            '2,plain,""',
            "8,trailing,",
            "IDCOL,NAME,QTY",
            "3,has IDCOL inside,1",
            "x4,bad id,2",
            "5,short",
            '6,"quoted, comma",7',
            "7,last,9",
        ]
    )
    result = ingest_export(spark, _write(scratch, "export", text), LAYOUT, os.path.join(scratch, "out"))
    rows = sorted(tuple(r) for r in result.table(spark).collect())
    assert rows == [(1, "烟酒店", 5), (2, "plain", 0), (7, "last", 9)]
    counts = {r.status: r.lines for r in result.counts(spark).collect()}
    assert counts == {"raw": 10, "kept": 3, "header": 3, "uncastable": 1, "width": 3}
    assert result.table(spark).columns == ["id", "name", "qty"]
    reasons = sorted((r.reason, r.fields) for r in result.rejects(spark).collect())
    assert ("uncastable", 3) in reasons and ("width", 2) in reasons and ("width", 4) in reasons


def test_bad_numbers_can_read_as_null(spark):
    layout = Layout(fields=(Field("id", 0, "bigint"), Field("t", 1, "bigint", None, "null")), header_token="H")
    df = spark.createDataFrame([("1,abc",), ("2,",), ("3,-7",), ("H,H",)], "value string")
    got = sorted(tuple(r) for r in classify(df, layout).where("status = 'kept'").select("id", "t").collect())
    assert got == [(1, None), (2, None), (3, -7)]


def test_clean_text_removes_quotes_and_trims(spark):
    from tradelens.functions.columns import clean_text

    df = spark.createDataFrame([(' "a b" ',), ('""',), (None,)], "v string")
    assert [r[0] for r in df.select(clean_text("v")).collect()] == ["a b", "", None]


def test_export_layouts_are_consistent():
    from tradelens.sources import layouts
    from tradelens.sources.delimited import Layout

    found = [v for v in vars(layouts).values() if isinstance(v, Layout)]
    assert len(found) == 8
    for layout in found:
        names = [f.name for f in layout.fields]
        positions = [f.position for f in layout.fields]
        assert len(set(names)) == len(names) and len(set(positions)) == len(positions)
        if layout.exact_width is not None:
            assert max(positions) < layout.exact_width
        assert all(f.dtype in ("string", "int", "bigint", "double") for f in layout.fields)
    assert [f.name for f in layouts.RETAILER_EXPORT.fields] == list(layouts.RETAILER_COLUMNS)


def test_vendor_texts_keep_their_quotes(spark, scratch):
    from tradelens.plans.ingest import ingest_vendor_items

    # Made-up offers; the texts stand bare in this export, so a quote in them is part of the text.
    blank = ",x" * 11
    text = f'VENDORID,a,b,c\n7,70,V"9 {blank},2024-01-02 ,x\n"8","80",{blank},,x\n9,90,V1\n'
    found = ingest_vendor_items(spark, _write(scratch, "vendors", text), os.path.join(scratch, "out"))
    assert sorted(map(tuple, found.table(spark).collect())) == [(7, 70, 'V"9 ', "2024-01-02 "), (8, 80, "", "")]
    assert {r.status: r.lines for r in found.counts(spark).collect()} == {"raw": 4, "header": 1, "width": 1, "kept": 2}


def test_retail_exports_become_typed_tables(spark, scratch):
    from tradelens.plans.ingest import ingest_retail

    # Made-up sales, stock counts and retailer orders with empty fields and numbers that don't parse.
    sales = "SALE_ID,a,b\n5,x,x,20240102030405 ,100001,2.0,,7.5, 利丰店\nn/a,x,x,,,two,1,1e2,\n"
    stock = "L,ITEM,QTY,DAY,TIME,COM_NAME\nL1,100001,-1,20240102,03:04:05,利丰店 \nL2,,x,,,\n"
    retailers = "p,o,n,卷烟编码\n" + ",".join(
        ["202401", "11", "郊县", "200001", "明月", "44.1", "C1", " ", "路1号", "超市", "正常", "现金", "中", "城网"]
        + ["7", "", "6.5", "三类", "11mg", "-", "0930"]
    )
    paths = [_write(scratch, name, text) for name, text in (("a", sales), ("b", stock), ("c", retailers))]
    found = {name: res.table(spark).collect() for name, res in ingest_retail(spark, *paths, f"{scratch}/out").items()}
    assert sorted(map(tuple, found["sales"]), key=repr) == [
        (5, "20240102030405 ", "100001", 2.0, None, 7.5, " 利丰店"), (None, "", "", None, 1.0, 100.0, "")
    ]
    assert sorted(map(tuple, found["stock"])) == [
        ("L1", 100001, -1, 20240102, "03:04:05", "利丰店 "), ("L2", None, None, None, "", "")
    ]
    (row,) = found["retailers"]
    assert (row.wholesale_price, row.needed, row.approved, row.ordered, row.amount) == (44.1, 7.0, None, 6.5, None)
    assert (row.org_name, row.customer_name, row.period, row.minute) == ("郊县", " ", "202401", "0930")
