import os

import pytest

from tests.oracle import assert_same_rows
from tradelens.plans import exports
from tradelens.session import read_table
from tradelens.sources.csv_files import write_delimited


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exports_read_back_unchanged(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same_rows(exports.order_csv_export(spark, root), root, exports.ORDER_CSV_EXPORT_SQL, digits=17)
    assert_same_rows(exports.contacts_csv_export(spark, root), root, exports.CONTACTS_CSV_EXPORT_SQL)


def test_export_refuses_existing_and_input_folders(spark, small, scratch):
    df = read_table(spark, small, "contacts")
    out = os.path.join(scratch, "out")
    write_delimited(df, out)
    with pytest.raises(Exception):
        write_delimited(df, out)
    write_delimited(df, out, overwrite=True)
    with pytest.raises(ValueError):
        write_delimited(df, small)
    df.write.parquet(os.path.join(scratch, "copy.parquet"))
    with pytest.raises(ValueError):
        write_delimited(read_table(spark, scratch, "copy"), f"file://{scratch}/copy.parquet", overwrite=True)


def test_text_values_survive(spark, scratch):
    # Made-up contact rows with an empty email, the text NULL, a one-space name and a null.
    rows = [("a", ""), (" ", "NULL"), ("c", None), ('d,"e"', "x|y")]
    rows += [("two\nlines", "\r\n"), ("\\n", "\\\\\n"), ("\\N", "end\\")]
    df = spark.createDataFrame(rows, "contact_name string, email string")
    got = exports.export_table(spark, df, os.path.join(scratch, "c"), sep="|")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_generic_reader_schema_listing_and_text_lines(spark, small, scratch):
    from tradelens.sources.generic import describe_schema, read_by_options, write_text_lines

    df = read_by_options(spark, "parquet", os.path.join(small, "contacts.parquet"))
    names = [(r.name, r.type) for r in describe_schema(spark, df).orderBy("position").collect()]
    assert names == [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    out = os.path.join(scratch, "lines")
    write_text_lines(df, ["id", "score"], out)
    lines = read_by_options(spark, "text", out).collect()
    assert len(lines) == df.count() and all("," in r.value for r in lines)


def test_empty_fields_of_foreign_files_are_empty_text(spark, scratch):
    from tradelens.sources.csv_files import read_delimited

    # Made-up rows as another program would write them: bare and quoted empty fields, and numbers that don't parse.
    with open(os.path.join(scratch, "foreign.csv"), "w") as file:
        file.write('id,name,email,day\n1,,"",2024-02-03\n,\\N," x ",\nx2,"a,""b""",\\N,\\N\n')
    schema = spark.createDataFrame([], "id int, name string, email string, day date").schema
    got = [(r.id, r.name, r.email, str(r.day)) for r in read_delimited(spark, scratch, schema).collect()]
    assert got == [(1, "", "", "2024-02-03"), (None, None, " x ", "None"), (None, 'a,"b"', None, "None")]
