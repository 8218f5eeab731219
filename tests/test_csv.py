"""Writing landed rows as CSV and reading them back."""

import pytest

from salesmart.sources.raw import read_back_csv, read_raw_csv, write_raw_csv
from salesmart.schemas import RAW_CSV

# Made-up values for the test, chosen to need quoting, padding and escapes.
TRICKY = [
    ("1", "2024-01-05", "Ann, Ltd", "  NORTH ", "Pen \"Pro\"", "Office", " 10 ", "\t2"),
    ("2", "2024-01-06", "Bo\nSecond line", "south", "Desk", "Home", "100", ""),
    ("3", None, "Çeşme Dağ", "\tEast", "Lamp", None, "25.00", "NA"),
    ("", "x", "#hash", "-", ",", "\"", "'", " "),
]


def test_round_trip_keeps_text_exactly(spark, scratch_dir):
    df = spark.createDataFrame(TRICKY, RAW_CSV).repartition(3)
    write_raw_csv(df, scratch_dir + "/out")
    back = read_back_csv(spark, scratch_dir + "/out")

    def expect(v):
        return None if v in (None, "") else v

    want = sorted((tuple(expect(v) for v in r) for r in TRICKY), key=str)
    assert sorted(map(tuple, back.collect()), key=str) == want


def test_reading_csv_gives_line_positions(spark, tmp_path):
    lines = ["order_id,order_date,customer_name,region,product_name,category,unit_price,quantity"]
    lines += [f"{i},2024-01-01,C{i},North,P,Cat,10,1" for i in range(1, 301)]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = read_raw_csv(spark, str(tmp_path / "a.csv")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((int(r["order_id"]), r["src_line"]) for r in rows) == [(i, i + 1) for i in range(1, 301)]
    assert {r["src_file"] for r in rows} == {"a.csv"}


def test_header_only_file_gives_no_rows(spark, tmp_path):
    (tmp_path / "h.csv").write_text(
        "order_id,order_date,customer_name,region,product_name,category,unit_price,quantity\n", encoding="utf-8"
    )
    assert read_raw_csv(spark, str(tmp_path / "h.csv")).count() == 0


def test_columns_bind_by_header_name(spark, tmp_path):
    # Made-up rows with columns in another order, an extra column and padding.
    text = (
        "quantity,extra,order_id,unit_price,region,customer_name,order_date,product_name,category\n"
        '2,x,7," 10 ",\tnorth ,"Ann ""A"" Ltd",2024-01-05,Pen,Office\n'
    )
    (tmp_path / "r.csv").write_text(text, encoding="utf-8")
    row = read_raw_csv(spark, str(tmp_path / "r.csv")).first()
    assert (row["order_id"], row["quantity"], row["unit_price"], row["region"], row["customer_name"]) == (
        "7", "2", " 10 ", "\tnorth ", 'Ann "A" Ltd')
    assert row["src_line"] == 2


def test_each_file_has_its_own_header(spark, tmp_path):
    # Made-up rows: the second file has its columns in another order and one more, the third lacks one; a name has a line break.
    names = "order_id,order_date,customer_name,region,product_name,category,unit_price,quantity".split(",")
    row = '7,2024-01-01,"Ann\nLtd",North,Pen,Office,10,3'.split(",")
    for file, order in (("a.csv", range(8)), ("b.csv", range(7, -1, -1)), ("c.csv", range(7))):
        more = ["extra"] if file == "b.csv" else []
        text = "\n".join(",".join([x[i] for i in order] + more) for x in (names, row, row))
        (tmp_path / file).write_text(text + "\n", encoding="utf-8")
    got = read_raw_csv(spark, str(tmp_path / "*.csv"), multi_line=True).orderBy("src_file", "src_line").collect()
    want = ("7", "2024-01-01", "Ann\nLtd", "North", "Pen", "Office", "10")
    assert [(*tuple(r)[:8], r["src_file"], r["src_line"]) for r in got] == [
        (*want, None if file == "c.csv" else "3", file, line) for file in ("a.csv", "b.csv", "c.csv") for line in (2, 3)
    ]
