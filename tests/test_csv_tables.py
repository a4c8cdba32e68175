"""Importing CSV exports with odd fields."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest

from ordersight.sources import csv_tables
from ordersight.sources.tables import SCHEMAS, TABLE_NAMES, EmptyTableError, read_table

#: Made up for the test: everything a comment field may hold.
MESSAGES = ['He said "no", twice', " edge spaces ", "two\nlines", "three\r\n\r\nlines", "ação 👍🏽", ",", '"', "'", "\\",
            '\\"', "null and void", "\ttab", '"quoted", then\n"more"', "#comment"]
VALUES = {"string": "x", "int": "7", "double": "1.5", "timestamp_ntz": "2022-03-04 05:06:07"}


def _export(folder, changes):
    """Every table with one row, or with the rows that ``changes`` gives."""
    os.makedirs(folder, exist_ok=True)
    for name in TABLE_NAMES:
        columns = [f.name for f in SCHEMAS[name].fields][::-1] + ["extra"]
        plain = {f.name: VALUES[f.dataType.simpleString()] for f in SCHEMAS[name].fields} | {"extra": "?"}
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, columns, lineterminator="\n")
            writer.writeheader()
            writer.writerows([plain | row for row in changes.get(name, [{}])])
    return str(folder)


def test_odd_fields_survive(spark, tmp_path):
    reviews = [{"review_id": str(i), "review_comment_message": m} for i, m in enumerate(MESSAGES)]
    report = csv_tables.import_tables(spark, _export(tmp_path / "in", {"order_reviews": reviews}),
                                      str(tmp_path / "out")).collect()
    got = read_table(spark, str(tmp_path / "out"), "order_reviews").collect()
    assert {int(r.review_id): r.review_comment_message for r in got} == dict(enumerate(MESSAGES))
    assert got[0].review_creation_date == dt.datetime(2022, 3, 4, 5, 6, 7)
    found = {(r.table, r.column): tuple(r)[2:] for r in report}
    assert len(found) == sum(len(s.fields) for s in SCHEMAS.values())
    chars = sum(len(m.replace("\r", "").replace("\n", "")) for m in MESSAGES)
    assert found["order_reviews", "review_comment_message"] == (len(MESSAGES), len(MESSAGES), chars, None)
    assert found["order_lines", "price"] == (1, 1, None, 1.5)
    seconds = dt.datetime(2022, 3, 4, 5, 6, 7, tzinfo=dt.UTC).timestamp()
    assert found["shop_orders", "order_approved_at"] == (1, 1, None, seconds)


def test_null_words_and_whole_numbers_with_a_fraction(spark, tmp_path):
    words = [*csv_tables.NULL_WORDS, "None", "NULL ", "12.0"]
    rows = [{"product_id": f"{i}", "product_category_name": w, "product_weight_g": w}
            for i, w in enumerate(words) if w not in ("None", "NULL ")] + [
        {"product_id": f"{i}", "product_category_name": w} for i, w in enumerate(words) if w in ("None", "NULL ")]
    path = _export(tmp_path, {"products": rows})
    got = {int(r.product_id): r for r in
           csv_tables.read_csv_table(spark, f"{path}/products.csv", "products").collect()}
    count = len(csv_tables.NULL_WORDS)
    assert all(got[i].product_category_name is None and got[i].product_weight_g is None for i in range(count))
    assert [got[count + i].product_category_name for i in range(3)] == ["None", "NULL ", "12.0"]
    assert got[count + 2].product_weight_g == 12


def test_later_rows_of_a_lookup_stay_later(spark, tmp_path):
    rows = [{"product_category_name": "a", "product_category_name_english": str(i)} for i in range(40)]
    csv_tables.import_tables(spark, _export(tmp_path / "in", {"category_names": rows}), str(tmp_path / "out"))
    got = read_table(spark, str(tmp_path / "out"), "category_names").orderBy("_file", "_row").collect()
    assert [r.product_category_name_english for r in got] == [str(i) for i in range(40)]


@pytest.mark.parametrize(("table", "row"), [
    ("shop_orders", {"order_approved_at": "2022-13-45 00:00:00"}), ("order_lines", {"price": "cheap"}),
    ("products", {"product_weight_g": "1.5"})])
def test_values_that_cannot_be_read_stop_the_import(spark, tmp_path, table, row):
    path = _export(tmp_path / "in", {table: [{}, row]})
    with pytest.raises(Exception, match=f"{table}.{next(iter(row))} holds no"):
        csv_tables.import_tables(spark, path, str(tmp_path / "out"))


def test_the_first_empty_table_is_named(spark, tmp_path):
    path = _export(tmp_path / "in", {"order_lines": [], "products": []})
    with pytest.raises(EmptyTableError, match="order_lines"):
        csv_tables.import_tables(spark, path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_missing_column_is_named(spark, tmp_path):
    (tmp_path / "merchants.csv").write_text("seller_id,seller_city\n1,x\n")
    with pytest.raises(csv_tables.MissingColumnError, match="seller_zip_code_prefix, seller_state"):
        csv_tables.read_csv_table(spark, str(tmp_path / "merchants.csv"), "merchants")


def test_seconds_of_many_late_times_add_up(spark, tmp_path):
    late = [{"review_answer_timestamp": "9999-12-31 00:00:00"}] * 50
    report = csv_tables.import_tables(spark, _export(tmp_path / "in", {"order_reviews": late}), str(tmp_path / "out"))
    total = report.where("column = 'review_answer_timestamp'").first().total
    assert total == 50 * (dt.datetime(9999, 12, 31) - dt.datetime(1970, 1, 1)).total_seconds()
