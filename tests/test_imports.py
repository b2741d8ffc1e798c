"""What the exports hold before a run: unreadable numbers and references that lead nowhere."""

from __future__ import annotations

from conftest import data_dir
from pluvia import jobs
from pluvia.sources.tables import read_csv_table


def test_only_whole_numbers_are_read_as_such(spark, scratch):
    # Made-up cells; the last is beyond what a double holds exactly.
    values = {"3": 3, "3.0": 3, "3.7": None, "x": None, "": None, "-2": -2, "9007199254740993": 9007199254740993}
    with open(f"{scratch}/products.csv", "w", encoding="utf-8") as f:
        f.write("product_id,product_category_name,product_weight_g\n" + "".join(f"p{i},c,{v}\n" for i, v in enumerate(values)))
    got = read_csv_table(spark, f"{scratch}/products.csv", "products").orderBy("product_id").collect()
    assert [r.product_weight_g for r in got] == list(values.values())


def test_unmatched_rows_are_written_with_their_link(spark, scratch):
    counts = {r.link: r.unmatched_count for r in jobs.export_link_audit(spark, data_dir("sf0.01"), f"{scratch}/lost").collect()}
    assert sum(counts.values()) > 0
    for link, n in counts.items():
        rows = spark.read.schema("link string, row string").parquet(f"{scratch}/lost/{link}")
        assert rows.count() == n and rows.where(rows.link != link).count() == 0
