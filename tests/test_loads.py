"""CSV exports in several files, and reports that read loaded tables only."""

from __future__ import annotations

import tempfile
from skumargin.plans import reports
from skumargin.plans.workbook import Workbook
from skumargin.session import PART_BYTES, SHUFFLE_BYTES, read_in_small_parts
from skumargin.sources.sheets import read_csv_sheet, read_grid_csv


def write(folder: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        with open("{}/{}".format(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_lines_are_numbered_over_files_however_they_are_cut(spark):
    # Made-up export: a byte order mark, bilingual headers in two orders, a cell with a line break, a file without lines.
    folder = write(tempfile.mkdtemp(prefix="csv-"), {
        "b.csv": 'cogs/成本,sku/编码\n"3,5",A\n4,C\n',
        "a.csv": '﻿sku/编码,cogs/成本,grade\n"A ""x""\nline",1,2\nB,2,\n' + "".join("B{},7,\n".format(i) for i in range(500)),
        "c.csv": "sku/编码,cogs/成本\n",
        "d.csv": "",
    })
    got = [tuple(r) for r in read_csv_sheet(spark, folder).select("row_no", "sku", "cogs", "grade").orderBy("row_no").collect()]
    assert got[0] == (0, 'A "x"\nline', "1", "2") and got[1] == (1, "B", "2", None)
    assert got[2:502] == [(i + 2, "B{}".format(i), "7", None) for i in range(500)]
    assert got[502:] == [(502, "A", "3,5", None), (503, "C", "4", None)]


def test_numbering_lines_shuffles_none(spark):
    folder = write(tempfile.mkdtemp(prefix="csv-"), {"a.csv": "sku\nA\n", "b.csv": "sku\nB\n"})
    small = spark.newSession()
    small.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" not in read_csv_sheet(small, folder)._jdf.queryExecution().executedPlan().toString()


def test_sheets_are_read_in_small_parts_unless_a_size_is_set(spark):
    free, fixed = spark.newSession(), spark.newSession()
    fixed.conf.set(PART_BYTES, "1m")
    Workbook(free, "unused")
    read_in_small_parts(fixed)
    assert (free.conf.get(PART_BYTES), fixed.conf.get(PART_BYTES)) == ("16m", "1m")


def test_shuffles_are_read_in_small_parts_unless_a_size_is_set(spark):
    free, fixed = spark.newSession(), spark.newSession()
    fixed.conf.set(SHUFFLE_BYTES, "1m")
    read_in_small_parts(free)
    read_in_small_parts(fixed)
    assert (free.conf.get(SHUFFLE_BYTES), fixed.conf.get(SHUFFLE_BYTES)) == ("16m", "1m")


def test_grid_opens_with_its_header_rows(spark):
    folder = write(tempfile.mkdtemp(prefix="grid-"), {"2.csv": "K2,n2,7\n", "1.csv": ",,1/1/2024\nSKU,No,price\nK1,n1,5\n"})
    head, rows = read_grid_csv(spark, folder)
    assert [tuple(r) for r in head.orderBy("row_no").collect()] == [(0, None, None, "1/1/2024"), (1, "SKU", "No", "price")]
    assert [tuple(r) for r in rows.orderBy("row_no").collect()] == [(2, "K1", "n1", "5"), (3, "K2", "n2", "7")]


def scanned_rows(df) -> int:
    """Rows that the scans of a finished query read."""
    df.collect()
    left, total = [df._jdf.queryExecution().executedPlan()], 0
    while left:
        node = left.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            left.append(node.executedPlan())
        elif node.getClass().getSimpleName().endswith("QueryStageExec"):
            left.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        children = node.children()
        left += [children.apply(i) for i in range(children.size())]
    return total
