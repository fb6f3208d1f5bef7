"""The price sheet walk and merge on a hand-written two-header-row sheet."""

from __future__ import annotations

from skumargin.operators import prices

COLUMNS = ["c{:03d}".format(i) for i in range(11)]


def sheet(spark, rows):
    schema = "row_no bigint, " + ", ".join("{} string".format(c) for c in COLUMNS)
    return spark.createDataFrame(rows, schema)


def head_rows():
    dates = [None, None, None, None, None, "2024-05-01", None, "2024-05-01", None, "2024-05-08", "20/5/2024"]
    kinds = ["SKU", "Inventory Number", "Title", "Brand", None, "stock", "price", "stock", "price", "price", "stock"]
    return [(0, *dates), (1, *kinds)]


def test_walk_pairs_and_lone_columns(spark):
    specs = prices.point_specs(sheet(spark, head_rows()))
    assert [(s.label, s.stock_column, s.price_column) for s in specs] == [
        ("1/5/2024 (18)", "c005", "c006"),
        ("1/5/2024 (18)", "c007", "c008"),
        ("8/5/2024 (19)", None, "c009"),
        ("20/5/2024 (21)", "c010", None),
    ]


def test_stock_column_always_takes_the_next_column(spark):
    head = [(0, None, None, None, None, None, "2024-05-01", "2024-05-08", None, None, None, None),
            (1, None, None, None, None, None, "stock", "stock", "price", None, None, None)]
    specs = prices.point_specs(sheet(spark, head))
    assert [(s.label, s.stock_column, s.price_column) for s in specs] == [("1/5/2024 (18)", "c005", None)]


def test_history_merges_labels_and_keeps_last_row(spark):
    head = sheet(spark, head_rows())
    data = sheet(spark, [
        (2, "A-UK", None, None, None, None, "5", "9.99", "6", "10.5", "11", None),
        (3, None, "B_x", None, None, None, None, None, "3", None, None, "bad"),
        (4, " b-uk ", None, None, None, None, "4", None, None, "2", None, "7"),
    ])
    got = sorted(tuple(r) for r in prices.price_history(head, data).collect())
    assert got == [
        ("A-UK", 0, "1/5/2024 (18)", 5.0, 9.99),
        ("A-UK", 1, "8/5/2024 (19)", None, 11.0),
        ("A-UK", 2, "20/5/2024 (21)", None, None),
        ("B-UK", 0, "1/5/2024 (18)", 4.0, 2.0),
        ("B-UK", 1, "8/5/2024 (19)", None, None),
        ("B-UK", 2, "20/5/2024 (21)", 7.0, None),
    ]
    merged_again = prices.merge_points(
        prices.price_history(head, data).withColumnRenamed("sequence", "point_no")
    )
    assert sorted(tuple(r) for r in merged_again.collect()) == got


def test_history_shuffles_rows_of_the_sheet_and_no_points(spark):
    data = sheet(spark, [(2, "A-UK", None, None, None, None, "5", "9.99", "6", "10.5", "11", None)])
    plan = prices.price_history(sheet(spark, head_rows()), data)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "Window" not in plan


def test_moves_compare_adjacent_points_only(spark):
    rows = [("S", 0, "a", 5.0, 10.0), ("S", 1, "b", 4.0, None), ("S", 2, "c", 6.0, 12.0), ("S", 3, "d", 6.0, 11.0)]
    history = spark.createDataFrame(rows, "sku string, sequence int, label string, stock double, price double")
    got = [(r.price_class, r.stock_class) for r in prices.price_moves(history).orderBy("sequence").collect()]
    assert got == [(None, None), (None, None), (None, "good"), ("bad", None)]


def priced_weeks(spark):
    history = spark.createDataFrame(
        [("S", 0, "1/5/2024 (18)", 5.0, 10.0), ("S", 1, "4/5/2024 (18)", None, 12.0), ("S", 2, "soon", 1.0, 9.0), ("T", 0, "1/5/2024 (18)", 1.0, 2.0)],
        "sku string, sequence int, label string, stock double, price double",
    )
    sales = [("S", "2024-04-30", 1), ("S", "2024-05-01", 2), ("S", "2024-05-01", 4), ("S", "2024-05-07", 8), ("S", "2024-05-08", 16), ("S", "2024-05-11", 32), ("U", "2024-05-02", 64)]
    money = "CAST({} AS DECIMAL(30,10)) AS {}"
    fact = spark.createDataFrame(sales, "sku string, d string, n int").selectExpr(
        "sku", "CAST(d AS DATE) AS sale_date", money.format("n", "sku_qty"), money.format("n * 10", "sales_amt"),
        money.format("1", "extra_freight"), money.format("0", "promo_rebate"),
    )
    return history, fact


def test_weeks_that_overlap_each_count_their_own_seven_days(spark):
    history, fact = priced_weeks(spark)
    weekly = prices.weekly_price_vs_sales(history, fact)
    got = sorted((r.sku, r.sequence, str(r.week_start), r.price, r.stock, r.units, r.net_sales) for r in weekly.collect())
    assert got == [
        ("S", 0, "2024-05-01", 10.0, 5.0, 14.0, 143.0),
        ("S", 1, "2024-05-04", 12.0, None, 24.0, 242.0),
        ("T", 0, "2024-05-01", 2.0, 1.0, 0.0, 0.0),
    ]
    lift = prices.price_change_sales_lift(weekly, fact).collect()
    assert [(r.sku, r.old_price, r.new_price, r.units_before, r.units_after) for r in lift] == [("S", 10.0, 12.0, 7.0, 56.0)]


def test_weekly_sales_send_no_table_to_every_machine(spark):
    history, fact = priced_weeks(spark)
    weekly = prices.weekly_price_vs_sales(history, fact)
    for report in (weekly, prices.price_change_sales_lift(weekly, fact)):
        assert "Broadcast" not in report._jdf.queryExecution().executedPlan().toString()


def test_grid_csv_export_gives_same_history(spark, sf001):
    import tempfile

    from pyspark.sql import functions as F

    from skumargin.sources.sheets import read_grid_csv, read_sheet

    head = read_sheet(spark, str(sf001), "price_change_head")
    rows = read_sheet(spark, str(sf001), "price_change")
    columns = sorted(c for c in head.columns if c != "row_no")
    grid = head.unionByName(rows).orderBy("row_no").select(*columns)
    out = tempfile.mkdtemp(prefix="grid-") + "/price_change.csv"
    (grid.coalesce(1).write.option("header", False).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    csv_head, csv_rows = read_grid_csv(spark, out)
    assert sorted(r.row_no for r in csv_head.select("row_no").collect()) == [0, 1]
    expected = prices.price_history(head, rows).collect()
    got = prices.price_history(csv_head, csv_rows).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    assert csv_rows.count() == rows.count()
    assert csv_rows.where(F.col("row_no") < 2).count() == 0
