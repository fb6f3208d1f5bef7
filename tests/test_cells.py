"""Cell rules on hand-written cells, including padded, junk and edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from skumargin.functions import cells

D = dt.date


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_text_trims_unicode_space(spark):
    got = one_column(spark, [" a ", "\ta ", "　", "", None, "a b"], cells.text)
    assert got == ["a", "a", None, None, None, "a b"]


def test_sku_key(spark):
    got = one_column(spark, ["  kt00000145-uk ", " KT1-UK\t", "", None], cells.sku_key)
    assert got == ["KT00000145-UK", "KT1-UK", None, None]


def test_number_accepts_plain_numbers_only(spark):
    values = ["12.5", " -3 ", "+4", "1e3", ".5", "5.", "NaN", "inf", "Infinity", "1,234.50", "£12.99",
              "#N/A", "#DIV/0!", "TBC", "1d", "1_000", "", None]
    got = one_column(spark, values, lambda c: cells.number(c, 0.0))
    assert got == [12.5, -3.0, 4.0, 1000.0, 0.5, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert one_column(spark, ["x", "7"], cells.number) == [None, 7.0]


def test_large_and_small_numbers_keep_their_value(spark):
    values = ["1234567890123.5", "0.12345678", "1e-7", "123456789012345678", "1e400"]
    assert one_column(spark, values, cells.number) == [1234567890123.5, 0.12345678, 1e-7, 123456789012345678.0, None]
    got = one_column(spark, values[:4], cells.exact_or_zero)
    assert [str(x) for x in got] == ["1234567890123.5000000000", "0.1234567800", "1.000E-7", "123456789012345678.0000000000"]


def test_both_number_readers_follow_one_rule(spark):
    # Full-width digits are no plain number; a pasted tracking number is one, however long.
    values = ["１２", "12345678901234567890", "-1e30", "1e400", " 7\u00a0", "x7"]
    assert one_column(spark, values, cells.number) == [None, 12345678901234567890.0, -1e30, None, 7.0, None]
    exact = one_column(spark, values, cells.exact_or_zero)
    assert exact == [0, 12345678901234567890, -Decimal("99999999999999980000"), 0, 7, 0]


def test_parse_date_orders(spark):
    values = {
        "2024-05-08": D(2024, 5, 8),
        "2024-5-8": D(2024, 5, 8),
        "8/5/2024": D(2024, 5, 8),
        "08/05/2024": D(2024, 5, 8),
        "5/20/2024": D(2024, 5, 20),
        "8/5/24": D(2024, 5, 8),
        "7/8/63": D(2063, 8, 7),
        "7/8/69": D(1969, 8, 7),
        "7/8/99": D(1999, 8, 7),
        "5/20/70": D(1970, 5, 20),
        "2024/5/8": D(2024, 5, 8),
        "2024-05-08 00:00:00": D(2024, 5, 8),
        " 2024-05-08\t": D(2024, 5, 8),
        "45420": None,
        "31/2/2024": None,
        "13/13/2024": None,
        "2024-5-8 10:00": None,
        "n/a": None,
        "": None,
    }
    got = one_column(spark, list(values), cells.parse_date)
    assert dict(zip(values, got)) == values


def test_listing_sku(spark):
    values = {
        "kt00000145_r1": "KT00000145-UK",
        "KT00000145-UK-V2": "KT00000145-UK",
        "KT00000145": "KT00000145-UK",
        "KT00000145.7": "KT00000145D7-UK",
        "ab12-UK-X": "AB12-UK",
        " ab12_x ": "AB12-UK",
        "": None,
        None: None,
    }
    got = one_column(spark, list(values), cells.listing_sku)
    assert dict(zip(values, got)) == values


def test_week_number_starts_on_sunday(spark):
    weeks = {
        D(2022, 1, 1): 1,  # a Saturday: week 1 has one day
        D(2022, 1, 2): 2,
        D(2022, 12, 31): 53,
        D(2023, 1, 1): 1,  # a Sunday
        D(2023, 1, 7): 1,
        D(2023, 1, 8): 2,
        D(2024, 1, 6): 1,  # a leap year that starts on a Monday
        D(2024, 1, 7): 2,
        D(2024, 2, 29): 9,
        D(2024, 7, 4): 27,
        D(2024, 12, 29): 53,
    }
    df = spark.createDataFrame([(d,) for d in weeks], "d date")
    assert {r[0]: r[1] for r in df.select("d", cells.week_number("d")).collect()} == weeks


def test_price_label(spark):
    values = {
        "2024-07-04": "4/7/2024 (27)",
        "4/7/2024": "4/7/2024 (27)",
        "Date(2024,7,4)": "4/7/2024 (27)",
        "date( 2024 , 7 , 4 )": "4/7/2024 (27)",
        "4/7/2024 (27)": "4/7/2024 (27)",
        "Last update": "Last update",
        "  ": None,
        None: None,
    }
    got = one_column(spark, list(values), cells.price_label)
    assert dict(zip(values, got)) == values


def test_image_urls(spark):
    # Invented hosts, made up for the test.
    white = "http://img.test/w1.jpg , http://img.test/w2.jpg"
    pics = "ITEMIMAGEURL1=https://img.test/a.jpg,ITEMIMAGEURL12=https://img.test/b.jpg,https://img.test/a.jpg"
    df = spark.createDataFrame([(white, pics), (None, pics), (None, "ITEMIMAGEURL41=https://img.test/c.jpg"), (None, None)],
                               "w string, p string")
    rows = df.select(cells.preferred_image("w", "p"), cells.image_urls("w", "p")).collect()
    assert rows[0][0] == "http://img.test/w1.jpg"
    assert rows[0][1] == ["http://img.test/w1.jpg", "http://img.test/w2.jpg", "https://img.test/a.jpg", "https://img.test/b.jpg"]
    assert rows[1][0] == "https://img.test/b.jpg"
    assert rows[1][1] == ["https://img.test/b.jpg", "https://img.test/a.jpg"]
    assert rows[2][0] == "https://img.test/c.jpg"
    assert rows[3][0] is None and rows[3][1] == []
