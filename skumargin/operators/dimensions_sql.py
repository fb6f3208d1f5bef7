"""Reference SQL (DuckDB, over the raw sheet views) for the per-SKU dimension
reports: catalog, arrivals, freight choice, stock and quality reports.

Each constant is one report's result stated in SQL from the same cell rules
(``cells_sql``), so the Spark plans can be checked against another engine.
"""

from __future__ import annotations

from skumargin.constants import PLATFORM_FBM, WHITESPACE_CHARS
from skumargin.functions import cells_sql as q
from skumargin.operators.arrivals import CONTAINER_MERGE_SQL
from skumargin.operators.cleanse import SKU_MASTER_LINES_SQL, SKU_MASTER_TABLE_SQL
from skumargin.operators.freight import FREIGHT_LINES_SQL, FREIGHT_TABLE_SQL
from skumargin.operators.inventory import INVENTORY_LINES_SQL, inventory_table_sql

_FACT = q.SALES_FACT_SQL
_INVENTORY = inventory_table_sql(FREIGHT_TABLE_SQL)

_IMAGE_TITLES = (
    "SELECT sku, title, brand FROM (SELECT coalesce({k}, {l}) AS sku, {t} AS title, {b} AS brand, "
    "row_number() OVER (PARTITION BY coalesce({k}, {l}) ORDER BY row_no DESC) AS rn FROM image_sheet) "
    "WHERE sku IS NOT NULL AND rn = 1"
).format(k=q.K("image_sku"), l=q.L("inventory_number"), t=q.T("auction_title"), b=q.T("brand"))

_CTES = (
    "WITH f AS ({fact}), m AS ({master}), i AS ({inv}), p AS ({img}), c AS ({cont}), "
    "u AS (SELECT sku FROM f UNION SELECT sku FROM m UNION SELECT sku FROM i UNION SELECT sku FROM p) "
).format(fact=_FACT, master=SKU_MASTER_TABLE_SQL, inv=_INVENTORY, img=_IMAGE_TITLES, cont=CONTAINER_MERGE_SQL)

SKU_CATALOG_SQL = _CTES + (
    ", k AS (SELECT sku FROM m UNION SELECT sku FROM i UNION SELECT sku FROM p) "
    "SELECT k.sku, CASE WHEN coalesce(p.title, '') <> '' THEN k.sku || ' - ' || p.title ELSE k.sku END AS label, "
    "coalesce(p.title, '') AS title, coalesce(i.main_category, '') AS category "
    "FROM k LEFT JOIN p USING (sku) LEFT JOIN i USING (sku)"
)

FIRST_ARRIVAL_SQL = _CTES + (
    ", e AS (SELECT sku, min(inbound_time) AS earliest FROM c GROUP BY sku), "
    "s AS (SELECT sku FROM u UNION SELECT sku FROM c) "
    "SELECT s.sku, coalesce(m.first_arrival_date, e.earliest) AS first_arrival, "
    "CASE WHEN m.first_arrival_date IS NOT NULL THEN 'master' WHEN e.earliest IS NOT NULL THEN 'container' END AS basis "
    "FROM s LEFT JOIN m USING (sku) LEFT JOIN e USING (sku)"
)

LATEST_ARRIVAL_PENDING_FIRST_SQL = (
    "SELECT sku, bool_or(inbound_time IS NULL) AS has_pending, CASE WHEN bool_or(inbound_time IS NULL) "
    "THEN max(latest_batch_arrival_date) FILTER (WHERE inbound_time IS NULL) ELSE max(inbound_time) END AS latest_arrival "
    "FROM ({}) GROUP BY sku"
).format(CONTAINER_MERGE_SQL)

# Freight choice over the CTEs above (f, i, u); also nested by the price test.
SUGGESTED_FREIGHT_TAIL = (
    "fr AS ({freight}), pp AS (SELECT sku, CAST(sum(postage) AS DOUBLE) / count(*) AS mean_postage FROM f "
    "WHERE postage <> 0 AND platform IS DISTINCT FROM '{fbm}' GROUP BY sku) "
    "SELECT u.sku, coalesce(fr.suggested_freight, i.suggested_freight, pp.mean_postage, 0.0) AS freight, "
    "CASE WHEN fr.suggested_freight IS NOT NULL THEN 'freight' WHEN i.suggested_freight IS NOT NULL THEN 'inventory' "
    "WHEN pp.mean_postage IS NOT NULL THEN 'sales' ELSE 'none' END AS basis "
    "FROM u LEFT JOIN fr USING (sku) LEFT JOIN i USING (sku) LEFT JOIN pp USING (sku)"
).format(freight=FREIGHT_TABLE_SQL, fbm=PLATFORM_FBM)

SUGGESTED_FREIGHT_SQL = _CTES + ", " + SUGGESTED_FREIGHT_TAIL

_GROUP_YEAR = (
    ", g AS (SELECT f.*, coalesce({col}, '-') AS grp FROM f LEFT JOIN ({src}) x USING (sku)) "
    "SELECT grp AS {name}, CAST(year(sale_date) AS INT) AS year, count(DISTINCT sku) AS sku_count, "
    "CAST(sum(sku_qty) AS DOUBLE) AS sku_qty, CAST(sum(sales_amt) AS DOUBLE) AS sales_amt, "
    "CAST(sum(sales_amt + extra_freight - promo_rebate) AS DOUBLE) AS net_sales, CAST(sum(profit_incl_rn) AS DOUBLE) AS profit_incl_rn, "
    "{pm} AS profit_margin, {af} AS ads_fee_pct, {rp} AS return_pct FROM g GROUP BY ALL"
)
_NS = "sum(sales_amt + extra_freight - promo_rebate)"

CATEGORY_PNL_SQL = _CTES + _GROUP_YEAR.format(
    col="x.main_category",
    src="SELECT sku, main_category FROM i",
    name="category",
    pm=q.RATIO("sum(profit_incl_rn)", _NS),
    af=q.RATIO("sum(ads_fee)", _NS),
    rp=q.RATIO("sum(refund_amt + resend_amt)", _NS),
)

TOP_SKUS_BY_PROFIT_SQL = _CTES + (
    ", s AS (SELECT sku, sum(profit_incl_rn) AS p, {ns} AS ns FROM f GROUP BY sku), "
    "r AS (SELECT coalesce(i.main_category, '-') AS category, s.*, row_number() OVER (PARTITION BY coalesce(i.main_category, '-') "
    "ORDER BY s.p DESC, s.sku ASC) AS rank FROM s LEFT JOIN i USING (sku)) "
    "SELECT category, CAST(rank AS INT) AS rank, sku, CAST(p AS DOUBLE) AS profit_incl_rn, CAST(ns AS DOUBLE) AS net_sales, "
    "{pm} AS profit_margin FROM r WHERE rank <= 10"
).format(ns=_NS, pm=q.RATIO("p", "ns"))

INVENTORY_VALUE_BY_CATEGORY_SQL = _CTES + (
    "SELECT coalesce(main_category, '-') AS category, count(*) AS skus, count(*) FILTER (WHERE stock_on_hand > 0) AS stocked_skus, "
    "coalesce(sum(stock_on_hand), 0.0) AS units, coalesce(sum(stock_on_hand * cogs), 0.0) AS stock_value, "
    "coalesce(sum(stock_on_hand) FILTER (WHERE cogs IS NULL), 0.0) AS unvalued_units FROM i GROUP BY ALL"
)

STOCK_COVER_SQL = _CTES + (
    ", d AS (SELECT max(sale_date) AS e FROM f), w AS (SELECT sku, CAST(sum(sku_qty) AS DOUBLE) AS units FROM f, d "
    "WHERE sale_date BETWEEN e - INTERVAL 30 DAY AND e GROUP BY sku) "
    "SELECT i.sku, i.stock_on_hand, coalesce(w.units, 0.0) AS units_31d, coalesce(w.units, 0.0) / 31.0 AS daily_rate, "
    "CASE WHEN i.stock_on_hand IS NOT NULL AND coalesce(w.units, 0.0) / 31.0 > 0 THEN i.stock_on_hand / (coalesce(w.units, 0.0) / 31.0) END AS cover_days "
    "FROM i LEFT JOIN w USING (sku)"
)

DEAD_STOCK_SQL = _CTES + (
    ", d AS (SELECT max(sale_date) AS e FROM f), recent AS (SELECT DISTINCT sku FROM f, d WHERE sku_qty > 0 "
    "AND sale_date BETWEEN e - INTERVAL 89 DAY AND e), ls AS (SELECT sku, max(sale_date) AS last_sale_date FROM f WHERE sku_qty > 0 GROUP BY sku) "
    "SELECT i.sku, i.stock_on_hand, ls.last_sale_date, i.cogs, i.stock_on_hand * i.cogs AS stock_value FROM i "
    "LEFT JOIN ls USING (sku) WHERE i.stock_on_hand > 0 AND i.sku NOT IN (SELECT sku FROM recent)"
)

COGS_DISAGREEMENT_SQL = _CTES + (
    "SELECT i.sku, i.cogs AS inventory_cogs, m.cogs AS master_cogs, i.cogs - m.cogs AS diff FROM i JOIN m USING (sku) "
    "WHERE i.cogs IS NOT NULL AND m.cogs IS NOT NULL AND abs(i.cogs - m.cogs) > 0.005"
)

ORPHAN_SALES_SKUS_SQL = _CTES + (
    ", k AS (SELECT sku FROM m UNION SELECT sku FROM i UNION SELECT sku FROM p) "
    "SELECT sku, count(*) AS sales_rows, CAST({ns} AS DOUBLE) AS net_sales, min(sale_date) AS first_sale, max(sale_date) AS last_sale "
    "FROM f WHERE sku NOT IN (SELECT sku FROM k) GROUP BY sku"
).format(ns=_NS)

SKU_SPELLING_VARIANTS_SQL = (
    "WITH s AS (SELECT {k} AS sku, sku_code AS raw FROM platform_sales WHERE {k} IS NOT NULL) "
    "SELECT sku, count(DISTINCT raw) AS variants, count(*) AS lines, count(*) FILTER (WHERE raw = sku) AS canonical_lines "
    "FROM s GROUP BY sku HAVING count(DISTINCT raw) >= 2"
).format(k=q.K("sku_code"))

ARRIVAL_TO_FIRST_SALE_SQL = (
    "WITH fa AS ({first}), f AS ({fact}), fs AS (SELECT sku, min(sale_date) AS first_sale FROM f GROUP BY sku) "
    "SELECT fa.sku, fa.first_arrival, fs.first_sale, CAST(datediff('day', fa.first_arrival, fs.first_sale) AS INT) AS days_to_first_sale "
    "FROM fa LEFT JOIN fs USING (sku) WHERE fa.first_arrival IS NOT NULL"
).format(first=FIRST_ARRIVAL_SQL, fact=_FACT)

SALES_SINCE_LATEST_ARRIVAL_SQL = (
    "WITH c AS ({cont}), la AS (SELECT sku, coalesce(max(inbound_time), max(latest_batch_arrival_date)) AS latest_arrival "
    "FROM c GROUP BY sku HAVING coalesce(max(inbound_time), max(latest_batch_arrival_date)) IS NOT NULL), f AS ({fact}), "
    "aq AS (SELECT la.sku, sum(c.qty) AS arrived_qty FROM la JOIN c ON c.sku = la.sku AND c.inbound_time = la.latest_arrival GROUP BY la.sku), "
    "s AS (SELECT la.sku, sum(f.sku_qty) AS units, {ns} AS ns FROM la JOIN f ON f.sku = la.sku AND f.sale_date >= la.latest_arrival GROUP BY la.sku) "
    "SELECT la.sku, la.latest_arrival, aq.arrived_qty, coalesce(CAST(s.units AS DOUBLE), 0.0) AS units, "
    "coalesce(CAST(s.ns AS DOUBLE), 0.0) AS net_sales FROM la LEFT JOIN aq USING (sku) LEFT JOIN s USING (sku)"
).format(cont=CONTAINER_MERGE_SQL, fact=_FACT, ns="sum(f.sales_amt + f.extra_freight - f.promo_rebate)")


BRAND_PNL_SQL = _CTES + _GROUP_YEAR.format(
    col="x.brand",
    src="SELECT u.sku, coalesce(nullif(i.brand, ''), p.brand) AS brand FROM u LEFT JOIN i USING (sku) LEFT JOIN p USING (sku)",
    name="brand",
    pm=q.RATIO("sum(profit_incl_rn)", _NS),
    af=q.RATIO("sum(ads_fee)", _NS),
    rp=q.RATIO("sum(refund_amt + resend_amt)", _NS),
)

FREIGHT_VS_ACTUAL_POSTAGE_SQL = (
    "WITH s AS ({sug}), f AS ({fact}), pp AS (SELECT sku, count(*) AS paid_lines, CAST(sum(postage) AS DOUBLE) / count(*) AS mean_postage "
    "FROM f WHERE postage <> 0 AND platform IS DISTINCT FROM '{fbm}' GROUP BY sku) "
    "SELECT s.sku, s.freight AS estimate, coalesce(pp.paid_lines, 0) AS paid_lines, pp.mean_postage, pp.mean_postage - s.freight AS gap "
    "FROM s LEFT JOIN pp USING (sku) WHERE s.basis IN ('freight', 'inventory')"
).format(sug=SUGGESTED_FREIGHT_SQL, fact=_FACT, fbm=PLATFORM_FBM)

LATE_SALES_ROWS_SQL = (
    "WITH f AS ({fact}), s AS (SELECT row_no, sku, sale_date, max(sale_date) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING) AS max_seen_date FROM f) SELECT row_no, sku, sale_date, max_seen_date, "
    "CAST(datediff('day', sale_date, max_seen_date) AS INT) AS days_late FROM s WHERE sale_date < max_seen_date - INTERVAL 7 DAY"
).format(fact=_FACT)

ROLLING_31D_SKU_SALES_SQL = (
    "WITH f AS ({fact}), d AS (SELECT sku, sale_date, sum(sku_qty) AS u, {ns} AS ns FROM f GROUP BY ALL) "
    "SELECT sku, sale_date, CAST(sum(u) OVER w AS DOUBLE) AS units_31d, CAST(sum(ns) OVER w AS DOUBLE) AS net_sales_31d FROM d "
    "WINDOW w AS (PARTITION BY sku ORDER BY sale_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW)"
).format(fact=_FACT, ns=_NS)

SALES_ANOMALIES_SQL = (
    "WITH f AS ({fact}), d AS (SELECT sku, sale_date, sum(sku_qty) AS u FROM f GROUP BY ALL), "
    "w AS (SELECT *, min(sale_date) OVER (PARTITION BY sku) AS first_day, "
    "coalesce(sum(u) OVER b, 0) AS s1, coalesce(sum(u * u) OVER b, 0) AS s2 FROM d "
    "WINDOW b AS (PARTITION BY sku ORDER BY sale_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)), "
    "z AS (SELECT sku, sale_date, CAST(u AS DOUBLE) AS units, CAST(s1 AS DOUBLE) / 28.0 AS baseline_mean, "
    "sqrt(greatest(CAST(s2 * 28 - s1 * s1 AS DOUBLE), 0.0)) / 28.0 AS baseline_sd FROM w WHERE sale_date - INTERVAL 28 DAY >= first_day) "
    "SELECT * FROM z WHERE baseline_sd > 0 AND units > baseline_mean + 3.0 * baseline_sd"
).format(fact=_FACT)

_RAW_SALES_CELLS = (
    "sale_date", "platform_name", "sku_code", "sku_qty", "sales_amt", "extra_freight", "promo_rebate",
    "selling_fee", "ads_fee", "resend_amt", "refund_amt", "profit_incl_rn", "postage",
)

DUPLICATE_SALES_LINES_SQL = (
    "SELECT min(row_no) AS first_row_no, count(*) AS copies, {k} AS sku, {d} AS sale_date FROM platform_sales "
    "GROUP BY {cells} HAVING count(*) >= 2"
).format(
    k=q.K("any_value(sku_code)"),
    d=q.D("any_value(sale_date)"),
    cells=", ".join(_RAW_SALES_CELLS),
)


_URL = "'https?://[^," + WHITESPACE_CHARS + "]+'"


def _first_url(x: str) -> str:
    return "nullif(regexp_extract(coalesce({}, ''), {}, 0), '')".format(x, _URL)


def _url_after(x: str, marker: str) -> str:
    pattern = "'" + marker + "=(https?://[^," + WHITESPACE_CHARS + "]+)'"
    return "nullif(regexp_extract(coalesce({}, ''), {}, 1), '')".format(x, pattern)


_PREFERRED = "coalesce({}, {}, {}, {})".format(
    _first_url("white_bg_image"),
    _url_after("picture_urls", "ITEMIMAGEURL12"),
    _url_after("picture_urls", "ITEMIMAGEURL41"),
    _first_url("picture_urls"),
)
_ALL_URLS = (
    "list_filter(list_concat([{pref}], regexp_extract_all(coalesce(white_bg_image, ''), {u}), "
    "regexp_extract_all(coalesce(picture_urls, ''), {u})), lambda x: x IS NOT NULL)"
).format(pref=_PREFERRED, u=_URL)

PRODUCT_IMAGES_TABLE_SQL = (
    "WITH l AS (SELECT * FROM (SELECT coalesce({k}, {l}) AS sku, row_number() OVER (PARTITION BY coalesce({k}, {l}) "
    "ORDER BY row_no DESC) AS rn, {t} AS title, {b} AS brand, {all} AS urls FROM image_sheet) WHERE sku IS NOT NULL AND rn = 1), "
    "d AS (SELECT sku, title, brand, list_filter(urls, lambda x, i: list_position(urls, x) = i) AS image_urls FROM l) "
    "SELECT sku, title, brand, image_urls[1] AS image_url, image_urls FROM d"
).format(k=q.K("image_sku"), l=q.L("inventory_number"), t=q.T("auction_title"), b=q.T("brand"), all=_ALL_URLS)

SKU_SNAPSHOT_SQL = _CTES + (
    ", pim AS ({images}), e AS (SELECT sku, min(inbound_time) AS earliest, coalesce(max(inbound_time), "
    "max(latest_batch_arrival_date)) AS latest FROM c GROUP BY sku) "
    "SELECT u.sku, coalesce(pim.title, '') AS title, coalesce(pim.image_url, '') AS image_url, "
    "coalesce(pim.image_urls, CAST([] AS VARCHAR[])) AS image_urls, coalesce(nullif(i.grade_level, 0.0), m.grade) AS grade, "
    "i.estimated_months_to_sell, i.daily_average_sales, i.stock_on_hand, coalesce(i.cogs, m.cogs) AS cogs, "
    "coalesce(m.first_arrival_date, e.earliest) AS first_arrival, e.latest AS last_arrival, i.main_category AS category, "
    "i.subcategory, coalesce(nullif(i.brand, ''), pim.brand) AS brand "
    "FROM u LEFT JOIN i USING (sku) LEFT JOIN m USING (sku) LEFT JOIN pim USING (sku) LEFT JOIN e USING (sku)"
).format(images=PRODUCT_IMAGES_TABLE_SQL)


def _versions(lines_sql: str, source: str, values: tuple[str, ...]) -> str:
    v = "row({})".format(", ".join(values))
    return (
        "SELECT '{src}' AS source, sku, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_versions, max(last) AS kept_row_no "
        "FROM (SELECT sku, {v} AS v, count(*) AS n, max(row_no) AS last FROM ({lines}) GROUP BY sku, {v}) "
        "GROUP BY sku HAVING count(*) >= 2"
    ).format(src=source, v=v, lines=lines_sql)


_IMAGE_LINES_SQL = (
    "SELECT coalesce({k}, {l}) AS sku, row_no, {t} AS title, {b} AS brand, {w} AS white_bg_image, {p} AS picture_urls "
    "FROM image_sheet WHERE coalesce({k}, {l}) IS NOT NULL"
).format(k=q.K("image_sku"), l=q.L("inventory_number"), t=q.T("auction_title"), b=q.T("brand"),
         w=q.T("white_bg_image"), p=q.T("picture_urls"))

DIMENSION_CONFLICTS_SQL = " UNION ALL ".join(
    [
        _versions(SKU_MASTER_LINES_SQL, "sku_sheet", ("first_arrival_date", "cogs", "grade")),
        _versions(
            INVENTORY_LINES_SQL,
            "inventory_report",
            ("main_category", "subcategory", "brand", "grade_level", "estimated_months_to_sell",
             "daily_average_sales", "stock_on_hand", "cogs"),
        ),
        _versions(FREIGHT_LINES_SQL, "freight_sheet", ("valid_qty", "avg_actual_freight", "tool_calculation", "suggested_freight")),
        _versions(_IMAGE_LINES_SQL, "image_sheet", ("title", "brand", "white_bg_image", "picture_urls")),
    ]
)

CATALOG_SEARCH_ALL_SQL = (
    "WITH c AS ({catalog}) SELECT CAST(position AS INT) AS position, sku, label, title, category, total FROM ("
    "SELECT row_number() OVER (ORDER BY sku) AS position, *, count(*) OVER () AS total FROM c) WHERE position <= 250"
).format(catalog=SKU_CATALOG_SQL)

HEAVY_HITTER_SKUS_SQL = (
    "WITH f AS ({fact}), c AS (SELECT sku, count(*) AS n FROM f GROUP BY sku) "
    "SELECT sku, CAST(n AS DOUBLE) AS approx_rows, n / (SELECT sum(n) FROM c) AS share FROM c "
    "WHERE n / (SELECT sum(n) FROM c) >= 0.01"
).format(fact=_FACT)
