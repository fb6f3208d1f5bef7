"""Reference SQL (DuckDB, over the raw sheet views) for the price sheet reports.

The column walk over the two header rows is a recursive query over column
positions; data rows are unpivoted and joined to the walked points. Each
constant states one report's result from the same cell rules as the Spark
plans in ``skumargin.operators.prices``.
"""

from __future__ import annotations

from skumargin.constants import DEFAULT_WMS_RATE, DEFAULT_SELLING_COST_RATE
from skumargin.functions import cells_sql as q
from skumargin.operators import dimensions_sql
from skumargin.operators.pnl import PLATFORM_PNL_YEAR_SQL

_DATE_FORMULA = r"(?i)Date\(\s*(\d{4})\s*,\s*(\d{1,2})\s*,\s*(\d{1,2})\s*\)"


def _label(t: str) -> str:
    f = "'" + _DATE_FORMULA + "'"
    ld = (
        "coalesce(CASE WHEN regexp_matches({t}, {f}) THEN CAST(try_strptime(regexp_extract({t}, {f}, 1) || '-' || "
        "regexp_extract({t}, {f}, 2) || '-' || regexp_extract({t}, {f}, 3), '%Y-%m-%d') AS DATE) END, {d})"
    ).format(t=t, f=f, d=q.D_TEXT(t))
    return "CASE WHEN {ld} IS NOT NULL THEN strftime({ld}, '%-d/%-m/%Y') || ' (' || CAST({w} AS VARCHAR) || ')' ELSE {t} END".format(
        ld=ld, w=q.WEEK(ld), t=t
    )


PRICE_POINTS_SQL = (
    "WITH RECURSIVE h AS (SELECT row_no, CAST(substr(col, 2) AS INT) AS idx, cell FROM "
    "(SELECT row_no, COLUMNS('^c[0-9]+$') FROM price_change_head) UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^c[0-9]+$')))), "
    "cols AS (SELECT a.idx, (SELECT {label} FROM h x WHERE x.idx = a.idx AND x.row_no = 0) AS label, "
    "(SELECT lower({kt}) FROM h x WHERE x.idx = a.idx AND x.row_no = 1) AS kind FROM (SELECT DISTINCT idx FROM h) a), "
    "walk(i, n, label, s_idx, p_idx, emit) AS (SELECT 5, 0, CAST(NULL AS VARCHAR), CAST(NULL AS INT), CAST(NULL AS INT), false "
    "UNION ALL SELECT CASE WHEN c.label IS NOT NULL AND c.kind = 'stock' THEN w.i + 2 ELSE w.i + 1 END, "
    "w.n + CASE WHEN c.label IS NOT NULL THEN 1 ELSE 0 END, c.label, "
    "CASE WHEN c.label IS NOT NULL AND c.kind = 'stock' THEN c.idx END, "
    "CASE WHEN c.label IS NOT NULL AND c.kind = 'stock' THEN CASE WHEN nx.kind = 'price' THEN nx.idx END "
    "WHEN c.label IS NOT NULL THEN c.idx END, c.label IS NOT NULL "
    "FROM walk w JOIN cols c ON c.idx = w.i LEFT JOIN cols nx ON nx.idx = w.i + 1), "
    "pts AS (SELECT n - 1 AS point_no, label, s_idx, p_idx FROM walk WHERE emit), "
    "d AS (SELECT * FROM (SELECT coalesce({k}, {l}) AS sku, * FROM price_change) WHERE sku IS NOT NULL), "
    "dl AS (SELECT row_no, CAST(substr(col, 2) AS INT) AS idx, {num} AS v FROM "
    "(SELECT row_no, COLUMNS('^c[0-9]+$') FROM d) UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^c[0-9]+$')))) "
    "SELECT d.row_no, d.sku, CAST(p.point_no AS INT) AS point_no, p.label, s.v AS stock, pr.v AS price FROM d CROSS JOIN pts p "
    "LEFT JOIN dl s ON s.row_no = d.row_no AND s.idx = p.s_idx LEFT JOIN dl pr ON pr.row_no = d.row_no AND pr.idx = p.p_idx"
).format(
    label=_label(q.T("x.cell")),
    kt=q.T("x.cell"),
    k=q.K("c000"),
    l=q.L("c001"),
    num=q.N("cell"),
)

PRICE_HISTORY_SQL = (
    "WITH pp AS ({points}), last AS (SELECT sku, max(row_no) AS row_no FROM pp GROUP BY sku), "
    "m AS (SELECT pp.sku, label, min(point_no) AS first_no, arg_min(stock, point_no) FILTER (WHERE stock IS NOT NULL) AS stock, "
    "arg_min(price, point_no) FILTER (WHERE price IS NOT NULL) AS price FROM pp JOIN last USING (sku, row_no) GROUP BY pp.sku, label) "
    "SELECT sku, CAST(row_number() OVER (PARTITION BY sku ORDER BY first_no) - 1 AS INT) AS sequence, label, stock, price FROM m"
).format(points=PRICE_POINTS_SQL)

PRICE_MOVES_SQL = (
    "WITH h AS ({history}), l AS (SELECT *, lag(price) OVER w AS pp, lag(stock) OVER w AS ps FROM h "
    "WINDOW w AS (PARTITION BY sku ORDER BY sequence)) SELECT sku, sequence, label, stock, price, "
    "CASE WHEN price > pp THEN 'good' WHEN price < pp THEN 'bad' END AS price_class, "
    "CASE WHEN stock > ps THEN 'good' END AS stock_class FROM l"
).format(history=PRICE_HISTORY_SQL)

_CURRENT = dimensions_sql._CTES + (
    ", ph AS ({history}), hp AS (SELECT sku, arg_max(price, sequence) FILTER (WHERE price IS NOT NULL) AS hist_price "
    "FROM ph GROUP BY sku), cp AS (SELECT u.sku, coalesce(i.cogs, m.cogs) AS cogs, hp.hist_price FROM u LEFT JOIN i USING (sku) "
    "LEFT JOIN m USING (sku) LEFT JOIN hp USING (sku)) "
).format(history=PRICE_HISTORY_SQL)

CURRENT_PRICE_SQL = _CURRENT + (
    "SELECT sku, coalesce(hist_price, coalesce(cogs, 0.0) * 1.2) AS current_price, hist_price IS NOT NULL AS from_history FROM cp"
)

_TEST = _CURRENT + (
    ", sf AS (WITH {tail}), t AS (SELECT cp.sku, coalesce(hist_price, coalesce(cogs, 0.0) * 1.2) AS price, "
    "coalesce(cogs, 0.0) AS cogs, coalesce(sf.freight, 0.0) AS freight FROM cp LEFT JOIN sf USING (sku)) "
).format(tail=dimensions_sql.SUGGESTED_FREIGHT_TAIL.replace("{", "{{").replace("}", "}}")).replace("{{", "{").replace("}}", "}")


def _profit(price: str, cogs: str, freight: str, rate: str, wms: str) -> str:
    ex = "({} / 1.2)".format(price)
    return "({ex} - {c} - {f} - {ex} * ({r} + {w}))".format(ex=ex, c=cogs, f=freight, r=rate, w=wms)


def _margin(price: str, profit: str) -> str:
    return "CASE WHEN ({p} / 1.2) <> 0 THEN {pr} / ({p} / 1.2) END".format(p=price, pr=profit)


PRICE_TEST_SQL = _TEST + (
    "SELECT sku, price, cogs, freight, {r} AS selling_cost_rate, {w} AS wms_rate, {profit} AS profit, "
    "{margin} AS margin FROM t"
).format(
    r=DEFAULT_SELLING_COST_RATE,
    w=DEFAULT_WMS_RATE,
    profit=_profit("price", "cogs", "freight", str(DEFAULT_SELLING_COST_RATE), str(DEFAULT_WMS_RATE)),
    margin=_margin("price", _profit("price", "cogs", "freight", str(DEFAULT_SELLING_COST_RATE), str(DEFAULT_WMS_RATE))),
)


def price_scenarios_sql(scenarios) -> str:
    """Reference SQL of ``price_scenarios`` for a given scenario list."""
    def lit(v):
        return "CAST(NULL AS DOUBLE)" if v is None else "CAST({!r} AS DOUBLE)".format(float(v))

    values = ", ".join(
        "('{}', {}, {}, {}, {})".format(s["scenario"], lit(s.get("price")), lit(s.get("cogs")), lit(s.get("freight")), lit(s.get("commission")))
        for s in scenarios
    )
    rate = "CASE WHEN sc.commission IS NULL THEN {d} WHEN sc.commission > 1 THEN sc.commission / 100.0 ELSE sc.commission END".format(
        d=DEFAULT_SELLING_COST_RATE
    )
    return _TEST + (
        ", sc(scenario, price, cogs, freight, commission) AS (VALUES {values}), "
        "a AS (SELECT t.sku, sc.scenario, coalesce(sc.price, t.price) AS price, coalesce(sc.cogs, t.cogs) AS cogs, "
        "coalesce(sc.freight, t.freight) AS freight, {rate} AS selling_cost_rate FROM t CROSS JOIN sc) "
        "SELECT sku, scenario, price, cogs, freight, selling_cost_rate, {profit} AS profit, {margin} AS margin FROM a"
    ).format(
        values=values,
        rate=rate,
        profit=_profit("price", "cogs", "freight", "selling_cost_rate", str(DEFAULT_WMS_RATE)),
        margin=_margin("price", _profit("price", "cogs", "freight", "selling_cost_rate", str(DEFAULT_WMS_RATE))),
    )


_WEEKLY = (
    "WITH ph AS ({history}), f AS ({fact}), wk AS (SELECT sku, sequence, CAST(try_strptime(regexp_extract(label, "
    "'^(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}) \\(\\d+\\)$', 1), '%d/%m/%Y') AS DATE) AS week_start, price, stock FROM ph), "
    "weekly AS (SELECT wk.sku, wk.sequence, wk.week_start, wk.price, wk.stock, coalesce(CAST(sum(f.sku_qty) AS DOUBLE), 0.0) AS units, "
    "coalesce(CAST(sum(f.sales_amt + f.extra_freight - f.promo_rebate) AS DOUBLE), 0.0) AS net_sales FROM wk LEFT JOIN f "
    "ON f.sku = wk.sku AND f.sale_date BETWEEN wk.week_start AND wk.week_start + INTERVAL 6 DAY WHERE wk.week_start IS NOT NULL "
    "GROUP BY ALL) "
).format(history=PRICE_HISTORY_SQL, fact=q.SALES_FACT_SQL)

WEEKLY_PRICE_VS_SALES_SQL = _WEEKLY + "SELECT * FROM weekly"

PRICE_CHANGE_SALES_LIFT_SQL = _WEEKLY + (
    ", ch AS (SELECT sku, sequence, week_start AS change_date, lag(price) OVER (PARTITION BY sku ORDER BY sequence) AS old_price, "
    "price AS new_price FROM weekly WHERE price IS NOT NULL) "
    "SELECT ch.sku, ch.sequence, ch.change_date, ch.old_price, ch.new_price, "
    "coalesce(CAST(sum(f.sku_qty) FILTER (WHERE f.sale_date < ch.change_date) AS DOUBLE), 0.0) AS units_before, "
    "coalesce(CAST(sum(f.sku_qty) FILTER (WHERE f.sale_date >= ch.change_date) AS DOUBLE), 0.0) AS units_after "
    "FROM ch LEFT JOIN f ON f.sku = ch.sku AND f.sale_date BETWEEN ch.change_date - INTERVAL 28 DAY AND ch.change_date + INTERVAL 27 DAY "
    "WHERE ch.old_price IS NOT NULL AND ch.new_price <> ch.old_price GROUP BY ALL"
)

PLATFORM_PRICE_FLOOR_SQL = _TEST + (
    ", y AS ({year}), r AS (SELECT sku, platform, CASE WHEN net_sales > 0 THEN selling_fee_pct + ads_fee_pct + return_pct END AS cost_rate "
    "FROM y WHERE NOT is_total), g AS (SELECT r.sku, r.platform, t.price, t.cogs, t.freight, cost_rate, "
    "CASE WHEN 1 - cost_rate - 0.08 > 0 THEN 1.2 * (t.cogs + t.freight) / (1 - cost_rate - 0.08) END AS floor_price "
    "FROM r LEFT JOIN t USING (sku)) SELECT *, price < floor_price AS below_floor FROM g"
).format(year=PLATFORM_PNL_YEAR_SQL)
