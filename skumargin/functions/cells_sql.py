"""The cell rules of ``skumargin.functions.cells`` written as DuckDB SQL text.

The reference SQL of each report is built from these fragments, so a report
can be checked against an independent engine over the same sheet exports.
Each helper takes a SQL expression and returns a SQL expression.
"""

from __future__ import annotations

from skumargin.constants import LARGEST_SUMMAND, VAT_MULTIPLIER, WHITESPACE_CHARS

_WS = "'" + WHITESPACE_CHARS + "'"
_NUMBER_SHAPE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
DEC = "DECIMAL(30,10)"
VAT = "CAST({} AS DOUBLE)".format(VAT_MULTIPLIER)


def T(x: str) -> str:
    """Trimmed text, null when blank."""
    return "nullif(trim({}, {}), '')".format(x, _WS)


def K(x: str) -> str:
    """SKU key: trimmed upper-case text."""
    return "upper({})".format(T(x))


def NDEC(x: str) -> str:
    """Exact decimal of a plain number cell, else null."""
    t = T(x)
    return "CASE WHEN regexp_full_match({t}, {shape}) THEN TRY_CAST({t} AS {dec}) END".format(
        t=t, shape=_NUMBER_SHAPE, dec=DEC
    )


def N(x: str, default: str | None = None) -> str:
    """Number cell as a double, ``default`` (SQL text) when unreadable."""
    t = T(x)
    value = "CASE WHEN regexp_full_match({t}, {shape}) AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END".format(
        t=t, shape=_NUMBER_SHAPE
    )
    return value if default is None else "coalesce({}, {})".format(value, default)


def N0(x: str) -> str:
    """Exact decimal of a measure cell, 0 when unreadable, the largest amount when too large."""
    return "coalesce({e}, CASE WHEN {n} > 0 THEN CAST('{m}' AS {d}) WHEN {n} < 0 THEN CAST('-{m}' AS {d}) END, CAST(0 AS {d}))".format(
        e=NDEC(x), n=N(x), m=LARGEST_SUMMAND, d=DEC
    )


def D_TEXT(t: str) -> str:
    """Date from trimmed text ``t`` (see ``cells.parse_date``)."""
    yy = (
        "(CASE WHEN CAST(regexp_extract({t}, '(\\d{{2}})$', 1) AS INT) >= 69 "
        "THEN 1900 ELSE 2000 END + CAST(regexp_extract({t}, '(\\d{{2}})$', 1) AS INT))"
    ).format(t=t)
    def dm2(group: int) -> str:
        return "regexp_extract(" + t + ", '^(\\d{1,2})/(\\d{1,2})/', " + str(group) + ")"

    first = "split_part({}, ' ', 1)".format(t)
    return (
        "CAST(CASE "
        "WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d') "
        "WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN coalesce(try_strptime({t}, '%d/%m/%Y'), try_strptime({t}, '%m/%d/%Y')) "
        "WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN coalesce("
        "try_strptime({a} || '/' || {b} || '/' || CAST({yy} AS VARCHAR), '%d/%m/%Y'), "
        "try_strptime({b} || '/' || {a} || '/' || CAST({yy} AS VARCHAR), '%d/%m/%Y')) "
        "WHEN regexp_full_match({t}, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') THEN try_strptime({t}, '%Y/%m/%d') "
        "WHEN regexp_full_match({f}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({f}, '%Y-%m-%d') "
        "END AS DATE)"
    ).format(t=t, yy=yy, a=dm2(1), b=dm2(2), f=first)


def D(x: str) -> str:
    """Sheet date cell."""
    return D_TEXT(T(x))


def L(x: str) -> str:
    """SKU named by a listing number."""
    t = "replace({}, '.', 'D')".format(T(x))
    mapped = (
        "CASE WHEN strpos({t}, '-UK') > 0 THEN substr({t}, 1, strpos({t}, '-UK') + 2) "
        "WHEN strpos({t}, '_') > 0 THEN split_part({t}, '_', 1) || '-UK' "
        "ELSE {t} || '-UK' END"
    ).format(t=t)
    return K(mapped)


def WEEK(d: str) -> str:
    """Spreadsheet week number of date ``d``."""
    return "((dayofyear({d}) - 1 + dayofweek(date_trunc('year', {d}))) // 7 + 1)".format(d=d)


def RATIO(num: str, den: str) -> str:
    return "CASE WHEN CAST({d} AS DOUBLE) <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END".format(
        n=num, d=den
    )


def UNIT_PRICE(sales: str, qty: str) -> str:
    return "({}) * {}".format(RATIO(sales, qty), VAT)


# The typed sales fact with exact decimal measures, as a CTE body over the
# raw ``platform_sales`` view.
MEASURES = (
    "sku_qty",
    "sales_amt",
    "extra_freight",
    "promo_rebate",
    "selling_fee",
    "ads_fee",
    "resend_amt",
    "refund_amt",
    "profit_incl_rn",
    "postage",
)

SALES_FACT_SQL = (
    "SELECT row_no, {d} AS sale_date, {p} AS platform, {k} AS sku, {m} FROM platform_sales "
    "WHERE {k} IS NOT NULL AND {d} IS NOT NULL"
).format(
    d=D("sale_date"),
    p=T("platform_name"),
    k=K("sku_code"),
    m=", ".join("{} AS {}".format(N0(c), c) for c in MEASURES),
)
