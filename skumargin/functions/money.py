"""Profit-and-loss arithmetic as Column expressions.

Sums are taken over exact decimals and turned into doubles only at the end;
every ratio divides doubles and is null when its denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skumargin.constants import (
    DEFAULT_SELLING_COST_RATE,
    DEFAULT_WMS_RATE,
    FREIGHT_MIN_VALID_QTY,
    SUM_DECIMAL,
    VAT_MULTIPLIER,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dsum(c: Column | str) -> Column:
    """Exact sum of a decimal measure; 0 over no rows."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast(SUM_DECIMAL))


def net_sales(sales_amt: Column | str, extra_freight: Column | str, promo_rebate: Column | str) -> Column:
    """Net sales: gross sales plus freight charged, less promotional rebates."""
    return _col(sales_amt) + _col(extra_freight) - _col(promo_rebate)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as doubles; null when the denominator is 0 or null."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den)


def unit_price(sales_amt: Column | str, sku_qty: Column | str) -> Column:
    """VAT-inclusive price per unit from gross sales; null when no units."""
    return ratio(sales_amt, sku_qty) * F.lit(VAT_MULTIPLIER)


def freight_rule(suggested: Column | str, valid_qty: Column | str, avg_actual: Column | str,
                 calculator: Column | str) -> Column:
    """Freight per unit: manual suggestion, else the measured average when it rests on
    more than five shipments, else the calculator's estimate."""
    trusted_average = (F.coalesce(_col(valid_qty), F.lit(0.0)) > FREIGHT_MIN_VALID_QTY) & _col(avg_actual).isNotNull()
    return F.coalesce(_col(suggested), F.when(trusted_average, _col(avg_actual)).otherwise(_col(calculator)))


def percent_input(c: Column | str, default: float = DEFAULT_SELLING_COST_RATE) -> Column:
    """A rate typed either as a fraction (0.25) or as a percentage (25)."""
    c = _col(c).cast("double")
    return F.when(c.isNull(), F.lit(default)).when(c > 1, c / 100.0).otherwise(c)


def price_test_profit(price: Column | str, cogs: Column | str, freight: Column | str,
                      selling_cost_rate: Column | str | float = DEFAULT_SELLING_COST_RATE,
                      wms_rate: Column | str | float = DEFAULT_WMS_RATE) -> Column:
    """Profit per unit at a VAT-inclusive price after cost, freight, selling and WMS costs."""
    rate_sell = F.lit(selling_cost_rate) if isinstance(selling_cost_rate, float) else _col(selling_cost_rate)
    rate_wms = F.lit(wms_rate) if isinstance(wms_rate, float) else _col(wms_rate)
    ex_vat = _col(price) / F.lit(VAT_MULTIPLIER)
    return ex_vat - _col(cogs) - _col(freight) - ex_vat * (rate_sell + rate_wms)


def price_test_margin(price: Column | str, profit: Column | str) -> Column:
    """Profit as a share of the ex-VAT price; null at a price of 0."""
    ex_vat = _col(price) / F.lit(VAT_MULTIPLIER)
    return F.when(ex_vat != 0, _col(profit) / ex_vat)
