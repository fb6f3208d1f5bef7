"""Business constants shared by every report.

The values in this module are part of the result definitions: changing one
changes the numbers the reports produce.
"""

from __future__ import annotations

# UK VAT multiplier applied to ex-VAT amounts to get shelf prices.
VAT_MULTIPLIER = 1.2

# Default what-if rates: share of the ex-VAT price lost to marketplace selling
# costs, and to warehouse (WMS) handling.
DEFAULT_SELLING_COST_RATE = 0.25
DEFAULT_WMS_RATE = 0.08

# Marketplace names that are special-cased in freight estimates. Postage on
# Amazon fulfilled orders (FBA) is not paid by the business, so the import-time
# freight metrics leave it out; the pricing fallback leaves out the merchant
# fulfilled channel (FBM) instead.
PLATFORM_FBA = "Amazon(UK) FBA"
PLATFORM_FBM = "Amazon(UK) FBM"

# Label of the per-SKU total row in platform profit-and-loss tables, and the
# label given to sales lines that carry no platform.
GRAND_TOTAL_LABEL = "Grand Total"
NO_PLATFORM_LABEL = "-"

# Dashboard periods.
PERIOD_RECENT = "recent"
PERIOD_YEAR = "year"
PERIOD_LIFETIME = "lifetime"
PERIODS = (PERIOD_RECENT, PERIOD_YEAR, PERIOD_LIFETIME)

# The trailing window of the "recent" period: the as-of date and the 30 days
# before it (31 dates).
RECENT_DAYS_BACK = 30

# Number of latest months with sales that the monthly trend keeps per SKU.
TREND_MONTHS = 18

# A SKU's freight average is trusted once it rests on more than this many
# shipments.
FREIGHT_MIN_VALID_QTY = 5

# Container status that marks a shipment as arrived, compared trimmed and in
# lower case.
ARRIVED_STATUS = "Arrived"

# Source tags of container rows: lines of the workbook's container report, and
# lines of the live arrival sheet (the sheet's own tab name, kept as the data
# team knows it).
SOURCE_WORKBOOK = "workbook"
SOURCE_ARRIVAL_SHEET = "库存到货"
# Stand-in invoice numbers used in the container merge key when a line has no
# invoice, so lines from the two sources never collide on a null invoice.
NULL_INVOICE_WORKBOOK = "workbook"
NULL_INVOICE_ARRIVAL = "arrival_sheet"

# Catalog search returns at most this many matches.
CATALOG_SEARCH_LIMIT = 250

# Every character Python's str.isspace() accepts: the sheet cells are trimmed
# of exactly these (tab, no-break space and the other Unicode spaces).
WHITESPACE_CHARS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# Decimal type used for exact money and unit sums: twenty digits before the
# point and ten after it, with room for the sums of a hundred million of the
# largest amounts. A larger cell counts as the largest amount.
SUM_DECIMAL = "decimal(30,10)"
LARGEST_SUMMAND = "99999999999999983616"

# Sales measure columns, in sheet order.
SALES_MEASURES = (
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

# The nine measures summed in platform profit and loss (postage is not).
PNL_MEASURES = SALES_MEASURES[:-1]
