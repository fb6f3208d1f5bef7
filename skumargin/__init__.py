"""skumargin: product-level profitability for a multi-marketplace retailer, on Spark.

Turns raw spreadsheet exports (sales lines by marketplace, product master,
inventory, freight, container arrivals, weekly price sheet, listing images)
into per-SKU profit-and-loss, trend, price, stock and arrival reports for
every product in one job. See ``skumargin.plans.reports`` for the reports and
``skumargin.plans.workbook.Workbook`` for the tables they are built from.
"""

__version__ = "0.1.0"
