"""DataFrame-in, DataFrame-out operators: cleansing, P&L, prices, arrivals, catalog."""
