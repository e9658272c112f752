"""Reports on sales, stores, customers, baskets, stock and returns.

The functions take the shared views from ``plans.sales`` and ``plans.stock``: *lines* are all sale lines, *purchases*
are the lines with a non-null date and a positive quantity, and *readings* are the valid stock readings.
"""
