"""DataFrame transformations.

An argument named ``sales`` is a daily sales table with one row per SKU and date, built from raw
rows by ``panel.sku_series`` and ``panel.distinct_days``. Each SKU's row count is bounded by the
date range, so windows partitioned by SKU are safe even for high-volume SKUs. Logs (orders, updates,
forecasts, stock counts, policies) are unbounded per SKU, so operators accept them raw and reduce
them by partial aggregation or range slicing.
"""
