"""Relational building blocks and reports, each a function from DataFrames to a DataFrame.

``pricing`` (line amounts and returns), ``orders``, ``margins``, ``sales``,
``reports``, ``quality``, ``ranking``, ``sampling`` (exact-size seeded samples),
``numbering`` (gap-free sequences), ``quantiles`` (exact per-group percentiles)
and ``joins`` (size-checked broadcast, validated many-to-one join).
"""
