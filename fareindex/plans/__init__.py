"""Query plans: one function per query, taking ``(spark, tables_dir)`` and returning a DataFrame.

Modules group the queries by purpose (reports, indices, serving, anomalies,
forecasts, cleaning and pipeline jobs, feeds, collection, single steps,
streams). Where a query's result can be stated exactly, a DuckDB SQL constant
named ``<QUERY>_SQL`` sits beside its function and the tests compare both.
"""
