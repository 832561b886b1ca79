"""ledgerlens: Spark DataFrame jobs for data-platform cost forensics, shop marts,
key integrity, a brokerage star schema with indicators, table layout checks,
per-consumer extracts and a de-duplicated content bank.

Every operator is a function from DataFrames to a lazy DataFrame built from
Spark's built-in expressions, so Catalyst prunes columns, pushes filters to
the Parquet scan and plans the shuffles.  Jobs in :mod:`ledgerlens.plans`
read the raw tables from a directory and call the operators.
"""

__version__ = "0.1.0"
