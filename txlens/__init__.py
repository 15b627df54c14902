"""txlens: bank-transaction analytics and rule-based fraud screening on Spark.

The library takes a raw transaction feed and a small core-banking ledger,
measures and cleans the feed's defects, refines it through bronze, silver
and gold layers into a star schema, and offers DataFrame operators for
fraud rules, audits and reports on top.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
