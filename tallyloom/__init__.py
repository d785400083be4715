"""tallyloom: finance and revenue analytics as Spark DataFrame jobs.

Billing, general-ledger, budget and CRM extracts go in; recurring-revenue
bridges, retention, cohorts, pipeline reports, financial statements, close
reports and data-quality checks come out.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so one job
covers every customer, account and period of the book.
"""

__version__ = "0.1.0"
