"""Ready-to-run reports, whole jobs and loads over a folder of extracts.

* ``subscription_reports`` — revenue, the ARR bridge, retention, efficiency,
  cohorts and segments (``Book`` builds one window's book once).
* ``deal_reports`` — current deals, pipeline figures, funnel, aging, rep
  tables, stage history analyses.
* ``ledger_reports`` — GL, classification, statements, close and planning
  reports (``Ledger`` builds the classified account-period sums once).
* ``quality_reports`` — discovery listings and data-quality checks.
* ``jobs`` — whole runs that write their outputs with a manifest.
* ``loads`` — restartable incremental loads of ERP batches and CRM pulls.
* ``calendar`` — the default reporting calendar of the report pack.
* ``*_sql`` — reference SQL used by the tests to check each report.

Every report takes ``(spark, tables_dir)`` plus keyword arguments for its
window, month, as-of time or quota, and returns a DataFrame.
"""
