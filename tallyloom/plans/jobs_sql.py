"""Reference SQL (DuckDB dialect) for what the whole jobs return, used as test oracles."""

from __future__ import annotations

from tallyloom.plans import deal_sql, ledger_sql, quality_sql, subscription_sql

SAAS_METRICS_JOB = subscription_sql.SAAS_SUMMARY

REPORT_SINK = f"""
SELECT 'arr_movements' AS table_name, (SELECT COUNT(*) FROM ({subscription_sql.ARR_MOVEMENTS})) AS row_count
UNION ALL SELECT 'arr_waterfall', (SELECT COUNT(*) FROM ({subscription_sql.ARR_WATERFALL}))
UNION ALL SELECT 'cohort_retention', (SELECT COUNT(*) FROM ({subscription_sql.COHORT_RETENTION}))
UNION ALL SELECT 'saas_summary', (SELECT COUNT(*) FROM ({subscription_sql.SAAS_SUMMARY}))"""

DEAL_REPORT_JOB = f"""WITH {deal_sql.DEALS_CTE},
cov AS (
  SELECT COUNT(*) FILTER (WHERE is_open) AS open_count,
    COALESCE(SUM(amount) FILTER (WHERE is_open), 0) AS open_amount,
    COALESCE(SUM(amount * probability / 100) FILTER (WHERE is_open), 0) AS weighted_amount,
    COALESCE(SUM(amount) FILTER (WHERE is_open AND probability >= 80), 0) AS commit,
    COALESCE(SUM(amount) FILTER (WHERE is_open AND probability >= 50 AND probability < 80), 0) AS best_case,
    COALESCE(SUM(amount) FILTER (WHERE is_open AND probability < 50), 0) AS pipeline_category,
    COALESCE(SUM(amount) FILTER (WHERE is_won), 0) AS closed_won_value
  FROM deals)
SELECT 'total_pipeline' AS metric, CAST(open_amount AS DOUBLE) AS value FROM cov
UNION ALL SELECT 'weighted_pipeline', CAST(weighted_amount AS DOUBLE) FROM cov
UNION ALL SELECT 'open_deal_count', CAST(open_count AS DOUBLE) FROM cov
UNION ALL SELECT 'coverage', CAST(open_amount AS DOUBLE) / 25000000.0 FROM cov
UNION ALL SELECT 'quota', 25000000.0
UNION ALL SELECT 'win_rate', win_rate FROM velocity
UNION ALL SELECT 'avg_cycle_days', avg_cycle_days FROM velocity
UNION ALL SELECT 'avg_deal_size', avg_deal_size FROM velocity
UNION ALL SELECT 'velocity', CASE WHEN avg_cycle_days > 0 THEN open_count * win_rate * avg_deal_size / avg_cycle_days ELSE 0.0 END FROM velocity
UNION ALL SELECT 'commit', CAST(commit AS DOUBLE) FROM cov
UNION ALL SELECT 'best_case', CAST(best_case AS DOUBLE) FROM cov
UNION ALL SELECT 'pipeline_category', CAST(pipeline_category AS DOUBLE) FROM cov
UNION ALL SELECT 'closed_won_value', CAST(closed_won_value AS DOUBLE) FROM cov"""

FINANCIAL_STATEMENTS_JOB = f"""
SELECT 'income' AS statement, section, line_item, month, amount FROM ({ledger_sql.INCOME_STATEMENT})
UNION ALL
SELECT 'balance', section, line_item, month, balance FROM ({ledger_sql.BALANCE_SHEET})
UNION ALL
SELECT 'cash', 'Cash Flow', line_item, month, amount FROM (
  UNPIVOT ({ledger_sql.CASH_FLOW}) ON operating, investing, financing, unmapped, net_change INTO NAME line_item VALUE amount)"""

MONTH_CLOSE_JOB = ledger_sql.MATERIAL_VARIANCES
ERP_DISCOVERY_JOB = quality_sql.TRANSACTION_TYPE_PROFILE
CRM_DISCOVERY_JOB = deal_sql.DEAL_STAGE_DIM

# The upserted table equals the typed current deals.
CRM_DEAL_UPSERT = f"WITH {deal_sql.DEALS_CTE} SELECT * EXCLUDE (is_open, is_lost) FROM deals"

# Balances over distinct ledger lines, every period included.
LEDGER_BALANCE_STREAM = """
SELECT account_id, posting_period_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS net, COUNT(*) AS line_count
FROM (SELECT DISTINCT * FROM ledger_lines) GROUP BY account_id, posting_period_id"""

DEAL_STATE_STREAM = (
    f"WITH {deal_sql.DEALS_CTE} SELECT deal_id, fetched_at, amount, stage_id, owner_id, probability, "
    "modified_at, is_closed, is_won FROM deals"
)
