"""Reference SQL (DuckDB dialect) for the subscription reports, used as test oracles.

Each constant computes one report straight from the raw extracts, registered
as views under their table names.  The ARR pairs are built with a full outer
join on the shifted month, a different formulation from the library's, so the
two check each other.  Builders take the window so the prior-year and trailing
reports reuse the same text.
"""

from __future__ import annotations

import datetime as dt

from tallyloom.functions.dates import add_months_py

REVENUE_CTE = """
inv_lines AS (
  SELECT DISTINCT l.txn_id, l.line_id, l.amount, t.entity_id, t.trandate
  FROM erp_transaction_lines l JOIN erp_transactions t ON l.txn_id = t.txn_id
  WHERE l.is_mainline = 'F' AND t.txn_type = 'CustInvc'),
revenue AS (
  SELECT c.customer_id, c.company_name AS customer_name,
         CAST(date_trunc('month', i.trandate) AS DATE) AS month,
         CAST(SUM(COALESCE(i.amount, 0)) AS DECIMAL(38,2)) AS revenue
  FROM inv_lines i JOIN billing_customers c ON c.customer_id = i.entity_id
  GROUP BY c.customer_id, c.company_name, CAST(date_trunc('month', i.trandate) AS DATE)),
firsts AS (
  SELECT entity_id AS customer_id, MIN(trandate) AS first_invoice_date,
         CAST(date_trunc('month', MIN(trandate)) AS DATE) AS first_invoice_month
  FROM erp_transactions WHERE txn_type = 'CustInvc' AND entity_id IS NOT NULL GROUP BY entity_id)"""


def _d(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def movements_cte(start: dt.date, end: dt.date, suffix: str = "") -> str:
    """CTEs arr, pairs, movements{suffix}, months{suffix}, waterfall{suffix} for [start, end)."""
    last = add_months_py(end, -1)
    s = suffix
    return f"""
arr{s} AS (SELECT customer_id, month, revenue * 12 AS arr FROM revenue),
pairs{s} AS (
  SELECT COALESCE(c.customer_id, p.customer_id) AS customer_id,
         COALESCE(c.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS month,
         COALESCE(p.arr, 0) AS prev_arr, COALESCE(c.arr, 0) AS cur_arr
  FROM arr{s} c FULL OUTER JOIN arr{s} p
    ON c.customer_id = p.customer_id AND c.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)),
movements{s} AS (
  SELECT p.customer_id, p.month,
    CAST(prev_arr AS DECIMAL(38,2)) AS prev_arr, CAST(cur_arr AS DECIMAL(38,2)) AS cur_arr,
    CAST(CASE WHEN prev_arr = 0 AND cur_arr > 0 THEN cur_arr ELSE 0 END AS DECIMAL(38,2)) AS new_arr,
    CAST(CASE WHEN prev_arr > 0 AND cur_arr > prev_arr THEN cur_arr - prev_arr ELSE 0 END AS DECIMAL(38,2)) AS expansion_arr,
    CAST(CASE WHEN cur_arr > 0 AND cur_arr < prev_arr THEN prev_arr - cur_arr ELSE 0 END AS DECIMAL(38,2)) AS contraction_arr,
    CAST(CASE WHEN cur_arr = 0 AND prev_arr > 0 THEN prev_arr ELSE 0 END AS DECIMAL(38,2)) AS churn_arr,
    (prev_arr = 0 AND cur_arr > 0) AND COALESCE(f.first_invoice_month < p.month, FALSE) AS is_reactivation
  FROM pairs{s} p LEFT JOIN firsts f ON f.customer_id = p.customer_id
  WHERE p.month >= {_d(start)} AND p.month < {_d(end)} AND (prev_arr <> 0 OR cur_arr <> 0)),
months{s} AS (
  SELECT CAST(g.m AS DATE) AS month FROM generate_series({_d(start)}, {_d(last)}, INTERVAL 1 MONTH) g(m)),
waterfall{s} AS (
  SELECT m.month,
    CAST(COALESCE(SUM(v.prev_arr), 0) AS DECIMAL(38,2)) AS beginning_arr,
    CAST(COALESCE(SUM(v.new_arr), 0) AS DECIMAL(38,2)) AS new_arr,
    CAST(COALESCE(SUM(v.expansion_arr), 0) AS DECIMAL(38,2)) AS expansion_arr,
    CAST(COALESCE(SUM(v.contraction_arr), 0) AS DECIMAL(38,2)) AS contraction_arr,
    CAST(COALESCE(SUM(v.churn_arr), 0) AS DECIMAL(38,2)) AS churned_arr,
    CAST(COALESCE(SUM(v.cur_arr), 0) AS DECIMAL(38,2)) AS ending_arr
  FROM months{s} m LEFT JOIN movements{s} v ON v.month = m.month GROUP BY m.month),
spend{s} AS (
  SELECT CAST(COALESCE(ABS(SUM(COALESCE(amount, 0))), 0) AS DECIMAL(38,2)) AS sm_spend FROM (
    SELECT DISTINCT l.txn_id, l.line_id, l.amount
    FROM erp_transaction_lines l
    JOIN erp_transactions t ON t.txn_id = l.txn_id
    JOIN org_units u ON u.unit_id = l.department_id
    WHERE l.is_mainline = 'F' AND t.txn_type IN ('VendBill', 'Journal', 'ExpRept')
      AND t.trandate >= {_d(start)} AND t.trandate < {_d(end)}
      AND u.kind = 'department' AND lower(u.name) LIKE '%sales%')),
totals{s} AS (
  SELECT
    (SELECT beginning_arr FROM waterfall{s} WHERE month = {_d(start)}) AS beginning_arr,
    (SELECT beginning_arr FROM waterfall{s} WHERE month = {_d(add_months_py(start, 1))}) AS second_beginning,
    SUM(new_arr) AS new_arr, SUM(expansion_arr) AS expansion_arr,
    SUM(contraction_arr) AS contraction_arr, SUM(churned_arr) AS churned_arr,
    (SELECT ending_arr FROM waterfall{s} WHERE month = {_d(last)}) AS ending_arr
  FROM waterfall{s}),
ret{s} AS (
  SELECT CASE WHEN beginning_arr <> 0 THEN beginning_arr ELSE COALESCE(second_beginning, 0) END AS base_arr, *
  FROM totals{s}),
ratios{s} AS (
  SELECT r.*,
    CASE WHEN base_arr = 0 THEN 0.0 ELSE CAST(base_arr - contraction_arr - churned_arr AS DOUBLE) / CAST(base_arr AS DOUBLE) END AS grr,
    CASE WHEN base_arr = 0 THEN 0.0 ELSE CAST(base_arr + expansion_arr - contraction_arr - churned_arr AS DOUBLE) / CAST(base_arr AS DOUBLE) END AS nrr,
    CASE WHEN (SELECT sm_spend FROM spend{s}) = 0 THEN 0.0
         ELSE CAST(ending_arr - beginning_arr AS DOUBLE) / CAST((SELECT sm_spend FROM spend{s}) AS DOUBLE) END AS magic_number,
    CASE WHEN base_arr = 0 THEN 0.0 ELSE CAST(contraction_arr + churned_arr AS DOUBLE) / CAST(base_arr AS DOUBLE) END AS churn_rate,
    (SELECT COUNT(DISTINCT customer_id) FROM movements{s} WHERE new_arr > 0) AS new_customers,
    (SELECT COUNT(*) FROM movements{s} WHERE month = {_d(last)} AND cur_arr > 0) AS active_customers,
    (SELECT CAST(sm_spend AS DOUBLE) FROM spend{s}) AS spend
  FROM ret{s} r),
econ{s} AS (
  SELECT *,
    CASE WHEN churn_rate = 0 THEN 0.0 ELSE CAST(new_arr + expansion_arr AS DOUBLE) * 0.70 / churn_rate END AS ltv,
    CASE WHEN new_customers = 0 THEN 0.0 ELSE spend / new_customers END AS cac,
    CASE WHEN active_customers = 0 THEN 0.0 ELSE CAST(ending_arr AS DOUBLE) / active_customers END AS arpu
  FROM ratios{s}),
econ2{s} AS (
  SELECT *,
    CASE WHEN cac = 0 THEN 0.0 ELSE ltv / cac END AS ltv_cac,
    CASE WHEN arpu = 0 THEN 0.0 ELSE cac / (arpu / 12 * 0.70) END AS payback_months
  FROM econ{s}),
metrics{s} AS (
  SELECT CAST(ending_arr AS DOUBLE) AS ending_arr, CAST(ending_arr AS DOUBLE) / 12 AS mrr,
    CAST(new_arr AS DOUBLE) AS new_arr, CAST(expansion_arr AS DOUBLE) AS expansion_arr,
    grr, nrr, magic_number, ltv_cac, payback_months AS cac_payback FROM econ2{s})"""


REPORT_START, REPORT_END = dt.date(2025, 1, 1), dt.date(2026, 1, 1)
PRIOR_START, PRIOR_END = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
_BOOK = f"WITH {REVENUE_CTE},{movements_cte(REPORT_START, REPORT_END)}"

REVENUE_BY_CUSTOMER_MONTH = f"WITH {REVENUE_CTE} SELECT customer_id, customer_name, month, revenue FROM revenue"

FIRST_INVOICE_DATE = f"WITH {REVENUE_CTE} SELECT customer_id, first_invoice_date, first_invoice_month FROM firsts"

SM_SPEND = f"{_BOOK} SELECT DATE '2025-01-01' AS window_start, DATE '2026-01-01' AS window_end, sm_spend FROM spend"

ARR_MOVEMENTS = f"""{_BOOK}
SELECT customer_id, month, prev_arr, cur_arr, new_arr, expansion_arr, contraction_arr, churn_arr, is_reactivation
FROM movements"""

ARR_WATERFALL = f"{_BOOK} SELECT * FROM waterfall"

ARR_BRIDGE_TOTALS = f"""{_BOOK}
SELECT DATE '2025-01-01' AS window_start, beginning_arr,
  CAST(new_arr AS DECIMAL(38,2)) AS new_arr, CAST(expansion_arr AS DECIMAL(38,2)) AS expansion_arr,
  CAST(contraction_arr AS DECIMAL(38,2)) AS contraction_arr, CAST(churned_arr AS DECIMAL(38,2)) AS churned_arr,
  ending_arr,
  CASE WHEN beginning_arr = 0 THEN 0.0 ELSE CAST(new_arr AS DOUBLE) / CAST(beginning_arr AS DOUBLE) END AS new_share,
  CASE WHEN beginning_arr = 0 THEN 0.0 ELSE CAST(expansion_arr AS DOUBLE) / CAST(beginning_arr AS DOUBLE) END AS expansion_share,
  CASE WHEN beginning_arr = 0 THEN 0.0 ELSE CAST(contraction_arr AS DOUBLE) / CAST(beginning_arr AS DOUBLE) END AS contraction_share,
  CASE WHEN beginning_arr = 0 THEN 0.0 ELSE CAST(churned_arr AS DOUBLE) / CAST(beginning_arr AS DOUBLE) END AS churned_share
FROM totals"""

ARR_IDENTITY_CHECK = f"""{_BOOK},
chk AS (
  SELECT month,
    CAST(ending_arr - (beginning_arr + new_arr + expansion_arr - contraction_arr - churned_arr) AS DECIMAL(38,2)) AS residual,
    CASE WHEN beginning_arr = 0 THEN NULL
         ELSE CAST(beginning_arr - contraction_arr - churned_arr AS DOUBLE) / CAST(beginning_arr AS DOUBLE) END AS month_grr
  FROM waterfall)
SELECT month, residual, month_grr, month_grr > 1 AS grr_above_one,
  residual = 0 AND NOT COALESCE(month_grr > 1, FALSE) AS identity_ok
FROM chk"""

RETENTION = f"{_BOOK} SELECT DATE '2025-01-01' AS window_start, CAST(base_arr AS DECIMAL(38,2)) AS base_arr, grr, nrr FROM ratios"

MAGIC_NUMBER = f"""{_BOOK}
SELECT DATE '2025-01-01' AS window_start, CAST(ending_arr - beginning_arr AS DECIMAL(38,2)) AS net_new_arr,
  (SELECT sm_spend FROM spend) AS spend, magic_number,
  CASE WHEN magic_number < 0.5 THEN 'inefficient' WHEN magic_number < 0.75 THEN 'acceptable'
       WHEN magic_number <= 1.0 THEN 'efficient' ELSE 'highly efficient' END AS band
FROM ratios"""

UNIT_ECONOMICS = f"""{_BOOK}
SELECT DATE '2025-01-01' AS window_start, churn_rate, ltv, new_customers, cac, ltv_cac,
  CASE WHEN ltv_cac < 1 THEN 'losing money' WHEN ltv_cac < 3 THEN 'needs improvement'
       WHEN ltv_cac <= 5 THEN 'healthy' ELSE 'very healthy' END AS ltv_cac_band,
  active_customers, arpu, payback_months
FROM econ2"""

ARPU_BY_SEGMENT = f"""{_BOOK},
active AS (
  SELECT m.customer_id, m.cur_arr AS arr,
    CASE WHEN length(regexp_replace(c.industry, '^\\s+|\\s+$', '', 'g')) > 0 THEN lower(regexp_replace(c.industry, '^\\s+|\\s+$', '', 'g')) END AS industry,
    strftime(CAST(date_trunc('quarter', f.first_invoice_month) AS DATE), '%Y-%m-%d') AS cohort
  FROM movements m
  LEFT JOIN billing_customers c ON c.customer_id = m.customer_id
  LEFT JOIN firsts f ON f.customer_id = m.customer_id
  WHERE m.month = DATE '2025-12-01' AND m.cur_arr > 0),
seg AS (
  SELECT 'industry' AS dimension, industry AS segment, arr FROM active
  UNION ALL
  SELECT 'arr_band', CASE WHEN arr < 10000 THEN 'under 10k' WHEN arr < 50000 THEN '10k-50k'
                          WHEN arr < 100000 THEN '50k-100k' ELSE '100k+' END, arr FROM active
  UNION ALL
  SELECT 'cohort', cohort, arr FROM active)
SELECT dimension, segment, COUNT(*) AS active_customers, CAST(SUM(arr) AS DECIMAL(38,2)) AS arr,
  CAST(SUM(arr) AS DOUBLE) / COUNT(*) AS arpu
FROM seg GROUP BY dimension, segment"""

COHORT_RETENTION = f"""WITH {REVENUE_CTE},
cust AS (
  SELECT customer_id, first_invoice_month AS f, CAST(date_trunc('quarter', first_invoice_month) AS DATE) AS cohort_quarter
  FROM firsts WHERE first_invoice_month <= DATE '2025-12-01'),
ages AS (
  SELECT c.customer_id, c.f, c.cohort_quarter, CAST(a.a AS INTEGER) AS age_months
  FROM cust c, generate_series(0, 240) a(a)
  WHERE CAST(c.f + to_months(CAST(a.a AS INTEGER)) AS DATE) <= DATE '2025-12-01'),
grid AS (
  SELECT g.cohort_quarter, g.age_months, g.customer_id,
    COALESCE(r0.revenue * 12, 0) AS arr_f, COALESCE(ra.revenue * 12, 0) AS arr_a
  FROM ages g
  LEFT JOIN revenue r0 ON r0.customer_id = g.customer_id AND r0.month = g.f
  LEFT JOIN revenue ra ON ra.customer_id = g.customer_id AND ra.month = CAST(g.f + to_months(g.age_months) AS DATE))
SELECT cohort_quarter, age_months, COUNT(*) AS base_customers, COUNT(*) FILTER (WHERE arr_a > 0) AS active_customers,
  CAST(SUM(arr_f) AS DECIMAL(38,2)) AS base_arr, CAST(SUM(arr_a) AS DECIMAL(38,2)) AS retained_arr,
  CASE WHEN SUM(arr_f) = 0 THEN 0.0 ELSE CAST(SUM(arr_a) AS DOUBLE) / CAST(SUM(arr_f) AS DOUBLE) END AS dollar_retention,
  CAST(COUNT(*) FILTER (WHERE arr_a > 0) AS DOUBLE) / COUNT(*) AS logo_retention
FROM grid GROUP BY cohort_quarter, age_months"""

ARR_WATERFALL_BY_SUBSIDIARY = f"""{_BOOK},
smov AS (SELECT c.subsidiary_id, m.* FROM movements m JOIN billing_customers c ON c.customer_id = m.customer_id),
subs AS (SELECT DISTINCT subsidiary_id FROM smov)
SELECT s.subsidiary_id, m.month,
  CAST(COALESCE(SUM(v.prev_arr), 0) AS DECIMAL(38,2)) AS beginning_arr,
  CAST(COALESCE(SUM(v.new_arr), 0) AS DECIMAL(38,2)) AS new_arr,
  CAST(COALESCE(SUM(v.expansion_arr), 0) AS DECIMAL(38,2)) AS expansion_arr,
  CAST(COALESCE(SUM(v.contraction_arr), 0) AS DECIMAL(38,2)) AS contraction_arr,
  CAST(COALESCE(SUM(v.churn_arr), 0) AS DECIMAL(38,2)) AS churned_arr,
  CAST(COALESCE(SUM(v.cur_arr), 0) AS DECIMAL(38,2)) AS ending_arr
FROM subs s CROSS JOIN months m
LEFT JOIN smov v ON v.subsidiary_id = s.subsidiary_id AND v.month = m.month
GROUP BY s.subsidiary_id, m.month"""


def _trailing() -> str:
    parts = []
    ctes = []
    for k in range(12):
        end = add_months_py(REPORT_START, k + 1)
        start = add_months_py(end, -12)
        sfx = f"_{k}"
        ctes.append(movements_cte(start, end, sfx))
        parts.append(
            f"SELECT {_d(add_months_py(end, -1))} AS window_end_month, CAST(base_arr AS DECIMAL(38,2)) AS base_arr, grr, nrr FROM ratios{sfx}"
        )
    return f"WITH {REVENUE_CTE}," + ",".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


TRAILING_RETENTION_BY_MONTH = _trailing()

ARR_DISTRIBUTION_COUNT = f"{_BOOK} SELECT COUNT(*) AS n FROM movements WHERE month = DATE '2025-12-01' AND cur_arr > 0"

ACTIVE_CUSTOMERS_BY_MONTH_EXACT = f"WITH {REVENUE_CTE} SELECT month, COUNT(*) AS approx_customers FROM revenue GROUP BY month"

_NINE = ["ending_arr", "mrr", "new_arr", "expansion_arr", "grr", "nrr", "magic_number", "ltv_cac", "cac_payback"]


def _metric_union(suffix: str, value: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{m}' AS metric, CAST({m} AS DOUBLE) AS {value} FROM metrics{suffix}" for m in _NINE
    )


PERIOD_COMPARISON = f"""WITH {REVENUE_CTE},{movements_cte(REPORT_START, REPORT_END, "_cur")},{movements_cte(PRIOR_START, PRIOR_END, "_old")},
cur AS ({_metric_union("_cur", "current_value")}),
old AS ({_metric_union("_old", "prior_value")})
SELECT cur.metric, current_value, prior_value, current_value - prior_value AS change,
  CASE WHEN current_value - prior_value = 0 THEN 'unchanged'
       WHEN (CASE WHEN cur.metric = 'cac_payback' THEN prior_value - current_value ELSE current_value - prior_value END) > 0
         THEN 'improved' ELSE 'declined' END AS direction
FROM cur JOIN old ON cur.metric = old.metric"""


def saas_summary_sql(velocity_cte: str) -> str:
    """Twelve headline rows: nine from the book and three from a ``velocity`` CTE."""
    return f"""{_BOOK},{velocity_cte},
erp AS ({_metric_union("", "value")})
SELECT metric, value FROM erp
UNION ALL SELECT 'win_rate', win_rate FROM velocity
UNION ALL SELECT 'avg_days_to_close', avg_cycle_days FROM velocity
UNION ALL SELECT 'avg_deal_size', avg_deal_size FROM velocity"""


def _saas_summary() -> str:
    from tallyloom.plans.deal_sql import DEALS_CTE

    return saas_summary_sql(DEALS_CTE)


SAAS_SUMMARY = _saas_summary()


PERIOD_FILTER = """WITH p(period, period_start, period_end) AS (VALUES
  ('TTM', DATE '2025-01-01', DATE '2026-01-01'),
  ('2025-Q4', DATE '2025-10-01', DATE '2026-01-01'),
  ('2025-02', DATE '2025-02-01', DATE '2025-03-01'),
  ('2024-07:2025-06', DATE '2024-07-01', DATE '2025-07-01'))
SELECT DISTINCT p.period, p.period_start, p.period_end, t.txn_id
FROM erp_transactions t JOIN p ON t.trandate >= p.period_start AND t.trandate < p.period_end"""


ARR_WATERFALL_BY_SEGMENT = f"""{_BOOK},
smov AS (
  SELECT CASE WHEN length(regexp_replace(c.industry, '^\\s+|\\s+$', '', 'g')) > 0 THEN lower(regexp_replace(c.industry, '^\\s+|\\s+$', '', 'g')) END AS segment, m.*
  FROM movements m JOIN billing_customers c ON c.customer_id = m.customer_id),
segs AS (SELECT DISTINCT segment FROM smov)
SELECT s.segment, m.month,
  CAST(COALESCE(SUM(v.prev_arr), 0) AS DECIMAL(38,2)) AS beginning_arr,
  CAST(COALESCE(SUM(v.new_arr), 0) AS DECIMAL(38,2)) AS new_arr,
  CAST(COALESCE(SUM(v.expansion_arr), 0) AS DECIMAL(38,2)) AS expansion_arr,
  CAST(COALESCE(SUM(v.contraction_arr), 0) AS DECIMAL(38,2)) AS contraction_arr,
  CAST(COALESCE(SUM(v.churn_arr), 0) AS DECIMAL(38,2)) AS churned_arr,
  CAST(COALESCE(SUM(v.cur_arr), 0) AS DECIMAL(38,2)) AS ending_arr
FROM segs s CROSS JOIN months m
LEFT JOIN smov v ON v.segment IS NOT DISTINCT FROM s.segment AND v.month = m.month
GROUP BY s.segment, m.month"""


def _recurring_cte() -> str:
    """The revenue CTEs with invoice lines limited to accounts of subscription fees."""
    fees = "JOIN ledger_accounts a ON a.account_id = l.account_id WHERE l.is_mainline = 'F'"
    number = "TRY_CAST(substr(regexp_replace(a.account_number, '[^0-9]', '', 'g'), 1, 4) AS INTEGER) BETWEEN 4000 AND 4099"
    name = "NOT regexp_matches(lower(a.account_name), 'usage|overage')"
    return REVENUE_CTE.replace("WHERE l.is_mainline = 'F'", f"{fees} AND {number} AND {name}")


_EVERY_LINE = REVENUE_CTE.replace("inv_lines", "all_lines").replace("revenue AS (", "all_revenue AS (").replace("firsts", "all_firsts")

RECURRING_ARR_BRIDGE = f"""WITH {_recurring_cte()},{_EVERY_LINE},{movements_cte(dt.date(2023, 1, 1), dt.date(2026, 1, 1))},
whole AS (SELECT month, SUM(revenue) * 12 AS all_lines_arr FROM all_revenue GROUP BY month)
SELECT w.*, COALESCE(all_lines_arr, 0) AS all_lines_arr, COALESCE(all_lines_arr, 0) - ending_arr AS excluded_arr
FROM waterfall w LEFT JOIN whole USING (month)"""

RECEIVABLES_AGING = """WITH
invoices AS (
  SELECT t.txn_id, t.entity_id, date_diff('day', t.trandate, DATE '2026-01-15') AS age,
    (SELECT SUM(amount) FROM (SELECT DISTINCT txn_id, line_id, amount FROM erp_transaction_lines WHERE is_mainline = 'T') l
     WHERE l.txn_id = t.txn_id) AS amount
  FROM (SELECT DISTINCT * FROM erp_transactions) t WHERE t.txn_type = 'CustInvc' AND t.status = 'Open'),
sums AS (
  SELECT entity_id, COUNT(*) AS invoice_count, SUM(amount) FILTER (WHERE age <= 30) AS up_to_30,
    SUM(amount) FILTER (WHERE age BETWEEN 31 AND 60) AS days_31_60, SUM(amount) FILTER (WHERE age BETWEEN 61 AND 90) AS days_61_90,
    SUM(amount) FILTER (WHERE age > 90) AS over_90, SUM(amount) AS total, MAX(age) AS oldest_days
  FROM invoices GROUP BY entity_id)
SELECT s.entity_id AS customer_id, c.company_name AS customer_name, invoice_count, COALESCE(up_to_30, 0) AS up_to_30,
  COALESCE(days_31_60, 0) AS days_31_60, COALESCE(days_61_90, 0) AS days_61_90, COALESCE(over_90, 0) AS over_90,
  COALESCE(total, 0) AS total, oldest_days
FROM sums s LEFT JOIN billing_customers c ON c.customer_id = s.entity_id"""
