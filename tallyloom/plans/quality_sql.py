"""Reference SQL (DuckDB dialect) for the discovery and data-quality reports, used as test oracles."""

from __future__ import annotations

from tallyloom.plans.subscription_sql import REVENUE_CTE, REPORT_END, REPORT_START, movements_cte

CHART_OF_ACCOUNTS = """
SELECT account_id, account_number, account_name, account_type, general_rate,
  COALESCE(upper(is_inactive) = 'T', FALSE) AS is_inactive, parent_id, description
FROM ledger_accounts ORDER BY account_number ASC NULLS LAST, account_id"""

DIMENSION_CATALOG = """
SELECT kind, unit_id AS id, name, parent_id, COALESCE(upper(is_inactive) = 'T', FALSE) AS is_inactive,
  CASE WHEN kind = 'subsidiary' THEN country END AS country
FROM org_units ORDER BY kind, name, id"""

DIMENSION_HIERARCHY = """WITH RECURSIVE
tree(unit_id, root_id, depth, path) AS (
  SELECT unit_id, unit_id, 0, CAST(unit_id AS VARCHAR) FROM org_units
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT unit_id FROM org_units)
  UNION ALL
  SELECT u.unit_id, t.root_id, t.depth + 1, t.path || '>' || CAST(u.unit_id AS VARCHAR)
  FROM org_units u JOIN tree t ON u.parent_id = t.unit_id WHERE t.depth < 1000)
SELECT u.unit_id, u.kind, t.root_id, CAST(t.depth AS INTEGER) AS depth, t.path,
  u.parent_id IS NOT NULL AND u.parent_id NOT IN (SELECT unit_id FROM org_units) AS parent_missing
FROM org_units u LEFT JOIN tree t ON t.unit_id = u.unit_id"""

TRANSACTION_TYPE_PROFILE = """
SELECT txn_type, COUNT(*) AS record_count, MIN(trandate) AS earliest_date, MAX(trandate) AS latest_date
FROM (SELECT DISTINCT * FROM erp_transactions) GROUP BY txn_type ORDER BY record_count DESC, txn_type"""


def _counts(name: str, ids: str) -> str:
    return (
        f"SELECT '{name}' AS object_name, (SELECT COUNT(*) FROM {name}) AS row_count, "
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT {ids} FROM {name})) AS distinct_ids"
    )


RECORD_COUNTS = "\nUNION ALL\n".join(
    _counts(n, ids)
    for n, ids in [
        ("ledger_accounts", "account_id"), ("posting_periods", "period_id"), ("org_units", "unit_id"),
        ("billing_customers", "customer_id"), ("erp_transactions", "txn_id"),
        ("erp_transaction_lines", "txn_id, line_id"), ("ledger_lines", "txn_id, line_id"),
        ("budget_lines", "budget_id"), ("crm_deals", "id"), ("crm_deal_history", "id"),
        ("crm_pipelines", "pipeline_id"), ("crm_owners", "id"),
    ]
)

_FIELDS = [
    "dealname", "amount", "dealstage", "pipeline", "closedate", "createdate", "hs_lastmodifieddate",
    "hubspot_owner_id", "hs_deal_stage_probability", "hs_is_closed", "hs_is_closed_won", "erp_customer_id",
]

FIELD_COMPLETENESS = """WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM crm_deals) WHERE rn = 1),
e AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, COUNT(*) AS n, COUNT(*) FILTER (WHERE {f} IS NULL OR length(regexp_replace({f}, '\\s', '', 'g')) = 0) AS empty FROM latest"
    for f in _FIELDS
) + """)
SELECT field, n - empty AS populated, empty, CASE WHEN n = 0 THEN 0.0 ELSE empty / n END AS empty_share,
  CASE WHEN n = 0 THEN FALSE ELSE empty / n > 0.5 END AS mostly_empty
FROM e"""


def _reconciliation() -> str:
    from tallyloom.plans.deal_sql import DEALS_CTE

    return f"""WITH {REVENUE_CTE},{DEALS_CTE},
erp AS (SELECT customer_id, SUM(revenue) AS amount FROM revenue
        WHERE month >= DATE '2025-01-01' AND month < DATE '2026-01-01' GROUP BY customer_id),
crm AS (SELECT erp_customer_id AS customer_id, SUM(amount) AS amount FROM deals
        WHERE is_won AND erp_customer_id IS NOT NULL
          AND CAST(closed_at AS DATE) >= DATE '2025-01-01' AND CAST(closed_at AS DATE) < DATE '2026-01-01'
        GROUP BY erp_customer_id),
j AS (
  SELECT COALESCE(e.customer_id, c.customer_id) AS customer_id,
    CAST(COALESCE(e.amount, 0) AS DECIMAL(38,2)) AS erp_amount, CAST(COALESCE(c.amount, 0) AS DECIMAL(38,2)) AS crm_amount
  FROM erp e FULL OUTER JOIN crm c ON c.customer_id = e.customer_id),
g AS (
  SELECT *, CAST(erp_amount - crm_amount AS DECIMAL(38,2)) AS gap,
    CASE WHEN erp_amount = 0 THEN NULL ELSE CAST(erp_amount - crm_amount AS DOUBLE) / CAST(erp_amount AS DOUBLE) END AS gap_share
  FROM j)
SELECT *, COALESCE((gap_share IS NULL AND crm_amount <> 0) OR abs(gap_share) > 0.10, FALSE) AS flagged, 'ERP' AS authoritative
FROM g"""


CROSS_SYSTEM_RECONCILIATION = _reconciliation()

CONTROL_TOTALS = f"""WITH {REVENUE_CTE},{movements_cte(REPORT_START, REPORT_END)},
c AS (
  SELECT 'invoice_lines_to_revenue' AS check_name,
    (SELECT CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(38,2)) FROM inv_lines WHERE entity_id IN (SELECT customer_id FROM billing_customers)) AS expected,
    (SELECT CAST(SUM(revenue) AS DECIMAL(38,2)) FROM revenue) AS actual
  UNION ALL
  SELECT 'revenue_to_arr',
    (SELECT CAST(COALESCE(SUM(revenue * 12), 0) AS DECIMAL(38,2)) FROM revenue WHERE month = DATE '2025-12-01'),
    (SELECT ending_arr FROM waterfall WHERE month = DATE '2025-12-01')
  UNION ALL
  SELECT 'ledger_net', CAST(0 AS DECIMAL(38,2)),
    (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) FROM (SELECT DISTINCT * FROM ledger_lines)))
SELECT *, COALESCE(expected = actual, FALSE) AS ok FROM c"""

UNBALANCED_TRANSACTIONS = """WITH
l AS (SELECT txn_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS net, COUNT(*) AS line_count
      FROM (SELECT DISTINCT * FROM ledger_lines) GROUP BY txn_id),
h AS (SELECT DISTINCT txn_id FROM erp_transactions),
j AS (
  SELECT COALESCE(l.txn_id, h.txn_id) AS txn_id,
    CASE WHEN h.txn_id IS NULL THEN 'no_header' WHEN l.txn_id IS NULL THEN 'no_lines'
         WHEN l.net <> 0 THEN 'unbalanced' END AS problem,
    COALESCE(l.net, 0) AS net, COALESCE(l.line_count, 0) AS line_count
  FROM l FULL OUTER JOIN h ON h.txn_id = l.txn_id)
SELECT * FROM j WHERE problem IS NOT NULL"""

INVOICE_LEDGER_TIEOUT = """WITH
inv AS (SELECT DISTINCT txn_id FROM erp_transactions WHERE txn_type = 'CustInvc'),
tl AS (SELECT DISTINCT * FROM erp_transaction_lines),
ll AS (SELECT DISTINCT * FROM ledger_lines),
x AS (
  SELECT i.txn_id,
    CAST(COALESCE((SELECT SUM(COALESCE(amount, 0)) FROM tl WHERE tl.txn_id = i.txn_id AND upper(tl.is_mainline) = 'T'), 0) AS DECIMAL(38,2)) AS header_total,
    CAST(COALESCE((SELECT SUM(COALESCE(amount, 0)) FROM tl WHERE tl.txn_id = i.txn_id AND upper(tl.is_mainline) <> 'T'), 0) AS DECIMAL(38,2)) AS detail_total,
    CAST(COALESCE((SELECT SUM(ll.amount) FROM ll JOIN ledger_accounts a ON a.account_id = ll.account_id
       WHERE ll.txn_id = i.txn_id AND a.account_type = 'AcctRec'), 0) AS DECIMAL(38,2)) AS receivable
  FROM inv i)
SELECT * FROM x WHERE NOT (header_total = detail_total AND detail_total = receivable)"""

DUPLICATE_ROW_REPORT = """WITH
hm AS (SELECT DISTINCT txn_id, CAST(date_trunc('month', trandate) AS DATE) AS month FROM erp_transactions),
t AS (SELECT 'erp_transactions' AS table_name, CAST(date_trunc('month', trandate) AS DATE) AS month,
        COUNT(*) AS row_count, (SELECT 0) AS z FROM erp_transactions GROUP BY 2),
td AS (SELECT CAST(date_trunc('month', trandate) AS DATE) AS month, COUNT(*) AS distinct_rows
       FROM (SELECT DISTINCT * FROM erp_transactions) GROUP BY 1),
el AS (SELECT hm.month, COUNT(*) AS row_count FROM erp_transaction_lines l LEFT JOIN hm ON hm.txn_id = l.txn_id GROUP BY 1),
eld AS (SELECT hm.month, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM erp_transaction_lines) l
        LEFT JOIN hm ON hm.txn_id = l.txn_id GROUP BY 1),
ll AS (SELECT hm.month, COUNT(*) AS row_count FROM ledger_lines l LEFT JOIN hm ON hm.txn_id = l.txn_id GROUP BY 1),
lld AS (SELECT hm.month, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ledger_lines) l
        LEFT JOIN hm ON hm.txn_id = l.txn_id GROUP BY 1),
cd AS (SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS month, COUNT(*) AS row_count FROM crm_deals GROUP BY 1),
cdd AS (SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS month, COUNT(*) AS distinct_rows
        FROM (SELECT DISTINCT * FROM crm_deals) GROUP BY 1)
SELECT 'erp_transactions' AS table_name, t.month, t.row_count, td.distinct_rows, t.row_count - td.distinct_rows AS repeats
FROM t JOIN td ON td.month = t.month
UNION ALL
SELECT 'erp_transaction_lines', el.month, el.row_count, eld.distinct_rows, el.row_count - eld.distinct_rows
FROM el JOIN eld ON eld.month IS NOT DISTINCT FROM el.month
UNION ALL
SELECT 'ledger_lines', ll.month, ll.row_count, lld.distinct_rows, ll.row_count - lld.distinct_rows
FROM ll JOIN lld ON lld.month IS NOT DISTINCT FROM ll.month
UNION ALL
SELECT 'crm_deals', cd.month, cd.row_count, cdd.distinct_rows, cd.row_count - cdd.distinct_rows
FROM cd JOIN cdd ON cdd.month = cd.month"""
