"""Reference SQL (DuckDB dialect) for the statement and close reports, used as test oracles.

Balances here are computed with range joins over the account-period sums
(every period on or before the month) rather than the library's opening
figure plus running window, and the account hierarchy with a recursive CTE
rather than pointer jumping.
"""

from __future__ import annotations

import datetime as dt

from tallyloom.functions.dates import add_months_py
from tallyloom.operators.ledger import INCOME_SECTIONS, STATEMENT_RULES


def _rules_values() -> str:
    rows = []
    for i, (section, item, low, high) in enumerate(STATEMENT_RULES):
        statement = "income" if section in INCOME_SECTIONS else "balance"
        rows.append(f"({i}, '{statement}', '{section}', '{item}', {low}, {high})")
    return ",\n    ".join(rows)


def _n(c: str) -> str:
    digits = f"regexp_replace(COALESCE({c}, ''), '[^0-9]', '', 'g')"
    return f"CASE WHEN length({digits}) > 0 THEN CAST(substr({digits}, 1, 4) AS INTEGER) END"


LEDGER_CTE = f"""
rules(priority, statement, section, line_item, low, high) AS (VALUES
    {_rules_values()}),
periods_m AS (
  SELECT period_id, period_name, start_date AS period_start FROM posting_periods
  WHERE upper(is_adjust) <> 'T' AND upper(is_quarter) <> 'T' AND upper(is_year) <> 'T'),
gl_lines AS (
  SELECT DISTINCT txn_id, line_id, account_id, posting_period_id, amount, department_id FROM ledger_lines
  WHERE txn_id IN (SELECT txn_id FROM erp_transactions)),
gl AS (
  SELECT a.account_id, a.account_number, a.account_name, a.account_type, p.period_id, p.period_name, p.period_start,
    CAST(SUM(g.amount) AS DECIMAL(38,2)) AS amount, COUNT(*) AS line_count
  FROM gl_lines g JOIN ledger_accounts a ON a.account_id = g.account_id JOIN periods_m p ON p.period_id = g.posting_period_id
  GROUP BY a.account_id, a.account_number, a.account_name, a.account_type, p.period_id, p.period_name, p.period_start),
classes AS (
  SELECT a.account_id, a.account_number, a.account_name,
    COALESCE(r.statement, 'unmapped') AS statement, COALESCE(r.section, 'Unmapped') AS section,
    COALESCE(r.line_item, a.account_name) AS line_item
  FROM (SELECT *, {_n('account_number')} AS n FROM ledger_accounts) a
  LEFT JOIN rules r ON a.n BETWEEN r.low AND r.high),
cgl AS (SELECT g.*, c.statement, c.section, c.line_item FROM gl g JOIN classes c ON c.account_id = g.account_id)"""


def _d(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def _months(name: str, start: dt.date, end: dt.date) -> str:
    return (
        f"{name} AS (SELECT CAST(g.m AS DATE) AS month FROM "
        f"generate_series({_d(start)}, {_d(add_months_py(end, -1))}, INTERVAL 1 MONTH) g(m))"
    )


def _income(name: str, start: dt.date, end: dt.date) -> str:
    return f"""
{name}_rows AS (
  SELECT * FROM cgl WHERE statement = 'income' AND period_start >= {_d(start)} AND period_start < {_d(end)}),
{_months(name + '_months', start, end)},
{name} AS (
  SELECT l.section, l.line_item, m.month,
    CAST(COALESCE(CASE WHEN l.section = 'Revenue' THEN -SUM(r.amount) ELSE SUM(r.amount) END, 0) AS DECIMAL(38,2)) AS amount
  FROM (SELECT DISTINCT section, line_item FROM {name}_rows) l CROSS JOIN {name}_months m
  LEFT JOIN {name}_rows r ON r.section = l.section AND r.line_item = l.line_item AND r.period_start = m.month
  GROUP BY l.section, l.line_item, m.month)"""


Y_START, Y_END = dt.date(2025, 1, 1), dt.date(2026, 1, 1)
P_START, P_END = dt.date(2024, 1, 1), dt.date(2025, 1, 1)

_ADDBACK = """CASE WHEN statement <> 'income' THEN NULL
  WHEN lower(account_name) LIKE '%depreciation%' OR lower(account_name) LIKE '%depr%' THEN 'depreciation'
  WHEN lower(account_name) LIKE '%amortization%' OR lower(account_name) LIKE '%amort%' THEN 'amortization'
  WHEN lower(account_name) LIKE '%stock comp%' OR lower(account_name) LIKE '%sbc%' OR lower(account_name) LIKE '%stock-based%' THEN 'stock_comp'
END"""

STATEMENTS_CTE = f"""{LEDGER_CTE},
{_months('months', Y_START, Y_END)},
ladder0 AS (
  SELECT m.month,
    COALESCE(SUM(c.amount) FILTER (WHERE c.section = 'Revenue'), 0) AS s_rev,
    COALESCE(SUM(c.amount) FILTER (WHERE c.section = 'Cost of Revenue'), 0) AS s_cogs,
    COALESCE(SUM(c.amount) FILTER (WHERE c.section IN ('Sales & Marketing', 'Research & Development', 'General & Administrative')), 0) AS s_opex,
    COALESCE(SUM(c.amount) FILTER (WHERE c.section = 'Other Income/Expense'), 0) AS s_other,
    COALESCE(SUM(c.amount) FILTER (WHERE c.section = 'Income Tax'), 0) AS s_tax
  FROM months m LEFT JOIN cgl c ON c.period_start = m.month AND c.statement = 'income'
  GROUP BY m.month),
ladder AS (
  SELECT month,
    CAST(-s_rev AS DECIMAL(38,2)) AS revenue, CAST(s_cogs AS DECIMAL(38,2)) AS cogs,
    CAST(-s_rev - s_cogs AS DECIMAL(38,2)) AS gross_margin,
    CASE WHEN s_rev = 0 THEN 0.0 ELSE CAST(-s_rev - s_cogs AS DOUBLE) / CAST(-s_rev AS DOUBLE) END AS gross_margin_pct,
    CAST(s_opex AS DECIMAL(38,2)) AS opex,
    CAST(-s_rev - s_cogs - s_opex AS DECIMAL(38,2)) AS ebit,
    CAST(-s_other AS DECIMAL(38,2)) AS other_income,
    CAST(-s_rev - s_cogs - s_opex - s_other AS DECIMAL(38,2)) AS ebt,
    CAST(s_tax AS DECIMAL(38,2)) AS tax,
    CAST(-s_rev - s_cogs - s_opex - s_other - s_tax AS DECIMAL(38,2)) AS net_income
  FROM ladder0),
tagged AS (SELECT *, {_ADDBACK} AS addback FROM cgl),
ebitda AS (
  SELECT l.month, l.net_income,
    CAST(COALESCE(SUM(t.amount) FILTER (WHERE t.addback = 'depreciation'), 0) AS DECIMAL(38,2)) AS depreciation,
    CAST(COALESCE(SUM(t.amount) FILTER (WHERE t.addback = 'amortization'), 0) AS DECIMAL(38,2)) AS amortization,
    CAST(COALESCE(SUM(t.amount) FILTER (WHERE t.addback = 'stock_comp'), 0) AS DECIMAL(38,2)) AS stock_comp,
    CAST(COALESCE(SUM(t.amount) FILTER (WHERE t.statement = 'income' AND t.line_item IN ('Interest Expense', 'Interest Income')), 0) AS DECIMAL(38,2)) AS interest,
    l.tax
  FROM ladder l LEFT JOIN tagged t ON t.period_start = l.month
  GROUP BY l.month, l.net_income, l.tax),
bs_lines AS (SELECT DISTINCT section, line_item FROM cgl WHERE statement = 'balance' AND period_start <= DATE '2025-12-01'),
bsheet AS (
  SELECT CAST(CASE l.section WHEN 'Current Assets' THEN 1 WHEN 'Fixed Assets' THEN 2 WHEN 'Long-Term Assets' THEN 3
      WHEN 'Current Liabilities' THEN 4 WHEN 'Long-Term Liabilities' THEN 5 WHEN 'Equity' THEN 6 END AS INTEGER) AS section_order,
    l.section, l.line_item, m.month,
    CAST(COALESCE(SUM(c.amount) FILTER (WHERE c.period_start = m.month), 0) AS DECIMAL(38,2)) AS activity,
    CAST(COALESCE(SUM(c.amount), 0) AS DECIMAL(38,2)) AS balance
  FROM bs_lines l CROSS JOIN months m
  LEFT JOIN cgl c ON c.statement = 'balance' AND c.section = l.section AND c.line_item = l.line_item AND c.period_start <= m.month
  GROUP BY l.section, l.line_item, m.month)"""

_S = f"WITH {STATEMENTS_CTE}"

GL_BY_ACCOUNT_PERIOD = f"WITH {LEDGER_CTE} SELECT * EXCLUDE (line_count) FROM gl"

ACCOUNT_CLASSIFY = f"WITH {LEDGER_CTE} SELECT * FROM classes"

UNMAPPED_ACCOUNTS = f"""WITH {LEDGER_CTE}
SELECT g.account_id, g.account_number, g.account_name, SUM(line_count) AS ledger_lines,
  COUNT(DISTINCT period_id) AS periods, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount
FROM gl g JOIN classes c ON c.account_id = g.account_id WHERE c.statement = 'unmapped'
GROUP BY g.account_id, g.account_number, g.account_name"""

INCOME_STATEMENT = f"WITH {LEDGER_CTE},{_income('income', Y_START, Y_END)} SELECT * FROM income"

STATEMENT_SUBTOTALS = f"""WITH {LEDGER_CTE},{_income('income', Y_START, Y_END)},
sec AS (SELECT section, month, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount FROM income GROUP BY section, month)
SELECT CAST(CASE section WHEN 'Revenue' THEN 1 WHEN 'Cost of Revenue' THEN 2 WHEN 'Sales & Marketing' THEN 3
    WHEN 'Research & Development' THEN 4 WHEN 'General & Administrative' THEN 5 WHEN 'Other Income/Expense' THEN 6
    WHEN 'Income Tax' THEN 7 END AS INTEGER) AS section_order,
  section, month, amount,
  CAST(SUM(amount) OVER (PARTITION BY section ORDER BY month) AS DECIMAL(38,2)) AS ytd,
  CAST(SUM(amount) OVER (PARTITION BY section) AS DECIMAL(38,2)) AS period_total
FROM sec"""

PROFIT_LADDER = f"{_S} SELECT * FROM ladder"

EBITDA_RECONCILIATION = f"""{_S}
SELECT month, net_income, depreciation, amortization, stock_comp, interest, tax,
  CAST(net_income + depreciation + amortization + stock_comp + interest + tax AS DECIMAL(38,2)) AS ebitda
FROM ebitda"""

BALANCE_SHEET = f"{_S} SELECT * FROM bsheet"

BALANCE_CHECK = f"""{_S},
closing AS (
  SELECT m.month,
    COALESCE(SUM(c.amount) FILTER (WHERE c.statement = 'balance' AND c.section IN ('Current Assets', 'Fixed Assets', 'Long-Term Assets')), 0) AS a,
    COALESCE(SUM(c.amount) FILTER (WHERE c.statement = 'balance' AND c.section IN ('Current Liabilities', 'Long-Term Liabilities')), 0) AS l,
    COALESCE(SUM(c.amount) FILTER (WHERE (c.statement = 'balance' AND c.section = 'Equity') OR c.statement = 'income'), 0) AS e,
    COALESCE(SUM(c.amount) FILTER (WHERE c.statement = 'unmapped'), 0) AS u
  FROM months m LEFT JOIN cgl c ON c.period_start <= m.month GROUP BY m.month)
SELECT month, CAST(a AS DECIMAL(38,2)) AS assets, CAST(-l AS DECIMAL(38,2)) AS liabilities,
  CAST(-e AS DECIMAL(38,2)) AS equity, CAST(u AS DECIMAL(38,2)) AS unmapped,
  CAST(a + l + e + u AS DECIMAL(38,2)) AS residual, a + l + e + u = 0 AS balanced
FROM closing"""

CASH_FLOW = f"""{_S},
act AS (
  SELECT m.month,
    COALESCE(SUM(c.amount) FILTER (WHERE c.statement = 'balance' AND (
      (c.section = 'Current Assets' AND c.line_item <> 'Cash & Equivalents') OR
      (c.section = 'Current Liabilities' AND c.line_item <> 'Current Debt'))), 0) AS wc,
    COALESCE(SUM(c.amount) FILTER (WHERE c.statement = 'balance' AND c.section IN ('Fixed Assets', 'Long-Term Assets')), 0) AS inv,
    COALESCE(SUM(c.amount) FILTER (WHERE c.statement = 'balance' AND (
      (c.section = 'Current Liabilities' AND c.line_item = 'Current Debt') OR c.section IN ('Long-Term Liabilities', 'Equity'))), 0) AS fin,
    COALESCE(SUM(c.amount) FILTER (WHERE c.statement = 'unmapped'), 0) AS unm,
    COALESCE(SUM(c.amount) FILTER (WHERE c.statement = 'balance' AND c.line_item = 'Cash & Equivalents'), 0) AS cash
  FROM months m LEFT JOIN cgl c ON c.period_start = m.month GROUP BY m.month),
cf AS (
  SELECT a.month, e.net_income, CAST(-a.wc AS DECIMAL(38,2)) AS working_capital,
    CAST(e.net_income + e.depreciation + e.amortization + e.stock_comp - a.wc AS DECIMAL(38,2)) AS operating,
    CAST(-a.inv - e.depreciation - e.amortization AS DECIMAL(38,2)) AS investing,
    CAST(-a.fin - e.stock_comp AS DECIMAL(38,2)) AS financing,
    CAST(-a.unm AS DECIMAL(38,2)) AS unmapped, CAST(a.cash AS DECIMAL(38,2)) AS cash_change
  FROM act a JOIN ebitda e ON e.month = a.month)
SELECT month, net_income, working_capital, operating, investing, financing, unmapped,
  CAST(operating + investing + financing + unmapped AS DECIMAL(38,2)) AS net_change, cash_change
FROM cf"""

YEAR_OVER_YEAR = f"""WITH {LEDGER_CTE},{_income('cur', Y_START, Y_END)},{_income('old', P_START, P_END)},
keys AS (SELECT section, line_item FROM cur UNION SELECT section, line_item FROM old)
SELECT k.section, k.line_item, m.month,
  COALESCE(c.amount, 0) AS amount, COALESCE(o.amount, 0) AS prior_amount,
  CAST(COALESCE(c.amount, 0) - COALESCE(o.amount, 0) AS DECIMAL(38,2)) AS change,
  CASE WHEN COALESCE(o.amount, 0) = 0 THEN NULL
       ELSE CAST(COALESCE(c.amount, 0) - COALESCE(o.amount, 0) AS DOUBLE) / CAST(o.amount AS DOUBLE) END AS change_pct
FROM keys k CROSS JOIN cur_months m
LEFT JOIN cur c ON c.section = k.section AND c.line_item = k.line_item AND c.month = m.month
LEFT JOIN old o ON o.section = k.section AND o.line_item = k.line_item AND o.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)"""

ACCOUNT_HIERARCHY_ROLLUP = f"""WITH RECURSIVE {LEDGER_CTE},
own AS (SELECT account_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS own_balance FROM gl
        WHERE period_start <= DATE '2025-12-01' GROUP BY account_id),
tree(account_id, top_account_id, depth, path) AS (
  SELECT account_id, account_id, 0, [account_id] FROM ledger_accounts
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM ledger_accounts)
  UNION ALL
  SELECT a.account_id, t.top_account_id, t.depth + 1, list_append(t.path, a.account_id)
  FROM ledger_accounts a JOIN tree t ON a.parent_id = t.account_id
  WHERE t.depth < 1000)
SELECT a.account_id, t.top_account_id, CAST(t.depth AS INTEGER) AS depth,
  COALESCE(o.own_balance, 0) AS own_balance,
  CASE WHEN t.account_id IS NULL THEN NULL ELSE (
    SELECT CAST(COALESCE(SUM(o2.own_balance), 0) AS DECIMAL(38,2)) FROM tree t2 JOIN own o2 ON o2.account_id = t2.account_id
    WHERE list_contains(t2.path, a.account_id)) END AS rollup_balance
FROM ledger_accounts a LEFT JOIN tree t ON t.account_id = a.account_id LEFT JOIN own o ON o.account_id = a.account_id"""

TB_CTE = f"""{LEDGER_CTE},
tb AS (
  SELECT account_id, account_number, account_name, account_type, CAST(SUM(amount) AS DECIMAL(38,2)) AS balance
  FROM gl WHERE period_start = DATE '2025-12-01'
  GROUP BY account_id, account_number, account_name, account_type HAVING SUM(amount) <> 0),
bud AS (
  SELECT regexp_replace(account_number, '^\\s+|\\s+$', '', 'g') AS account_number, MIN(account_name) AS budget_name, CAST(SUM(amount) AS DECIMAL(38,2)) AS budget
  FROM budget_lines WHERE scenario = 'Original' AND month = DATE '2025-12-01' GROUP BY regexp_replace(account_number, '^\\s+|\\s+$', '', 'g')),
act AS (SELECT regexp_replace(account_number, '^\\s+|\\s+$', '', 'g') AS account_number, CAST(SUM(balance) AS DECIMAL(38,2)) AS actual, MIN(account_name) AS actual_name FROM tb GROUP BY regexp_replace(account_number, '^\\s+|\\s+$', '', 'g')),
chart AS (SELECT regexp_replace(account_number, '^\\s+|\\s+$', '', 'g') AS account_number, MIN(account_name) AS chart_name FROM ledger_accounts
          WHERE account_number IS NOT NULL GROUP BY regexp_replace(account_number, '^\\s+|\\s+$', '', 'g')),
bva AS (
  SELECT COALESCE(a.account_number, b.account_number) AS account_number,
    COALESCE((SELECT chart_name FROM chart c WHERE c.account_number = COALESCE(a.account_number, b.account_number)), b.budget_name, a.actual_name) AS account_name,
    COALESCE(a.actual, 0) AS actual, COALESCE(b.budget, 0) AS budget,
    CAST(COALESCE(a.actual, 0) - COALESCE(b.budget, 0) AS DECIMAL(38,2)) AS variance,
    CASE WHEN COALESCE(b.budget, 0) = 0 THEN 0.0
         ELSE CAST(COALESCE(a.actual, 0) - COALESCE(b.budget, 0) AS DOUBLE) / CAST(b.budget AS DOUBLE) END AS share,
    b.account_number IS NULL AND COALESCE(a.actual, 0) <> 0 AS unbudgeted
  FROM act a FULL OUTER JOIN bud b ON a.account_number IS NOT DISTINCT FROM b.account_number)"""

_T = f"WITH {TB_CTE}"

TRIAL_BALANCE = f"{_T} SELECT * FROM tb"

BUDGET_VARIANCE = f"{_T} SELECT * FROM bva"

MATERIAL_VARIANCES = f"""{_T},
m AS (
  SELECT account_number, variance, share,
    abs(share) > 0.10 AND abs(variance) > 5000 AS material,
    NOT (abs(share) > 0.10 AND abs(variance) > 5000) AND abs(share) > 0.05 AND abs(variance) > 2500 AS significant
  FROM bva)
SELECT *, CASE WHEN (material OR significant) AND variance > 0 THEN 'OVER'
               WHEN (material OR significant) AND variance < 0 THEN 'UNDER' END AS flag
FROM m"""

VARIANCE_ROLLUP = f"""{_T},
cls AS (
  SELECT v.*, COALESCE(r.section, 'Unmapped') AS section, COALESCE(r.line_item, v.account_name) AS line_item
  FROM bva v LEFT JOIN rules r ON {_n('v.account_number')} BETWEEN r.low AND r.high),
g AS (
  SELECT section, line_item, GROUPING(section, line_item) AS gid,
    CAST(SUM(actual) AS DECIMAL(38,2)) AS actual, CAST(SUM(budget) AS DECIMAL(38,2)) AS budget,
    CAST(SUM(variance) AS DECIMAL(38,2)) AS variance
  FROM cls GROUP BY ROLLUP (section, line_item))
SELECT CASE gid WHEN 0 THEN 'line' WHEN 1 THEN 'section' ELSE 'total' END AS level, section, line_item,
  actual, budget, variance, CASE WHEN budget = 0 THEN 0.0 ELSE CAST(variance AS DOUBLE) / CAST(budget AS DOUBLE) END AS share
FROM g"""

CUTOFF_REVIEW = """WITH t AS (SELECT DISTINCT * FROM erp_transactions),
j AS (
  SELECT t.txn_id, t.txn_type, t.trandate, t.posting_period_id, t.last_modified, upper(p.is_adjust) = 'T' AS adj,
    CAST((year(p.start_date) - year(t.trandate)) * 12 + month(p.start_date) - month(t.trandate) AS INTEGER) AS months_apart
  FROM t JOIN posting_periods p ON p.period_id = t.posting_period_id)
SELECT txn_id, txn_type, trandate, posting_period_id,
  CASE WHEN adj THEN 'adjustment' WHEN months_apart > 0 THEN 'late' ELSE 'early' END AS kind, months_apart, last_modified
FROM j WHERE adj OR months_apart <> 0"""

DRIVER_FORECAST = f"""{_S},
k AS (SELECT CAST(g.k AS INTEGER) AS k FROM generate_series(1, 12) g(k)),
f AS (
  SELECT 'base' AS scenario, CAST(DATE '2025-12-01' + to_months(k.k) AS DATE) AS month,
    CAST(l.revenue AS DOUBLE) * pow(1.20, k.k / 12.0) AS revenue
  FROM k, (SELECT revenue FROM ladder WHERE month = DATE '2025-12-01') l),
g AS (SELECT *, revenue * 0.30 AS cogs, revenue * 0.70 AS gross_margin, revenue * 0.40 AS sm, revenue * 0.20 AS rd,
       revenue * 0.15 AS ga FROM f),
e AS (SELECT *, gross_margin - sm - rd - ga AS ebit FROM g)
SELECT scenario, month, revenue, cogs, gross_margin, sm, rd, ga, ebit,
  CASE WHEN ebit > 0 THEN 0.25 * ebit ELSE 0.0 END AS tax,
  ebit - CASE WHEN ebit > 0 THEN 0.25 * ebit ELSE 0.0 END AS net_income
FROM e"""


def reforecast_sql(deals_cte: str) -> str:
    return f"""{_S},{deals_cte},
pipe AS (
  SELECT CAST(date_trunc('month', closed_at) AS DATE) AS month, SUM(amount * probability / 100) AS w
  FROM deals WHERE is_open AND closed_at IS NOT NULL GROUP BY 1),
bud_rev AS (
  SELECT b.month, -SUM(b.amount) AS budget_revenue
  FROM budget_lines b JOIN rules r ON {_n('b.account_number')} BETWEEN r.low AND r.high
  WHERE b.scenario = 'Original' AND r.section = 'Revenue' GROUP BY b.month),
closed AS (
  SELECT MAX(start_date) AS last FROM posting_periods
  WHERE is_closed = 'T' AND is_adjust <> 'T' AND is_quarter <> 'T' AND is_year <> 'T' AND year(start_date) = 2025),
base AS (SELECT CAST(revenue AS DOUBLE) AS base, month AS last FROM ladder JOIN closed ON month = last),
rf AS (
  SELECT m.month, CASE WHEN m.month <= last THEN 'actual' ELSE 'forecast' END AS source,
    CASE WHEN m.month <= last THEN CAST(l.revenue AS DOUBLE)
         ELSE base * pow(1.20, date_diff('month', last, m.month) / 12.0) END AS revenue,
    CAST(COALESCE(p.w, 0) AS DOUBLE) AS pipeline_weighted, CAST(COALESCE(b.budget_revenue, 0) AS DOUBLE) AS budget_revenue
  FROM months m CROSS JOIN base LEFT JOIN ladder l ON l.month = m.month LEFT JOIN pipe p ON p.month = m.month
  LEFT JOIN bud_rev b ON b.month = m.month)
SELECT *, revenue - budget_revenue AS variance FROM rf"""


def finance_flash_sql(book_body: str, deals_cte: str) -> str:
    """``book_body`` is the subscription book's CTE list (without WITH)."""
    return f"""{_S},{book_body},{deals_cte}
SELECT 'revenue' AS metric, CAST(revenue AS DOUBLE) AS value FROM ladder WHERE month = DATE '2025-12-01'
UNION ALL SELECT 'gross_margin', CAST(gross_margin AS DOUBLE) FROM ladder WHERE month = DATE '2025-12-01'
UNION ALL SELECT 'opex', CAST(opex AS DOUBLE) FROM ladder WHERE month = DATE '2025-12-01'
UNION ALL SELECT 'ebitda', CAST(net_income + depreciation + amortization + stock_comp + interest + tax AS DOUBLE)
  FROM ebitda WHERE month = DATE '2025-12-01'
UNION ALL SELECT 'cash', CAST(COALESCE(SUM(balance), 0) AS DOUBLE) FROM bsheet
  WHERE month = DATE '2025-12-01' AND line_item = 'Cash & Equivalents'
UNION ALL SELECT 'arr', CAST(ending_arr AS DOUBLE) FROM waterfall WHERE month = DATE '2025-12-01'
UNION ALL SELECT 'nrr', nrr FROM ratios
UNION ALL SELECT 'grr', grr FROM ratios
UNION ALL SELECT 'magic_number', magic_number FROM ratios
UNION ALL SELECT 'pipeline', CAST(COALESCE(SUM(amount) FILTER (WHERE is_open), 0) AS DOUBLE) FROM deals
UNION ALL SELECT 'weighted_pipeline', CAST(COALESCE(SUM(amount * probability / 100) FILTER (WHERE is_open), 0) AS DOUBLE) FROM deals
UNION ALL SELECT 'coverage', CAST(COALESCE(SUM(amount) FILTER (WHERE is_open), 0) AS DOUBLE) / 25000000.0 FROM deals
UNION ALL SELECT 'win_rate', win_rate FROM velocity"""


def _assemble() -> tuple[str, str]:
    from tallyloom.plans.deal_sql import DEALS_CTE
    from tallyloom.plans.subscription_sql import REPORT_END, REPORT_START, REVENUE_CTE, movements_cte

    deals_cte = DEALS_CTE.replace("\nfirsts AS", "\nfirsts_d AS")
    book = f"{REVENUE_CTE},{movements_cte(REPORT_START, REPORT_END)}"
    # the two CTE lists both define 'months' for 2025; keep the statements' one
    book = book.replace("months AS (\n  SELECT CAST(g.m AS DATE) AS month FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)),", "")
    return reforecast_sql(deals_cte), finance_flash_sql(book, deals_cte)


REFORECAST, FINANCE_FLASH = _assemble()


VARIANCE_BY_DEPARTMENT = f"""WITH {LEDGER_CTE},
gld AS (
  SELECT g.department_id, regexp_replace(a.account_number, '^\\s+|\\s+$', '', 'g') AS account_number, MIN(a.account_name) AS account_name,
    SUM(g.amount) AS actual
  FROM gl_lines g JOIN ledger_accounts a ON a.account_id = g.account_id JOIN periods_m p ON p.period_id = g.posting_period_id
  WHERE p.period_start = DATE '2025-12-01'
  GROUP BY g.department_id, regexp_replace(a.account_number, '^\\s+|\\s+$', '', 'g')),
bud AS (
  SELECT department_id, regexp_replace(account_number, '^\\s+|\\s+$', '', 'g') AS account_number, MIN(account_name) AS account_name, SUM(amount) AS budget
  FROM budget_lines WHERE scenario = 'Original' AND month = DATE '2025-12-01'
  GROUP BY department_id, regexp_replace(account_number, '^\\s+|\\s+$', '', 'g')),
j AS (
  SELECT COALESCE(a.department_id, b.department_id) AS department_id,
    COALESCE(a.account_number, b.account_number) AS account_number,
    COALESCE(a.account_name, b.account_name) AS account_name,
    COALESCE(a.actual, 0) AS actual, COALESCE(b.budget, 0) AS budget
  FROM gld a FULL OUTER JOIN bud b
    ON a.department_id IS NOT DISTINCT FROM b.department_id AND a.account_number IS NOT DISTINCT FROM b.account_number),
c AS (
  SELECT j.*, COALESCE(r.section, 'Unmapped') AS section
  FROM j LEFT JOIN rules r ON {_n('j.account_number')} BETWEEN r.low AND r.high),
g AS (
  SELECT department_id, section, GROUPING(department_id, section) AS gid,
    CAST(SUM(actual) AS DECIMAL(38,2)) AS actual, CAST(SUM(budget) AS DECIMAL(38,2)) AS budget
  FROM c GROUP BY ROLLUP (department_id, section))
SELECT CASE gid WHEN 0 THEN 'department_section' WHEN 1 THEN 'department' ELSE 'total' END AS level,
  g.department_id,
  CASE WHEN gid < 2 THEN COALESCE((SELECT name FROM org_units u WHERE u.unit_id = g.department_id AND u.kind = 'department'), 'Unassigned') END AS department_name,
  section, actual, budget, CAST(actual - budget AS DECIMAL(38,2)) AS variance,
  CASE WHEN budget = 0 THEN 0.0 ELSE CAST(actual - budget AS DOUBLE) / CAST(budget AS DOUBLE) END AS share
FROM g"""

ACCOUNT_ROLLFORWARD = f"""WITH {LEDGER_CTE},
kinds AS (
  SELECT g.account_id, p.period_start AS month, g.amount,
    CASE t.txn_type WHEN 'CustInvc' THEN 'invoices' WHEN 'CustPymt' THEN 'receipts' WHEN 'CashSale' THEN 'receipts'
      WHEN 'CustCred' THEN 'credits' WHEN 'VendBill' THEN 'bills' WHEN 'ExpRept' THEN 'bills'
      WHEN 'Journal' THEN 'journals' ELSE 'other' END AS kind
  FROM gl_lines g JOIN periods_m p ON p.period_id = g.posting_period_id
  JOIN (SELECT DISTINCT txn_id, txn_type FROM erp_transactions) t ON t.txn_id = g.txn_id
  JOIN ledger_accounts a ON a.account_id = g.account_id),
spans AS (
  SELECT account_id, MIN(month) AS first, (SELECT MAX(month) FROM kinds) AS last FROM kinds GROUP BY account_id),
rows AS (
  SELECT s.account_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM spans s JOIN classes c ON c.account_id = s.account_id WHERE c.statement IN ('balance', 'unmapped'))
SELECT r.account_id, r.month, a.account_number, a.account_name,
  COALESCE(SUM(k.amount) FILTER (WHERE k.month < r.month), 0) AS opening,
  COALESCE(SUM(k.amount) FILTER (WHERE k.month = r.month AND kind = 'invoices'), 0) AS invoices,
  COALESCE(SUM(k.amount) FILTER (WHERE k.month = r.month AND kind = 'receipts'), 0) AS receipts,
  COALESCE(SUM(k.amount) FILTER (WHERE k.month = r.month AND kind = 'credits'), 0) AS credits,
  COALESCE(SUM(k.amount) FILTER (WHERE k.month = r.month AND kind = 'bills'), 0) AS bills,
  COALESCE(SUM(k.amount) FILTER (WHERE k.month = r.month AND kind = 'journals'), 0) AS journals,
  COALESCE(SUM(k.amount) FILTER (WHERE k.month = r.month AND kind = 'other'), 0) AS other,
  COALESCE(SUM(k.amount), 0) AS closing
FROM rows r JOIN ledger_accounts a ON a.account_id = r.account_id
LEFT JOIN kinds k ON k.account_id = r.account_id AND k.month <= r.month
GROUP BY ALL"""

_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

VARIANCE_COMMENTARY = f"""WITH {LEDGER_CTE},
months AS (SELECT CAST(g.m AS DATE) AS month FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)),
act AS (
  SELECT period_start AS month, {_TRIM.format('account_number')} AS account_number, SUM(amount) AS actual, MIN(account_name) AS name
  FROM gl WHERE amount <> 0 GROUP BY ALL),
bud AS (
  SELECT month, {_TRIM.format('account_number')} AS account_number, SUM(amount) AS budget, MIN(account_name) AS name
  FROM budget_lines WHERE scenario = 'Original' GROUP BY ALL),
chart AS (SELECT {_TRIM.format('account_number')} AS account_number, MIN(account_name) AS name FROM ledger_accounts GROUP BY 1),
keys AS (SELECT month, account_number FROM act UNION SELECT month, account_number FROM bud),
v AS (
  SELECT k.month, k.account_number, COALESCE(c.name, b.name, a.name) AS name, COALESCE(b.budget, 0) AS budget,
    COALESCE(a.actual, 0) - COALESCE(b.budget, 0) AS variance
  FROM keys k JOIN months USING (month)
  LEFT JOIN act a ON a.month = k.month AND a.account_number IS NOT DISTINCT FROM k.account_number
  LEFT JOIN bud b ON b.month = k.month AND b.account_number IS NOT DISTINCT FROM k.account_number
  LEFT JOIN chart c ON c.account_number = k.account_number),
s AS (SELECT *, CASE WHEN budget = 0 THEN 0.0 ELSE CAST(variance AS DOUBLE) / CAST(budget AS DOUBLE) END AS share FROM v),
t AS (
  SELECT *, CASE WHEN abs(share) > 0.10 AND abs(variance) > 5000 THEN 'material'
    WHEN abs(share) > 0.05 AND abs(variance) > 2500 THEN 'significant' END AS tier,
    CAST(abs(variance) * 100 AS HUGEINT) AS cents, CAST(abs(budget) * 100 AS HUGEINT) AS planned FROM s)
SELECT month, account_number, tier, variance,
  format('{{}} is {{}} budget by ${{:,}} ({{}}.{{}}%), {{}}', name, CASE WHEN share > 0 THEN 'over' ELSE 'under' END,
    CAST((cents + 50) // 100 AS BIGINT), CAST((2000 * cents + planned) // (2 * planned) // 10 AS BIGINT),
    CAST((2000 * cents + planned) // (2 * planned) % 10 AS BIGINT),
    CASE WHEN variance > 0 THEN 'unfavorable' ELSE 'favorable' END) AS comment
FROM t WHERE tier IS NOT NULL"""


FLASH_CALLOUTS = f"""WITH {LEDGER_CTE},
months AS (SELECT CAST(g.m AS DATE) AS month FROM generate_series(DATE '2023-02-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)),
effects AS (
  SELECT m.month, c.section, c.line_item, c.account_id, c.account_name,
    COALESCE((SELECT SUM(amount) FROM gl WHERE gl.account_id = c.account_id AND period_start = m.month - INTERVAL 1 MONTH), 0)
    - COALESCE((SELECT SUM(amount) FROM gl WHERE gl.account_id = c.account_id AND period_start = m.month), 0) AS effect
  FROM months m CROSS JOIN classes c WHERE c.statement = 'income'),
totals AS (SELECT month, SUM(effect) AS net_income_change FROM effects GROUP BY 1),
lines AS (SELECT e.month, e.section, e.line_item, SUM(e.effect) AS effect FROM effects e GROUP BY 1, 2, 3),
ranked AS (
  SELECT lines.*, net_income_change, row_number() OVER (PARTITION BY month ORDER BY abs(effect) DESC, line_item) AS rank
  FROM lines JOIN totals USING (month) WHERE effect <> 0),
drivers AS (
  SELECT r.month, r.rank, r.section, r.line_item, r.effect, e.account_id AS driver_account_id, e.account_name AS driver_account_name,
    e.effect AS driver_effect, r.net_income_change,
    row_number() OVER (PARTITION BY r.month, r.rank ORDER BY e.effect * sign(r.effect) DESC, e.account_id) AS place
  FROM ranked r JOIN effects e ON e.month = r.month AND e.section = r.section AND e.line_item = r.line_item WHERE r.rank <= 3)
SELECT * EXCLUDE (place) FROM drivers WHERE place = 1"""

POST_CLOSE_CHANGES = f"""WITH {LEDGER_CTE},
newest AS (
  SELECT *, row_number() OVER (PARTITION BY subsidiary_id, month ORDER BY logged_at DESC, log_id DESC) AS rn
  FROM close_task_log WHERE task_no = 13),
locks AS (
  SELECT subsidiary_id, month, COALESCE(completed_at, logged_at) AS locked_at FROM newest
  WHERE rn = 1 AND lower({_TRIM.format('status')}) = 'complete'),
effects AS (
  SELECT txn_id, -SUM(amount) AS effect
  FROM (SELECT DISTINCT txn_id, line_id, account_id, amount FROM ledger_lines)
  WHERE account_id IN (SELECT account_id FROM classes WHERE statement = 'income') GROUP BY 1)
SELECT t.txn_id, t.txn_type, t.subsidiary_id, l.month, l.locked_at, t.last_modified, COALESCE(e.effect, 0) AS income_effect
FROM (SELECT DISTINCT txn_id, txn_type, subsidiary_id, posting_period_id, last_modified FROM erp_transactions) t
JOIN periods_m p ON p.period_id = t.posting_period_id
JOIN locks l ON l.subsidiary_id = t.subsidiary_id AND l.month = date_trunc('month', p.period_start)
LEFT JOIN effects e ON e.txn_id = t.txn_id
WHERE t.last_modified > l.locked_at"""

VENDOR_SPEND = """WITH bills AS (
  SELECT t.txn_id, t.entity_id AS vendor_id, t.trandate, COALESCE(SUM(l.amount), 0) AS amount
  FROM (SELECT DISTINCT txn_id, entity_id, trandate FROM erp_transactions WHERE txn_type = 'VendBill') t
  LEFT JOIN (SELECT DISTINCT txn_id, line_id, amount FROM erp_transaction_lines WHERE upper(is_mainline) = 'T') l ON l.txn_id = t.txn_id
  GROUP BY ALL),
years AS (
  SELECT vendor_id, year(trandate) AS year, COUNT(*) AS bill_count, COUNT(DISTINCT month(trandate)) AS months_billed, SUM(amount) AS spend
  FROM bills GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER w AS spend_rank, SUM(spend) OVER w AS running, SUM(spend) OVER (PARTITION BY year) AS total
  FROM years WINDOW w AS (PARTITION BY year ORDER BY spend DESC, vendor_id NULLS LAST ROWS UNBOUNDED PRECEDING))
SELECT r.vendor_id, r.year, r.bill_count, r.months_billed, r.spend, COALESCE(p.spend, 0) AS previous_spend,
  CASE WHEN total = 0 THEN 0.0 ELSE CAST(r.spend AS DOUBLE) / CAST(total AS DOUBLE) END AS share, r.spend_rank,
  CASE WHEN total = 0 THEN 0.0 ELSE CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS running_share
FROM ranked r LEFT JOIN years p ON p.vendor_id IS NOT DISTINCT FROM r.vendor_id AND p.year = r.year - 1"""
