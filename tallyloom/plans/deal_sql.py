"""Reference SQL (DuckDB dialect) for the sales-pipeline reports, used as test oracles.

Current deals are picked with a ranking window here (the library uses a
grouped ``max_by``), and the text rules are restated with DuckDB's own parsers.
"""

from __future__ import annotations

NUMBER = r"-?[0-9]+(\.[0-9]+)?"
INSTANT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
AS_OF = "TIMESTAMPTZ '2026-01-15 00:00:00+00'"


def _ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{INSTANT}') THEN CAST(TRY_STRPTIME({c}, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMPTZ) "
        f"WHEN regexp_full_match({c}, '{DAY}') THEN CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS TIMESTAMPTZ) END"
    )


def _typed(source: str) -> str:
    return f"""
  SELECT id AS deal_id, fetched_at, dealname AS deal_name,
    COALESCE(CASE WHEN regexp_full_match(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'), '{NUMBER}') THEN TRY_CAST(regexp_replace(amount, '^\\s+|\\s+$', '', 'g') AS DECIMAL(18,2)) END, 0::DECIMAL(18,2)) AS amount,
    dealstage AS stage_id, pipeline AS pipeline_id, hubspot_owner_id AS owner_id,
    COALESCE(CASE WHEN regexp_full_match(regexp_replace(hs_deal_stage_probability, '^\\s+|\\s+$', '', 'g'), '{NUMBER}')
      THEN TRY_CAST(TRY_CAST(regexp_replace(hs_deal_stage_probability, '^\\s+|\\s+$', '', 'g') AS DECIMAL(24,8)) * 100 AS DECIMAL(7,4)) END, 0::DECIMAL(7,4)) AS probability,
    {_ts('createdate')} AS created_at,
    {_ts('closedate')} AS closed_at,
    {_ts('hs_lastmodifieddate')} AS modified_at,
    COALESCE(lower(regexp_replace(hs_is_closed, '^\\s+|\\s+$', '', 'g')) = 'true', FALSE) AS is_closed,
    COALESCE(lower(regexp_replace(hs_is_closed_won, '^\\s+|\\s+$', '', 'g')) = 'true', FALSE) AS is_won,
    CASE WHEN regexp_full_match(erp_customer_id, '[0-9]+') THEN TRY_CAST(erp_customer_id AS BIGINT) END AS erp_customer_id
  FROM {source}"""


DEALS_CTE = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM crm_deals) WHERE rn = 1),
typed AS ({_typed('latest')}),
deals AS (SELECT *, NOT is_closed AS is_open, is_closed AND NOT is_won AS is_lost FROM typed),
stages AS (
  SELECT p.pipeline_id, p.label AS pipeline_label, s.id AS stage_id, s.label AS stage_label,
    CAST(COALESCE(s.displayOrder, 0) AS INTEGER) AS display_order,
    COALESCE(CASE WHEN regexp_full_match(regexp_replace(s.metadata.probability, '^\\s+|\\s+$', '', 'g'), '{NUMBER}')
      THEN TRY_CAST(TRY_CAST(regexp_replace(s.metadata.probability, '^\\s+|\\s+$', '', 'g') AS DECIMAL(24,8)) * 100 AS DECIMAL(7,4)) END, 0::DECIMAL(7,4)) AS probability,
    COALESCE(lower(s.metadata.isClosed) = 'true', FALSE) AS is_closed
  FROM (SELECT pipeline_id, label, unnest(stages) AS s FROM crm_pipelines) p),
owners AS (
  SELECT id AS owner_id, email,
    regexp_replace(CASE WHEN firstName IS NULL AND lastName IS NULL THEN ''
              WHEN firstName IS NULL THEN lastName WHEN lastName IS NULL THEN firstName
              ELSE firstName || ' ' || lastName END, '^\\s+|\\s+$', '', 'g') AS owner_name
  FROM crm_owners),
cycle AS (
  SELECT *, CASE WHEN is_won AND created_at IS NOT NULL AND closed_at IS NOT NULL
    THEN floor((epoch_us(closed_at) - epoch_us(created_at)) / 86400000000) END AS cycle_days FROM deals),
velocity AS (
  SELECT open_count, won_count, lost_count,
    CASE WHEN won_count + lost_count = 0 THEN 0.0 ELSE won_count / (won_count + lost_count) END AS win_rate,
    avg_cycle_days, avg_deal_size FROM (
    SELECT COUNT(*) FILTER (WHERE is_open) AS open_count, COUNT(*) FILTER (WHERE is_won) AS won_count,
      COUNT(*) FILTER (WHERE is_lost) AS lost_count,
      COALESCE(AVG(cycle_days), 0.0) AS avg_cycle_days,
      COALESCE(AVG(CASE WHEN is_won THEN CAST(amount AS DOUBLE) END), 0.0) AS avg_deal_size FROM cycle)),
aging AS (
  SELECT d.deal_id, d.deal_name, d.amount, d.stage_id, COALESCE(s.stage_label, d.stage_id) AS stage_label,
    d.owner_id, COALESCE(o.owner_name, 'Unassigned') AS owner_name,
    CAST(COALESCE(floor((epoch_us({AS_OF}) - epoch_us(d.modified_at)) / 86400000000), 0) AS BIGINT) AS days_since_modified,
    d.pipeline_id
  FROM deals d LEFT JOIN stages s ON s.stage_id = d.stage_id LEFT JOIN owners o ON o.owner_id = d.owner_id
  WHERE d.is_open),
hist_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM crm_deal_history) WHERE rn = 1),
history AS (
  SELECT DISTINCT deal_id, stage_id, entered_at FROM (
    SELECT id AS deal_id, e.value AS stage_id, {_ts('e.timestamp')} AS entered_at
    FROM (SELECT id, unnest(dealstage_history) AS e FROM hist_latest))
  WHERE entered_at IS NOT NULL)"""

_W = f"WITH {DEALS_CTE}"

DEDUP_LATEST = f"{_W} SELECT * FROM latest"

DEAL_COERCE_TYPES = f"WITH typed AS ({_typed('crm_deals')}) SELECT * FROM typed"

DEAL_STAGE_DIM = f"{_W} SELECT * FROM stages"

OWNER_DIM = f"{_W} SELECT * FROM owners"

STAGE_HISTORY_FLATTEN = f"{_W} SELECT * FROM history"

DEAL_STATUS = f"{_W} SELECT deal_id, is_open, is_won, is_lost FROM deals"

DEAL_COVERAGE = f"""{_W}
SELECT COUNT(*) FILTER (WHERE is_open) AS open_count,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_open), 0) AS DECIMAL(38,2)) AS open_amount,
  CAST(COALESCE(SUM(amount * probability / 100) FILTER (WHERE is_open), 0) AS DECIMAL(38,6)) AS weighted_amount,
  25000000.00::DECIMAL(18,2) AS quota,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_open), 0) AS DOUBLE) / 25000000.0 AS coverage,
  CAST(COALESCE(SUM(amount * probability / 100) FILTER (WHERE is_open), 0) AS DOUBLE) / 25000000.0 AS weighted_coverage
FROM deals"""

SALES_VELOCITY = f"""{_W}
SELECT *, CASE WHEN avg_cycle_days > 0 THEN open_count * win_rate * avg_deal_size / avg_cycle_days ELSE 0.0 END AS velocity
FROM velocity"""

FORECAST_CATEGORIES = f"""{_W}
SELECT
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_open AND probability >= 80), 0) AS DECIMAL(38,2)) AS commit,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_open AND probability >= 50 AND probability < 80), 0) AS DECIMAL(38,2)) AS best_case,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_open AND probability < 50), 0) AS DECIMAL(38,2)) AS pipeline_category,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_won), 0) AS DECIMAL(38,2)) AS closed_won_value
FROM deals"""

STAGE_FUNNEL = f"""{_W}
SELECT d.stage_id, COALESCE(s.stage_label, d.stage_id) AS stage_label,
  CAST(COALESCE(s.display_order, 99) AS INTEGER) AS display_order,
  COUNT(*) AS deal_count, CAST(SUM(d.amount) AS DECIMAL(38,2)) AS total_value,
  AVG(CAST(d.amount AS DOUBLE)) AS avg_amount,
  CAST(SUM(d.amount * COALESCE(s.probability, 0) / 100) AS DECIMAL(38,6)) AS weighted_value
FROM deals d LEFT JOIN stages s ON s.stage_id = d.stage_id
WHERE d.is_open AND d.stage_id IS NOT NULL
GROUP BY d.stage_id, s.stage_label, s.display_order, s.probability
ORDER BY display_order, d.stage_id"""

DEAL_AGING = f"""{_W}
SELECT deal_id, deal_name, amount, stage_id, stage_label, owner_id, owner_name, days_since_modified
FROM aging ORDER BY days_since_modified DESC, deal_id"""

STALE_DEALS = f"""{_W}
SELECT deal_id, days_since_modified, m.median_days,
  days_since_modified > 2 * m.median_days AS is_stale
FROM aging, (SELECT CAST(median(days_since_modified) AS DOUBLE) AS median_days FROM aging) m"""

REP_PERFORMANCE = f"""{_W}
SELECT d.owner_id, COALESCE(o.owner_name, 'Unassigned') AS owner_name,
  COUNT(*) FILTER (WHERE is_open) AS open_deals,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_open), 0) AS DECIMAL(38,2)) AS pipeline_value,
  CAST(COALESCE(SUM(amount * probability / 100) FILTER (WHERE is_open), 0) AS DECIMAL(38,6)) AS weighted_value,
  COUNT(*) FILTER (WHERE is_won) AS closed_won, COUNT(*) FILTER (WHERE is_lost) AS closed_lost,
  CASE WHEN COUNT(*) FILTER (WHERE is_won OR is_lost) = 0 THEN 0.0
       ELSE COUNT(*) FILTER (WHERE is_won) / COUNT(*) FILTER (WHERE is_won OR is_lost) END AS win_rate,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_won), 0) AS DECIMAL(38,2)) AS total_won_value,
  COALESCE(AVG(cycle_days), 0.0) AS avg_cycle_days
FROM cycle d LEFT JOIN owners o ON o.owner_id = d.owner_id
WHERE d.owner_id IS NOT NULL
GROUP BY d.owner_id, o.owner_name
ORDER BY pipeline_value DESC, d.owner_id"""

STAGE_CONVERSION = f"""{_W},
seq AS (
  SELECT pipeline_id, stage_id, is_closed,
    lead(stage_id) OVER (PARTITION BY pipeline_id ORDER BY display_order, stage_id) AS next_stage_id
  FROM stages),
firsts AS (SELECT deal_id, stage_id, MIN(entered_at) AS first_in FROM history GROUP BY ALL),
conv AS (
  SELECT q.pipeline_id, q.stage_id, q.next_stage_id,
    (SELECT COUNT(DISTINCT deal_id) FROM history h WHERE h.stage_id = q.stage_id) AS entered,
    (SELECT COUNT(DISTINCT f.deal_id) FROM firsts f WHERE f.stage_id = q.stage_id AND EXISTS (
       SELECT 1 FROM history h2 WHERE h2.deal_id = f.deal_id AND h2.stage_id = q.next_stage_id AND h2.entered_at > f.first_in)) AS advanced
  FROM seq q WHERE q.next_stage_id IS NOT NULL AND NOT q.is_closed)
SELECT *, CASE WHEN entered = 0 THEN 0.0 ELSE advanced / entered END AS rate FROM conv"""

STAGE_DURATION = f"""{_W},
stays AS (
  SELECT stage_id, floor((epoch_us(nxt) - epoch_us(entered_at)) / 86400000000) AS days FROM (
    SELECT *, lead(entered_at) OVER (PARTITION BY deal_id ORDER BY entered_at, stage_id) AS nxt FROM history)
  WHERE nxt IS NOT NULL)
SELECT stage_id, COUNT(*) AS stays, CAST(median(days) AS DOUBLE) AS median_days FROM stays GROUP BY stage_id"""

CLOSED_PERIOD_ANALYSIS = f"""{_W}
SELECT CAST(date_trunc('month', closed_at) AS DATE) AS close_month,
  COUNT(*) FILTER (WHERE is_won) AS won_count, COUNT(*) FILTER (WHERE is_lost) AS lost_count,
  COUNT(*) FILTER (WHERE is_won) / (COUNT(*) FILTER (WHERE is_won) + COUNT(*) FILTER (WHERE is_lost)) AS win_rate,
  COALESCE(AVG(cycle_days), 0.0) AS avg_cycle_days,
  COALESCE(AVG(CASE WHEN is_won THEN CAST(amount AS DOUBLE) END), 0.0) AS avg_deal_size,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_won), 0) AS DECIMAL(38,2)) AS won_value
FROM cycle WHERE (is_won OR is_lost) AND closed_at IS NOT NULL
GROUP BY ALL"""

DEAL_DETAIL = f"""{_W}
SELECT d.deal_id, d.deal_name, d.pipeline_id, COALESCE(p.label, d.pipeline_id) AS pipeline_label,
  d.stage_id, COALESCE(s.stage_label, d.stage_id) AS stage_label, COALESCE(o.owner_name, 'Unassigned') AS owner_name,
  d.amount, d.probability, d.created_at, d.closed_at, d.is_open, d.is_won
FROM deals d LEFT JOIN crm_pipelines p ON p.pipeline_id = d.pipeline_id
LEFT JOIN stages s ON s.stage_id = d.stage_id LEFT JOIN owners o ON o.owner_id = d.owner_id
ORDER BY d.closed_at ASC NULLS LAST, d.deal_id"""

WEEKLY_OPEN_DEAL_SNAPSHOTS = f"""WITH
pulls AS (SELECT DISTINCT fetched_at AS t FROM crm_deals),
versions AS ({_typed('(SELECT DISTINCT * FROM crm_deals)')}),
state AS (
  SELECT p.t, v.* FROM pulls p JOIN versions v ON v.fetched_at <= p.t
  QUALIFY row_number() OVER (PARTITION BY p.t, v.deal_id ORDER BY v.fetched_at DESC) = 1)
SELECT p.t AS pulled_at,
  COUNT(s.deal_id) FILTER (WHERE NOT s.is_closed) AS open_count,
  CAST(COALESCE(SUM(s.amount) FILTER (WHERE NOT s.is_closed), 0) AS DECIMAL(38,2)) AS open_amount,
  CAST(COALESCE(SUM(s.amount * s.probability / 100) FILTER (WHERE NOT s.is_closed), 0) AS DECIMAL(38,6)) AS weighted_amount
FROM pulls p LEFT JOIN state s ON s.t = p.t GROUP BY p.t"""

APPROX_DEAL_AGE_COUNTS = f"{_W} SELECT pipeline_id, COUNT(*) AS open_deals FROM aging GROUP BY pipeline_id"

WON_DEAL_CUSTOMER_MATCH = f"""{_W},
m AS (
  SELECT d.deal_id, d.erp_customer_id,
    EXISTS (SELECT 1 FROM billing_customers c WHERE c.customer_id = d.erp_customer_id) AS customer_found,
    d.closed_at,
    (SELECT MIN(t.trandate) FROM erp_transactions t WHERE t.txn_type = 'CustInvc' AND t.entity_id = d.erp_customer_id
       AND t.trandate >= CAST(d.closed_at AS DATE)) AS first_invoice_after_close
  FROM deals d WHERE d.is_won AND d.erp_customer_id IS NOT NULL)
SELECT *, CAST(first_invoice_after_close - CAST(closed_at AS DATE) AS INTEGER) AS days_to_invoice FROM m"""

STAGE_AGE_STALE_DEALS = f"""{_W},
aged AS (
  SELECT d.deal_id, d.stage_id,
    (SELECT MAX(h.entered_at) FROM history h WHERE h.deal_id = d.deal_id AND h.stage_id = d.stage_id) AS entered_stage_at
  FROM deals d WHERE d.is_open),
aged2 AS (SELECT *, CAST(floor((epoch_us({AS_OF}) - epoch_us(entered_stage_at)) / 86400000000) AS BIGINT) AS days_in_stage FROM aged),
med AS (SELECT stage_id, CAST(median(days_in_stage) AS DOUBLE) AS stage_median_days FROM aged2 GROUP BY stage_id)
SELECT a.deal_id, a.stage_id, a.entered_stage_at, a.days_in_stage, m.stage_median_days,
  COALESCE(a.days_in_stage > 2 * m.stage_median_days, FALSE) AS is_stale
FROM aged2 a LEFT JOIN med m ON m.stage_id IS NOT DISTINCT FROM a.stage_id"""

RECORD_SEARCH = f"""{_W}
SELECT deal_id, pipeline_id, owner_id, stage_id, amount FROM deals
WHERE COALESCE(pipeline_id = 'default' AND amount >= 50000 AND is_closed = FALSE, FALSE)
   OR COALESCE(owner_id = '71300000' AND created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00', FALSE)
   OR COALESCE(stage_id = 'contractsent', FALSE)"""

RECORD_LOOKUP = f"""{_W}
SELECT * FROM billing_customers WHERE customer_id IN (
  SELECT erp_customer_id FROM deals WHERE is_won AND erp_customer_id IS NOT NULL)"""

_STATES = f"""WITH
pulls AS (SELECT DISTINCT fetched_at AS t FROM crm_deals),
versions AS ({_typed('(SELECT DISTINCT * FROM crm_deals)')}),
state AS (
  SELECT p.t, v.* FROM pulls p JOIN versions v ON v.fetched_at <= p.t
  QUALIFY row_number() OVER (PARTITION BY p.t, v.deal_id ORDER BY v.fetched_at DESC) = 1)"""

WEEKLY_DEAL_BRIDGE = f"""{_STATES},
steps AS (SELECT t, lag(t) OVER (ORDER BY t) AS t0 FROM pulls),
pairs AS (
  SELECT p.t, n.is_closed, n.is_won, n.amount, b.deal_id IS NOT NULL AS known, b.is_closed AS was_closed, b.amount AS before
  FROM steps p JOIN state n ON n.t = p.t LEFT JOIN state b ON b.t = p.t0 AND b.deal_id = n.deal_id),
sums AS (
  SELECT t AS pulled_at, SUM(before) FILTER (WHERE NOT was_closed) AS opening,
    SUM(amount) FILTER (WHERE NOT known AND NOT is_closed) AS created,
    SUM(amount) FILTER (WHERE was_closed AND NOT is_closed) AS reopened,
    SUM(amount - before) FILTER (WHERE NOT was_closed AND NOT is_closed) AS repriced,
    SUM(before) FILTER (WHERE NOT was_closed AND is_closed AND is_won) AS won,
    SUM(before) FILTER (WHERE NOT was_closed AND is_closed AND NOT is_won) AS lost,
    SUM(amount) FILTER (WHERE NOT is_closed) AS closing
  FROM pairs GROUP BY t)
SELECT pulled_at, COALESCE(COLUMNS(* EXCLUDE pulled_at), 0) FROM sums"""

FORECAST_ACCURACY = f"""{_STATES},
firsts AS (SELECT CAST(date_trunc('quarter', t) AS DATE) AS quarter, MIN(t) AS t FROM pulls GROUP BY ALL),
latest AS (SELECT * FROM state WHERE t = (SELECT MAX(t) FROM pulls)),
forecast AS (
  SELECT f.quarter, s.deal_id, s.amount,
    CASE WHEN s.probability >= 80 THEN 'commit' WHEN s.probability >= 50 THEN 'best_case' ELSE 'early' END AS category
  FROM firsts f JOIN state s ON s.t = f.t AND NOT s.is_closed AND date_trunc('quarter', s.closed_at) = f.quarter),
outcome AS (
  SELECT f.quarter, f.category, f.amount, l.amount AS now,
    CASE WHEN l.is_closed AND date_trunc('quarter', l.closed_at) = f.quarter THEN CASE WHEN l.is_won THEN 'won' ELSE 'lost' END
      ELSE 'slipped' END AS outcome
  FROM forecast f JOIN latest l USING (deal_id)
  UNION ALL
  SELECT q.quarter, 'unforecast', 0, l.amount, 'won'
  FROM latest l JOIN firsts q ON date_trunc('quarter', l.closed_at) = q.quarter
  WHERE l.is_closed AND l.is_won
    AND NOT EXISTS (SELECT 1 FROM forecast f WHERE f.deal_id = l.deal_id AND f.quarter = q.quarter)),
sums AS (
  SELECT quarter, category, COUNT(*) AS n, SUM(amount) AS forecast, SUM(now) FILTER (WHERE outcome = 'won') AS won,
    SUM(amount) FILTER (WHERE outcome = 'lost') AS lost, SUM(amount) FILTER (WHERE outcome = 'slipped') AS slipped
  FROM outcome GROUP BY ALL)
SELECT q.quarter, c.category, COALESCE(n, 0) AS deal_count, COALESCE(forecast, 0) AS forecast_amount,
  COALESCE(won, 0) AS won_amount, COALESCE(lost, 0) AS lost_amount, COALESCE(slipped, 0) AS slipped_amount,
  CASE WHEN forecast > 0 OR forecast < 0 THEN CAST(COALESCE(won, 0) AS DOUBLE) / CAST(forecast AS DOUBLE) ELSE 0.0 END AS hit_rate
FROM firsts q CROSS JOIN (SELECT unnest(['commit', 'best_case', 'early', 'unforecast']) AS category) c
LEFT JOIN sums s ON s.quarter = q.quarter AND s.category = c.category"""

DEAL_PROBLEMS = f"""WITH cells AS (
  UNPIVOT (SELECT DISTINCT * FROM crm_deals) ON COLUMNS(* EXCLUDE (id, fetched_at)) INTO NAME property VALUE value),
filled AS (
  SELECT c.*, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS text, p.type
  FROM cells c LEFT JOIN (SELECT DISTINCT name, type FROM crm_properties WHERE object_type = 'deals') p ON p.name = c.property),
judged AS (
  SELECT id, fetched_at, property, value,
    CASE
      WHEN property = 'dealstage' THEN CASE WHEN value NOT IN (SELECT s.id FROM (SELECT unnest(stages) AS s FROM crm_pipelines)) THEN 'unknown id' END
      WHEN property = 'pipeline' THEN CASE WHEN value NOT IN (SELECT pipeline_id FROM crm_pipelines) THEN 'unknown id' END
      WHEN property = 'hubspot_owner_id' THEN CASE WHEN value NOT IN (SELECT id FROM crm_owners) THEN 'unknown id' END
      WHEN type = 'number' AND NOT regexp_full_match(text, '{NUMBER}') THEN 'not a number'
      WHEN type = 'datetime' AND {_ts('value')} IS NULL THEN 'not a date'
      WHEN type = 'bool' AND lower(text) NOT IN ('true', 'false') THEN 'not a flag'
    END AS problem
  FROM filled WHERE text <> '')
SELECT * FROM judged WHERE problem IS NOT NULL"""
