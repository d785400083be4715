"""Sales-pipeline reports against reference SQL, plus properties of the approximate ones."""

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import deal_history, deals
from tallyloom.plans import deal_reports as r
from tallyloom.plans import deal_sql as q
from tallyloom.plans import subscription_reports as sr
from tallyloom.plans import subscription_sql as sq
from tallyloom.sources.tables import DEAL_PROPERTIES
from tests.oracle import assert_same

CASES = [
    (r.dedup_latest, q.DEDUP_LATEST, False),
    (r.deal_coerce_types, q.DEAL_COERCE_TYPES, False),
    (r.deal_stage_dim, q.DEAL_STAGE_DIM, False),
    (r.owner_dim, q.OWNER_DIM, False),
    (r.stage_history_flatten, q.STAGE_HISTORY_FLATTEN, False),
    (r.deal_status, q.DEAL_STATUS, False),
    (r.deal_coverage, q.DEAL_COVERAGE, False),
    (r.sales_velocity, q.SALES_VELOCITY, False),
    (r.forecast_categories, q.FORECAST_CATEGORIES, False),
    (r.stage_funnel, q.STAGE_FUNNEL, True),
    (r.deal_aging, q.DEAL_AGING, True),
    (r.stale_deals, q.STALE_DEALS, False),
    (r.rep_performance, q.REP_PERFORMANCE, True),
    (r.stage_conversion, q.STAGE_CONVERSION, False),
    (r.stage_duration, q.STAGE_DURATION, False),
    (r.closed_period_analysis, q.CLOSED_PERIOD_ANALYSIS, False),
    (r.deal_detail, q.DEAL_DETAIL, True),
    (r.weekly_open_deal_snapshots, q.WEEKLY_OPEN_DEAL_SNAPSHOTS, False),
    (r.weekly_deal_bridge, q.WEEKLY_DEAL_BRIDGE, False),
    (r.forecast_accuracy, q.FORECAST_ACCURACY, False),
    (r.won_deal_customer_match, q.WON_DEAL_CUSTOMER_MATCH, False),
    (r.stage_age_stale_deals, q.STAGE_AGE_STALE_DEALS, False),
    (r.record_search, q.RECORD_SEARCH, False),
    (r.record_lookup, q.RECORD_LOOKUP, False),
    (sr.saas_summary, sq.SAAS_SUMMARY, False),
]


@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, report, sql, ordered):
    assert_same(report(spark, sf_dir), duck, sql, ordered=ordered)


def test_last_snapshot_equals_coverage(spark, sf_dir):
    snaps = sorted(r.weekly_open_deal_snapshots(spark, sf_dir).collect(), key=lambda x: x.pulled_at)
    cov = r.deal_coverage(spark, sf_dir).collect()[0]
    assert snaps[-1].open_count == cov.open_count
    assert snaps[-1].open_amount == cov.open_amount
    assert snaps[-1].weighted_amount == cov.weighted_amount


def pulled(spark, rows):
    """Made-up pulls: (id, day, amount, close day, closed, won, probability)."""
    columns = "id, fetched_at, amount, closedate, hs_is_closed, hs_is_closed_won, hs_deal_stage_probability".split(", ")
    types = "id string, day string, " + ", ".join(f"{c} string" for c in columns[2:])
    pulls = spark.createDataFrame(rows, types).withColumn("fetched_at", F.expr("cast(day as timestamp)")).drop("day")
    return pulls.withColumns({c: F.lit(None).cast("string") for c in DEAL_PROPERTIES if c not in columns})


def test_deal_bridge_by_hand(spark):
    raw = pulled(spark, [
        ("a", "2025-01-06", "100", None, "false", "false", "0.5"),
        ("b", "2025-01-06", "50", None, "true", "true", "1"),  # first seen closed: moves nothing
        ("a", "2025-01-13", "120", None, "false", "false", "0.5"),
        ("b", "2025-01-13", "60", None, "false", "false", "0.5"),
        ("c", "2025-01-20", "7", None, "false", "false", "0.1"),
        ("a", "2025-01-27", "130", None, "true", "true", "1"),
        ("b", "2025-01-27", "10", None, "true", "false", "0"),
        ("b", "2025-01-27", "10", None, "true", "false", "0"),
    ])
    got = sorted(tuple(map(int, r[1:])) for r in deal_history.weekly_deal_bridge(raw).collect())
    # opening, created, reopened, repriced, won, lost, closing
    assert got == [(0, 100, 0, 0, 0, 0, 100), (100, 0, 60, 20, 0, 0, 180), (180, 7, 0, 0, 0, 0, 187), (187, 0, 0, 0, 120, 60, 7)]


def test_forecast_accuracy_by_hand(spark):
    raw = pulled(spark, [
        ("won", "2025-01-06", "100", "2025-03-01", "false", "false", "0.9"),
        ("won", "2025-03-03", "90", "2025-03-02", "true", "true", "1"),
        ("late", "2025-01-06", "40", "2025-02-01", "false", "false", "0.5"),
        ("late", "2025-04-07", "45", "2025-04-05", "true", "true", "1"),  # slipped from one quarter, unforecast in the next
        ("gone", "2025-01-06", "30", "2025-02-01", "false", "false", "0.1"),
        ("gone", "2025-02-03", "30", "2025-02-02", "true", "false", "0"),
        ("new", "2025-01-13", "8", "2025-01-10", "true", "true", "1"),
    ])
    got = {(str(r["quarter"]), r["category"]): (r["deal_count"], *map(float, r[3:])) for r in deal_history.forecast_accuracy(raw).collect()}
    assert got == {
        ("2025-01-01", "commit"): (1, 100, 90, 0, 0, 0.9),
        ("2025-01-01", "best_case"): (1, 40, 0, 0, 40, 0),
        ("2025-01-01", "early"): (1, 30, 0, 30, 0, 0),
        ("2025-01-01", "unforecast"): (1, 0, 8, 0, 0, 0),
        ("2025-04-01", "commit"): (0, 0, 0, 0, 0, 0),
        ("2025-04-01", "best_case"): (0, 0, 0, 0, 0, 0),
        ("2025-04-01", "early"): (0, 0, 0, 0, 0, 0),
        ("2025-04-01", "unforecast"): (1, 0, 45, 0, 0, 0),
    }


def test_age_quantiles_rank_error(spark, sf_dir, duck):
    ages = {}
    for row in duck.execute(q.DEAL_AGING.replace("SELECT deal_id,", "SELECT pipeline_id, deal_id,")).fetchall():
        ages.setdefault(row[0], []).append(row[-1])
    got = r.approx_deal_age_quantiles(spark, sf_dir).collect()
    assert {g.pipeline_id for g in got} == set(ages)
    for g in got:
        vals = sorted(ages[g.pipeline_id])
        n = len(vals)
        assert g.open_deals == n
        for qv, v in [(0.5, g.p50), (0.9, g.p90)]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (g, v)
            assert min(abs(rk - qv * n) for rk in ranks) <= max(1.0, 0.01 * n)


def test_stage_conversion_and_duration_by_hand(spark):
    stages = spark.createDataFrame(
        [("p", "a", 0, False), ("p", "b", 1, False), ("p", "won", 2, True)],
        "pipeline_id string, stage_id string, display_order int, is_closed boolean",
    )
    # Deal 1 runs through, deal 2 never leaves a, deal 3 falls back from b to a.
    entries = [(1, "a", 1), (1, "b", 3), (1, "won", 10), (2, "a", 1), (3, "b", 1), (3, "a", 2)]
    history = spark.createDataFrame(entries, "deal_id long, stage_id string, day int").selectExpr(
        "deal_id", "stage_id", "make_timestamp(2025, 3, day, 0, 0, 0) as entered_at"
    )
    got = {r["stage_id"]: (r["entered"], r["advanced"], r["rate"]) for r in deals.stage_conversion(history, stages).collect()}
    assert got == {"a": (3, 1, pytest.approx(1 / 3, abs=1e-4)), "b": (2, 1, pytest.approx(0.5))}
    stays = {r["stage_id"]: (r["stays"], r["median_days"]) for r in deals.stage_duration(history).collect()}
    assert stays == {"a": (1, 2.0), "b": (2, 4.0)}
