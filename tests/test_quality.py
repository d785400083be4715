"""Discovery and data-quality reports against reference SQL."""

import pytest

from tallyloom.operators import quality
from tallyloom.plans import quality_reports as r
from tallyloom.plans import quality_sql as q
from tallyloom.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same

CASES = [
    (r.chart_of_accounts, q.CHART_OF_ACCOUNTS, True),
    (r.dimension_catalog, q.DIMENSION_CATALOG, True),
    (r.dimension_hierarchy, q.DIMENSION_HIERARCHY, False),
    (r.transaction_type_profile, q.TRANSACTION_TYPE_PROFILE, True),
    (r.record_counts, q.RECORD_COUNTS, False),
    (r.field_completeness, q.FIELD_COMPLETENESS, False),
    (r.cross_system_reconciliation, q.CROSS_SYSTEM_RECONCILIATION, False),
    (r.control_totals, q.CONTROL_TOTALS, False),
    (r.unbalanced_transactions, q.UNBALANCED_TRANSACTIONS, False),
    (r.invoice_ledger_tieout, q.INVOICE_LEDGER_TIEOUT, False),
    (r.duplicate_row_report, q.DUPLICATE_ROW_REPORT, False),
]


@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, report, sql, ordered):
    assert_same(report(spark, sf_dir), duck, sql, ordered=ordered)


def test_hierarchy_depth_matches_path(spark, sf_dir):
    for row in r.dimension_hierarchy(spark, sf_dir).collect():
        if row.path is not None:
            assert row.depth == row.path.count(">")


def test_property_catalog(spark, sf_dir):
    # Made-up properties: options out of order, without a place, without a label, and none at all.
    options = [("Won; renewed", "w", 2, False), (" Open ", "o", 1, None), ("Late", "l", None, False), (None, "x", 3, True)]
    rows = [
        ("deals", "stage", " Stage ", "enumeration", None, None, None, None, None, options),
        ("contacts", "stage", "", "string", None, None, None, True, True, []),
    ]
    table = spark.createDataFrame(rows + rows[:1], SCHEMAS["crm_properties"])
    got = {r["object_type"]: (r["label"], r["has_unique_value"], r["options"]) for r in quality.property_catalog(table).collect()}
    assert got == {"deals": ("Stage", False, "Open; Won; renewed; x; Late"), "contacts": ("stage", True, None)}
    catalog = r.property_catalog(spark, sf_dir)
    assert catalog.count() == read_table(spark, sf_dir, "crm_properties").count()
    assert {x[0] for x in catalog.select("object_type").distinct().collect()} == {"deals", "contacts", "companies"}


def test_hierarchy_against_brute_force_with_cycles(spark):
    from tallyloom.operators.hierarchy import resolve_parents

    # made-up units: a 40-deep chain, a two-node cycle with a child below it,
    # a self-loop, and a parent id that names no unit
    edges = [(1, None)] + [(i, i - 1) for i in range(2, 41)]
    edges += [(100, 101), (101, 100), (102, 100), (200, 200), (300, 999), (301, 300)]
    nodes = spark.createDataFrame(edges, "id long, parent_id long")
    parent = dict(edges)

    def walk(n):
        path, seen = [n], {n}
        while parent.get(path[0]) is not None and parent[path[0]] in parent:
            p = parent[path[0]]
            if p in seen:
                return None
            path.insert(0, p)
            seen.add(p)
        return path

    got = {r.id: r for r in resolve_parents(nodes).collect()}
    for n in parent:
        want = walk(n)
        r = got[n]
        if want is None:
            assert (r.root_id, r.depth, r.path) == (None, None, None), n
        else:
            assert (r.root_id, r.depth, list(r.path)) == (want[0], len(want) - 1, want), n
        assert r.parent_missing == (parent[n] is not None and parent[n] not in parent)


def test_unbalanced_transactions_shuffle_each_table_once(spark):
    # Made-up ledger: a balanced transaction with a repeated line, an unbalanced one, one without a header, one without lines.
    ledger = spark.createDataFrame(
        [(1, 1, 5), (1, 2, -5), (1, 2, -5), (2, 1, 7), (3, 1, 0)], "txn_id long, line_id int, amount int"
    ).selectExpr("txn_id", "line_id", "cast(amount as decimal(18,2)) amount")
    report = quality.unbalanced_transactions(spark.createDataFrame([(1,), (2,), (2,), (4,)], "txn_id long"), ledger)
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    got = {(r.txn_id, r.problem, int(r.net), r.line_count) for r in report.collect()}
    assert got == {(2, "unbalanced", 7, 1), (3, "no_header", 0, 1), (4, "no_lines", 0, 0)}
