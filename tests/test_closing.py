"""Hand-worked rows for what follows the close: locking, late changes, callouts, vendor spend and deal checks."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.functions.ranking import rank_with_totals
from tallyloom.operators import callouts, closing, deal_checks, spend
from tallyloom.sources.tables import SCHEMAS

JAN = dt.date(2025, 1, 1)


def at(month, day, hour=9):
    return dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    """Made-up rows of an extract, given as dicts; columns left out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def status(spark, *rows):
    return spark.createDataFrame(rows, "subsidiary_id long, month date, task_no int, state string, status string, completed_at timestamp")


def test_days_to_lock_count_weekdays_after_the_month(spark):
    locked = {1: at(1, 30), 2: at(2, 1), 3: at(2, 3), 4: at(2, 10, 23), 5: None}  # 1 February is a Saturday
    rows = [(s, JAN, 13, "complete" if t else "blocked", "green" if t else "red", t) for s, t in locked.items()]
    got = closing.close_summary(status(spark, *rows, (5, JAN, 1, "complete", "green", at(2, 3)))).orderBy("subsidiary_id").collect()
    assert [r.days_to_lock for r in got] == [0, 0, 1, 6, None]
    assert (got[4].complete, got[4].blocked, got[4].red, got[4].amber, got[4].green, got[4].locked_at) == (1, 1, 1, 0, 1, None)


def test_post_close_changes(spark):
    summary = spark.createDataFrame([(7, JAN, at(2, 3)), (8, JAN, None)], "subsidiary_id long, month date, locked_at timestamp")
    periods = table(spark, "posting_periods", [
        {"period_id": i, "start_date": JAN, "is_adjust": adjust, "is_quarter": "F", "is_year": "F"} for i, adjust in [(1, "F"), (2, "T")]
    ])
    header = lambda i, entity, period, when: {
        "txn_id": i, "txn_type": "Journal", "subsidiary_id": entity, "posting_period_id": period, "last_modified": when,
    }
    late = header(1, 7, 1, at(2, 4))
    headers = table(spark, "erp_transactions", [
        late, late, header(2, 7, 1, at(2, 3)), header(3, 7, 2, at(2, 4)), header(4, 8, 1, at(2, 4)), header(5, 7, 1, at(3, 1)),
    ])
    line = lambda txn, i, account, amount: {"txn_id": txn, "line_id": i, "account_id": account, "amount": Decimal(amount)}
    ledger = table(spark, "ledger_lines", [
        line(1, 0, 10, "-70.00"), line(1, 0, 10, "-70.00"), line(1, 1, 11, "20.50"), line(1, 2, 12, "49.50"), line(5, 0, 12, "9.00"),
    ])
    classes = spark.createDataFrame([(10, "income"), (11, "income"), (12, "balance")], "account_id long, statement string")
    got = closing.post_close_changes(summary, headers, periods, ledger, classes).collect()
    assert {r.txn_id: r.income_effect for r in got} == {1: Decimal("49.50"), 5: Decimal("0.00")} and len(got) == 2


def test_callouts_name_the_driver_in_the_direction_of_the_line(spark):
    feb = dt.date(2025, 2, 1)
    money = "decimal(18,2)"
    gl = spark.createDataFrame(
        [(1, "Fees", JAN, -100), (1, "Fees", feb, -160), (2, "Old fees", JAN, -20), (3, "Pay", feb, 50), (4, "Rent", JAN, 5),
         (4, "Rent", feb, 5), (5, "Travel", feb, 10)],
        "account_id long, account_name string, period_start date, amount long",
    ).withColumn("amount", F.col("amount").cast(money))
    lines = {1: "Revenue", 2: "Revenue", 3: "People", 4: "Office", 5: "People"}
    classes = spark.createDataFrame(
        [(a, "income", "S", line) for a, line in lines.items()], "account_id long, statement string, section string, line_item string"
    )
    got = callouts.flash_callouts(gl, classes, feb, dt.date(2025, 3, 1)).orderBy("rank").collect()
    assert [(r.rank, r.line_item, r.effect, r.driver_account_name, r.driver_effect, r.net_income_change) for r in got] == [
        (1, "People", -60, "Pay", -50, -20), (2, "Revenue", 40, "Fees", 60, -20),
    ]


def test_vendor_spend(spark):
    bill = lambda i, vendor, day: {"txn_id": i, "txn_type": "VendBill", "entity_id": vendor, "trandate": day}
    headers = table(spark, "erp_transactions", [
        bill(1, 5, dt.date(2023, 3, 1)), bill(2, 5, dt.date(2025, 3, 1)), bill(2, 5, dt.date(2025, 3, 1)), bill(3, 5, dt.date(2025, 3, 9)),
        bill(4, None, dt.date(2024, 6, 1)), bill(5, None, dt.date(2025, 6, 1)), bill(6, 9, dt.date(2025, 7, 1)),
    ])
    main = lambda i, amount: {"txn_id": i, "line_id": 0, "is_mainline": "T", "amount": amount and Decimal(amount)}
    lines = table(spark, "erp_transaction_lines", [
        main(1, "7"), main(2, "10"), main(2, "10"), main(3, "20"), main(4, "40"), main(5, "30"), main(6, None),
        {"txn_id": 2, "line_id": 1, "is_mainline": "F", "amount": Decimal("10")},
    ])
    got = spend.vendor_spend(headers, lines).filter("year = 2025").orderBy("spend_rank").collect()
    assert [(r.vendor_id, r.bill_count, r.months_billed, r.spend, r.previous_spend, r.share, r.running_share) for r in got] == [
        (5, 2, 1, 30, 0, 0.5, 0.5), (None, 1, 1, 30, 40, 0.5, 1.0), (9, 1, 1, 0, 0, 0.0, 1.0),
    ]


def test_ranking_in_stretches_equals_one_window(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 10 == 0).alias("g"), (F.hash("id") % 50).cast("decimal(18,2)").alias("v"))
    order = [F.desc("v"), F.asc("id")]
    one = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("*", F.count("id").over(one).alias("rank"), F.sum("v").over(one).alias("running"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps several stretches for so few rows
    try:
        got = rank_with_totals(rows, "g", order, "v")
        assert sorted(map(tuple, got.drop("total").collect())) == sorted(map(tuple, want.collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_deal_checks(spark):
    # made-up deals with deliberately broken text
    deal = lambda i, **values: {"id": i, "fetched_at": at(2, 3), **values}
    raw = table(spark, "crm_deals", [
        deal("ok", amount=" 5 ", closedate="2025-02-01", hs_is_closed=" TRUE ", dealstage="s1", dealname="n/a"),
        deal("blank", amount="", closedate=" ", hs_is_closed=None, dealstage="\t"),
        deal("bad", amount="1,000", closedate="TBD", hs_is_closed="yes", dealstage="s1 "),
        deal("bad", amount="1,000", closedate="TBD", hs_is_closed="yes", dealstage="s1 "),
    ])
    kinds = {"amount": "number", "closedate": "datetime", "hs_is_closed": "bool", "dealname": "string", "dealstage": "number"}
    properties = table(spark, "crm_properties", [{"object_type": "deals", "name": n, "label": n, "type": t} for n, t in kinds.items()])
    stages = spark.createDataFrame([("s1",), ("s1",), ("s2",)], "stage string")
    got = {r.id: r for r in deal_checks.check_deals(raw, properties, {"dealstage": stages}).collect()}
    assert set(got) == {"ok", "blank", "bad"} and not got["ok"].problems and not got["blank"].problems
    assert {tuple(p) for p in got["bad"].problems} == {
        ("amount", "1,000", "not a number"), ("closedate", "TBD", "not a date"), ("hs_is_closed", "yes", "not a flag"),
        ("dealstage", "s1 ", "unknown id"),
    }
