"""CRM pull upserts: newest pull wins, re-applying is harmless, a stop resumes cleanly."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.deals import dedup_latest
from tallyloom.plans import deal_sql
from tallyloom.plans.loads import load_extract_batches, loaded_extract, upsert_deal_pulls
from tallyloom.sinks import merge
from tallyloom.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same

TYPED_CURRENT = deal_sql.DEALS_CTE.join(["WITH ", " SELECT * EXCLUDE (is_open, is_lost) FROM deals"])


def test_upsert_stop_and_resume(spark, sf_dir, duck, tmp_path, monkeypatch):
    source, target = str(tmp_path / "source"), str(tmp_path / "deals")
    read_table(spark, sf_dir, "crm_deals").repartition(6).write.parquet(source)
    merged = []

    def stop_after_merging(rows, *args, **kwargs):
        merge.merge_rows(rows, *args, **kwargs)
        merged.append(1)
        if len(merged) == 2:
            raise RuntimeError("stopped")  # the second batch is stored, but not recorded

    monkeypatch.setattr("tallyloom.streaming.runs.merge_rows", stop_after_merging)
    with pytest.raises(Exception, match="stopped"):
        upsert_deal_pulls(spark, source, target, batch_bytes=1)
    assert_same(upsert_deal_pulls(spark, source, target, batch_bytes=1), duck, TYPED_CURRENT)
    assert len(merged) == 7  # six files, one of them merged twice
    upsert_deal_pulls(spark, source, target)
    assert len(merged) == 7


def _pull(spark, folder, rows):
    """Land made-up deal rows: (id, day of January 2025, amount)."""
    utc = dt.timezone.utc
    rows = [(i, dt.datetime(2025, 1, day, 6, tzinfo=utc), "Deal", amount, "s", "p", *[None] * 8) for i, day, amount in rows]
    spark.createDataFrame(rows, SCHEMAS["crm_deals"]).coalesce(1).write.mode("append").parquet(folder)


def test_older_pull_never_overwrites(spark, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "deals")
    _pull(spark, source, [("d1", 13, "200.00")])
    upsert_deal_pulls(spark, source, target)
    _pull(spark, source, [("d1", 6, "100.00")])
    assert [str(r.amount) for r in upsert_deal_pulls(spark, source, target).collect()] == ["200.00"]


def test_late_pull_of_a_new_deal_is_applied(spark, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "deals")
    _pull(spark, source, [("d1", 13, "200.00")])
    upsert_deal_pulls(spark, source, target)
    _pull(spark, source, [("d2", 6, "50.00")])  # only seen in a pull that arrives late
    assert {r.deal_id for r in upsert_deal_pulls(spark, source, target).collect()} == {"d1", "d2"}


def _land(spark, folder, txn_id, day, modified):
    """Land a made-up batch with one transaction, its detail line and its ledger line."""

    def row(table, **values):
        schema = SCHEMAS[table]
        rows = spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{table}")

    row("erp_transactions", txn_id=txn_id, trandate=day, last_modified=modified)
    row("erp_transaction_lines", txn_id=txn_id, line_id=1)
    row("ledger_lines", txn_id=txn_id, line_id=1, posting_period_id=1)


@pytest.mark.parametrize("batch_bytes", [1, 1 << 30])
def test_moved_header_and_late_batch(spark, tmp_path, batch_bytes):
    utc = dt.timezone.utc
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    _land(spark, landing, 1, dt.date(2025, 1, 20), dt.datetime(2025, 1, 20, tzinfo=utc))
    _land(spark, landing, 1, dt.date(2025, 2, 3), dt.datetime(2025, 2, 10, tzinfo=utc))
    load_extract_batches(spark, landing, target, batch_bytes)
    _land(spark, landing, 2, dt.date(2025, 1, 10), dt.datetime(2025, 1, 10, tzinfo=utc))
    headers = load_extract_batches(spark, landing, target, batch_bytes)
    assert {(r.txn_id, r.trandate) for r in headers.collect()} == {(1, dt.date(2025, 2, 3)), (2, dt.date(2025, 1, 10))}
    for name in ("erp_transaction_lines", "ledger_lines"):
        assert sorted(r.txn_id for r in loaded_extract(spark, target, name).collect()) == [1, 2]


def test_merge_touches_only_its_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(i, i % 3 if i % 3 else None, 1) for i in range(30)], "id long, part long, version int")
    merge.merge_rows(rows, path, ["id"], "version", "part")
    files = {f for f in spark.read.parquet(path).inputFiles() if "part=1" in f}
    merge.merge_rows(rows.where("part = 2 or part is null").selectExpr("id", "part", "cast(id % 2 + 1 as int) version"), path, ["id"], "version", "part")
    stored = spark.read.parquet(path)
    assert files == {f for f in stored.inputFiles() if "part=1" in f}
    assert {r["id"]: r["version"] for r in stored.collect()} == {i: 1 if i % 3 == 1 else i % 2 + 1 for i in range(30)}


def test_rows_are_dealt_by_key_before_they_are_merged(spark, tmp_path, monkeypatch):
    parts = []

    def watched(rows, keys, newest):
        places = rows.withColumn("at", F.spark_partition_id()).groupBy(*keys).agg(F.countDistinct("at").alias("n"))
        parts.extend(r["n"] for r in places.collect())
        return dedup_latest(rows, keys, newest)

    monkeypatch.setattr(merge, "dedup_latest", watched)
    rows = spark.range(400, numPartitions=4).selectExpr("id % 100 id", "0 part", "id version")
    merge.merge_rows(rows, str(tmp_path / "table"), ["id"], "version", "part")
    assert parts == [1] * 100
    assert {r["id"]: r["version"] for r in spark.read.parquet(str(tmp_path / "table")).collect()} == {i: 300 + i for i in range(100)}
