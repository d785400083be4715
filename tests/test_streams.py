"""Streams: repeats across batches count once, old rows arriving late never win, restarts resume."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyloom.plans.jobs_sql import DEAL_STATE_STREAM as DEAL_STATE
from tallyloom.plans.jobs_sql import LEDGER_BALANCE_STREAM as LEDGER_BALANCES
from tallyloom.sources.tables import read_table
from tallyloom.streaming.deal_state import run_deal_state
from tallyloom.streaming.ledger_balances import run_ledger_balances
from tests.oracle import assert_same


def test_ledger_stream_across_batches_and_restart(spark, sf_dir, duck, tmp_path):
    lines = read_table(spark, sf_dir, "ledger_lines")
    src, run = tmp_path / "src", str(tmp_path / "run")
    # three slices, the last one repeating lines of the first
    slices = [lines.filter(F.pmod("txn_id", F.lit(3)) == k) for k in range(3)]
    slices.append(slices[0].limit(500))
    for i, part in enumerate(slices[:2]):
        part.coalesce(1).write.parquet(str(src / f"batch{i}"))
    first = run_ledger_balances(spark, str(src), "*.parquet", folder=run)
    assert first.count() > 0
    for i, part in enumerate(slices[2:], start=2):
        part.coalesce(1).write.parquet(str(src / f"batch{i}"))
    final = run_ledger_balances(spark, str(src), "*.parquet", folder=run)
    assert_same(final, duck, LEDGER_BALANCES)
    assert final.agg(F.sum("net")).first()[0] == 0


def test_deal_stream_keeps_newest(spark, sf_dir, duck, tmp_path):
    deals = read_table(spark, sf_dir, "crm_deals")
    cut = deals.agg(F.expr("percentile_approx(fetched_at, 0.5)")).first()[0]
    src, run = tmp_path / "src", str(tmp_path / "run")
    # newest pulls arrive first, older pulls later
    deals.filter(F.col("fetched_at") >= F.lit(cut)).coalesce(1).write.parquet(str(src / "newer"))
    run_deal_state(spark, str(src), "*.parquet", folder=run)
    deals.filter(F.col("fetched_at") < F.lit(cut)).coalesce(1).write.parquet(str(src / "older"))
    final = run_deal_state(spark, str(src), "*.parquet", folder=run)
    assert_same(final, duck, DEAL_STATE)


def test_table_as_file_or_folder_gives_the_same_result(spark, small_dir, tmp_path):
    from tallyloom.streaming import deal_state, ledger_balances

    for table, job in (("crm_deals", deal_state.deal_state_stream), ("ledger_lines", ledger_balances.ledger_balance_stream)):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
        as_file, as_folder = job(spark, small_dir), job(spark, str(tmp_path))
        assert as_file.count() > 0
        assert as_file.exceptAll(as_folder).count() == as_folder.exceptAll(as_file).count() == 0
        with pytest.raises(AnalysisException):
            job(spark, f"{tmp_path}/missing")
