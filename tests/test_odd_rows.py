"""Every report against its reference SQL on the small odd copy (nulls, repeated rows and keys)."""

import os

import pytest

from tests import test_deals, test_ledger, test_quality, test_subscriptions
from tests.conftest import data_root
from tests.oracle import assert_same, duck_for

CASES = (
    [(r, s) for r, s in test_subscriptions.CASES]
    + [(r, s) for r, s, _ in test_deals.CASES]
    + [(r, s) for r, s in test_ledger.CASES]
    + [(r, s) for r, s, _ in test_quality.CASES]
)


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd folder")
    return path, duck_for(path)


@pytest.mark.parametrize("report,sql", CASES, ids=[f"{r.__module__.split('.')[-1]}.{r.__name__}" for r, _ in CASES])
def test_odd_rows_match(spark, odd, report, sql):
    path, con = odd
    assert_same(report(spark, path), con, sql)
