"""The row comparison used by the SQL tests notices a wrong answer."""

from __future__ import annotations

import pytest

from balancete.plans import reports
from balancete.plans.sql import load
from tests.conftest import assert_same_rows


def test_comparison_rejects_other_columns(spark, sf_dir):
    with pytest.raises(AssertionError):
        assert_same_rows(reports.account_balances(spark, sf_dir), sf_dir, load("account_activity"))
