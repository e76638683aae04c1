"""Rows whose groups are small are divided over tasks before they are combined."""

from __future__ import annotations

import pytest
from supplier_mart.plans import mart


def test_preview_sample_is_taken_from_divided_lines(spark, sf0001):
    plan = mart.preview_sample(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
