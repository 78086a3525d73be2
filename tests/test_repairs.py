"""Numbered feeds, staging on first use, failed runs and rare letters (all rows are made up)."""

from __future__ import annotations

import pytest

from helpers import base_tables
from tillroll.functions.text import title_case
from tillroll.operators.cleaning import clean_all
from tillroll.plans.staging import StagedCleaning
from tillroll.session import new_work_dir


def test_a_dimension_is_staged_alone_and_again_when_lost(spark):
    raw = base_tables(spark)
    staged = StagedCleaning(spark, {"customers": raw["customers"]}, new_work_dir(spark, "test-staging"))
    assert staged["customers"].clean.count() == 2  # the other tables are not even there
    staged.folder = new_work_dir(spark, "test-moved")
    assert staged["customers"].clean.count() == 2


def test_orders_beyond_the_stored_amounts_are_quarantined(spark):
    orders = [("O-0000000001", "2025-01-02", "C-00000001", "P-000001", "1000000", "0", "1000000000", "Completed"),
              ("O-0000000002", "2025-01-02", "C-00000001", "P-000001", "2", "0", "10", "Completed")]
    cleaned = clean_all(base_tables(spark, orders))["orders"]
    assert [r.order_id for r in cleaned.clean.collect()] == ["O-0000000002"]
    assert cleaned.issues.count() == 1


def test_title_case_twice_is_title_case(spark):
    names = spark.createDataFrame([("ßeta",), ("ﬁnland",), ("İZMİR",), ("o'neil",)], "name string")
    once = [r[0] for r in names.select(title_case("name")).collect()]
    assert once == ["Sseta", "Finland", "İzmir", "O'Neil"]
    assert once == [r[0] for r in names.select(title_case(title_case("name"))).collect()]
