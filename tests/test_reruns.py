"""Inputs that change between runs, and loads that are refused."""

from __future__ import annotations

from pathlib import Path

import pytest
from helpers import base_tables

from tillroll.operators.cleaning import clean_all
from tillroll.plans.staging import input_signature, is_readable
from tillroll.session import checkpoint_root, new_work_dir, remove_work_dirs
from tillroll.sources.warehouse import ConstraintViolation, Warehouse


def test_every_replaced_file_is_noticed(spark, tmp_path):
    path = str(tmp_path / "in put")
    for i in range(6):
        spark.range(i * 10, i * 10 + 10).coalesce(1).write.mode("append").parquet(path)
    files = sorted((tmp_path / "in put").glob("*.parquet"))
    seen = {input_signature({"orders": spark.read.parquet(path)})}
    assert {input_signature({"orders": spark.read.parquet(path)})} == seen
    for i, file in enumerate(files):
        spark.range(10).coalesce(1).write.parquet(f"{tmp_path}/new-{i}")
        file.write_bytes(next((tmp_path / f"new-{i}").glob("*.parquet")).read_bytes())
        (tmp_path / "in put" / f".{file.name}.crc").unlink(missing_ok=True)
        seen.add(input_signature({"orders": spark.read.parquet(path)}))
        assert len(seen) == i + 2


def test_a_refused_load_changes_nothing(spark):
    order = ("O-0000000001", "2025-01-02", "C-00000001", "P-000001", "1", "0", "10", None)
    clean = {t: c.clean for t, c in clean_all(base_tables(spark, [order])).items()}
    warehouse = Warehouse(spark, new_work_dir(spark, "test-refused"))
    warehouse.load_full(clean)
    before = {t: sorted(map(repr, df.collect())) for t, df in warehouse.tables().items()}
    doubled = {**clean, "customers": clean["customers"].limit(1), "orders": clean["orders"].union(clean["orders"])}
    with pytest.raises(ConstraintViolation):
        warehouse.load_full(doubled)
    assert {t: sorted(map(repr, df.collect())) for t, df in warehouse.tables().items()} == before


def test_only_own_work_folders_are_removed(spark, tmp_path):
    own, kept = new_work_dir(spark, "test-removed"), new_work_dir(spark, "test-kept")
    for path in (own, kept, str(tmp_path / "other")):
        spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        remove_work_dirs(spark, own, str(tmp_path / "other"))
    remove_work_dirs(spark, own)
    assert not is_readable(spark, own) and is_readable(spark, kept) and is_readable(spark, str(tmp_path / "other"))


def test_incremental_loads_leave_no_work_folders(spark):
    order = ("O-0000000001", "2025-01-02", "C-00000001", "P-000001", "1", "0", "10", None)
    clean = {t: c.clean for t, c in clean_all(base_tables(spark, [order])).items()}
    warehouse = Warehouse(spark, new_work_dir(spark, "test-incremental"))
    work = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(work.glob("new-*"))
    assert [r["loaded_rows"] for r in warehouse.load_incremental(clean).collect()] == [2, 2, 1, 0]
    assert [r["loaded_rows"] for r in warehouse.load_incremental(clean).collect()] == [0, 0, 0, 0]
    assert set(work.glob("new-*")) == before
