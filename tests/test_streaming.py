"""Streaming ingestion over small landing folders written by the test.

The subscriber rows here are made up for the test: a four-column layout with
the rule ``y IS NOT NULL``.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from churnwise.contract import ColumnContract, ColumnRule
from churnwise.sources.tables import TableStore, open_stored_tables

CONTRACT = ColumnContract(
    (ColumnRule(1, "id", "keep", "bigint", False), ColumnRule(2, "v", "parse_decimal_comma", "double", False),
     ColumnRule(3, "t", "keep", "string", True, "none"), ColumnRule(4, "y", "keep", "int", False)),
    flags=(), label="y", key="id")


def _write(folder: str, name: str, text: str, mtime: float) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return os.path.join(root, "customer_care"), os.path.join(root, "state")


def test_tables_outlive_the_session_catalog_and_roots_share_none(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "one"), "dev")
    for rows in (3, 5):
        store.overwrite(spark.range(rows), "numbers", "Some numbers", "gold")
    spark.sql(f"DROP DATABASE `{store.database}` CASCADE")
    for _ in range(2):
        found = open_stored_tables(spark.newSession(), str(tmp_path / "one")).collect()
        assert [tuple(r) for r in found] == [("dev", "numbers", "gold", 5)]
    assert store.metadata("numbers") == ("Some numbers", "gold")
    assert open_stored_tables(spark, str(tmp_path / "two")).count() == 0
