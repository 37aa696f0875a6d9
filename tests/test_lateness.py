"""Tests for dropping and reporting late rows when streams are joined in actual arrival order."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.comparing import rows_of, select
from tillstream.messages import MESSAGE_KEY
from tillstream.plans import matching, sql

ON_TIME_MATCHES_SQL = """
    WITH punctual AS (SELECT entity, partitionid, sequencenumber FROM arrivals WHERE lateness < 30000000)
    SELECT territory, customerid, transaction_item, view_item, view_time, trans_time
    FROM follow_ups JOIN territories USING (state)
    WHERE ('transaction', partitionid, sequencenumber) IN (FROM punctual)
      AND ('itemview', view_partition, view_number) IN (FROM punctual)
"""


def to_row_multiset(rows: list[dict]) -> Counter:
    return Counter(tuple(row.values()) for row in rows)


def test_each_late_row_is_reported_once(spark, archives, tmp_path, caplog):
    matching.views_after_purchase_late_drop(
        spark, archives["awkward"], work_dir=str(tmp_path)
    )
    expected_late_rows = to_row_multiset(
        select(archives["awkward"], "FROM rows_behind_daily_watermark")
    )
    assert (
        rows_of(spark.read.parquet(f"{tmp_path}/late").select("entity", *MESSAGE_KEY))
        == expected_late_rows
    )
    assert f"dropped {expected_late_rows.total()} rows as late" in caplog.text
