"""Apply customer erasure requests to raw and keyed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.lookup import join_lookup
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.table import PART_NAME, Table
from tillstream.workspace import scratch_folder, write_and_reload


def erase_customers(table: Table, requests: DataFrame) -> list[str]:
    """Delete all rows for each ``customerid`` in ``requests`` and return obsolete folders that may still contain them.

    A raw row matches on the customer ID in its body or its partition key. Nulls never match. Only parts
    containing matching rows are rewritten, in a single commit, so the operation is atomic and idempotent.
    The caller must delete the returned folders to complete the erasure.
    """
    if isinstance(table, KeyedTable):
        # Compact first, or deleting a key's latest row would expose the row it superseded.
        table.consolidate()
    snapshot = table.snapshot()
    with scratch_folder(table.spark, "erasure-requests") as folder:
        requested_ids_df = write_and_reload(
            requests.selectExpr("string(customerid) AS owner", "true AS listed")
            .dropna()
            .distinct(),
            folder,
        )
        existing_df = table.scan(snapshot)
        partition_col = F.expr(f"string({table.partition_by or 'NULL'}) AS partition")
        customer_ids_df = existing_df.select(
            PART_NAME,
            partition_col,
            F.explode(F.array(*_customer_id_exprs(existing_df))).alias("owner"),
        )
        affected_part_keys = (
            join_lookup(customer_ids_df, requested_ids_df, "owner")
            .select(PART_NAME, "partition")
            .distinct()
        )
        affected_part_keys = set(map(tuple, affected_part_keys.collect()))
        if affected_parts := [
            part
            for part in snapshot.parts
            if (part.name, part.partition) in affected_part_keys
        ]:
            rows = table.scan(snapshot, affected_parts).drop(PART_NAME)
            for customer_id in _customer_id_exprs(rows):
                flagged_df = join_lookup(
                    rows.withColumn("owner", customer_id),
                    requested_ids_df,
                    "owner",
                    "left",
                )
                rows = flagged_df.filter("listed IS NULL").select(rows.columns)
            table.commit(snapshot, rows, affected_parts)
    return table.unused_paths()


def _customer_id_exprs(rows: DataFrame) -> list[Column]:
    """Return a string expression for each field that can hold a row's customer ID."""
    if "customerid" in rows.columns:
        return [F.col("customerid").cast("string")]
    payload_ids = [
        F.col("data")[entity]["customerid"]
        for entity in rows.schema["data"].dataType.names
    ]
    return [
        *(customer_id.cast("string") for customer_id in payload_ids),
        F.col("partitionkey"),
    ]
