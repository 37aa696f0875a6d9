"""Running sales totals by state and by territory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, format_duration, utc_date
from tillstream.functions.sales import sales_rollup_aggregates, sales_aggregates
from tillstream.messages import SALE_FIELDS, filter_decoded
from tillstream.operators.lookup import join_lookup
from tillstream.sources.territories import territory_or_default, parse_uploads
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import (
    append_with_batch_number,
    merge_into,
    upsert_aggregates,
)
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.rules import Aggregate
from tillstream.tables.table import Table

# Column name that dashboards display for the sales total.
TOTAL_SALES = "total sales"


def aggregate_sales_by_state(purchases: DataFrame) -> DataFrame:
    """Return total sales per state. Purchases with a null state form one group."""
    return purchases.groupBy("state").agg(F.sum("totalsaleamount").alias(TOTAL_SALES))


def by_territory(
    purchases: DataFrame, territories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return total sales per territory. A sale is counted once per ``territories`` row matching its state."""
    territory_sales = join_lookup(
        purchases.select(*SALE_FIELDS), territories, "state", how
    )
    return territory_sales.groupBy("territory").agg(
        F.sum("totalsaleamount").alias(TOTAL_SALES)
    )


def by_territory_with_default(
    purchases: DataFrame, territories: DataFrame
) -> DataFrame:
    """Return total sales per territory, using a default label for sales with no territory.

    The label is applied after aggregation, so a real territory with the same name keeps its own row.
    """
    return by_territory(purchases, territories, "left").withColumn(
        "territory", territory_or_default()
    )


def daily_item_sales_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["sale_date", "itemid"])


def maintain_daily_item_sales(purchases: DataFrame, sales_table: KeyedTable) -> Job:
    """Upsert sales metrics per item and UTC day while that day's window is open.

    Each batch writes only the items sold in it. A day's state is evicted once the watermark passes its end.
    """
    grouped = filter_decoded(purchases, "itemid").groupBy(
        F.window("enqueuedtime", format_duration(DAY)), "itemid"
    )
    running_totals = grouped.agg(*sales_aggregates())
    daily_sales = running_totals.select(
        utc_date("window.start").alias("sale_date"),
        "itemid",
        "purchases",
        "total_sales",
    )
    return upsert_aggregates(daily_sales, sales_table).without_idle_batches()


def snapshot_state_totals(purchases: DataFrame, snapshots: Table) -> Job:
    """Append a full snapshot of the running totals per state after every batch."""
    running_totals = purchases.groupBy("state").agg(
        *sales_aggregates(), F.max("deliveredtime").alias("last_delivery")
    )
    return append_with_batch_number(running_totals, snapshots, mode="complete")


def get_dated_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with their latest delivery date and the number of rows each batch added per state."""
    previous_count = F.lag("purchases", default=0).over(
        Window.partitionBy("state").orderBy("batch_no")
    )
    return snapshots.select(
        F.max(utc_date("last_delivery"))
        .over(Window.partitionBy("batch_no"))
        .alias("batch_date"),
        "state",
        "total_sales",
        (F.col("purchases") - previous_count).alias("batch_rows"),
    )


def aggregate_territory_sales_as_of(
    purchases: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Aggregate purchases and sales per mapping file and territory, using the mapping in effect at each sale."""
    # Mappings are maintained manually, so the upload history fits in a small array that every row can search.
    timeline = uploads.agg(
        F.sort_array(F.collect_list(F.struct("uploadedtime", "filename")))
    ).scalar()
    effective_filename_sql = "try_element_at(filter(timeline, upload -> upload.uploadedtime <= enqueuedtime), -1).filename"
    # A grouping key cannot contain a subquery; the explode prevents the optimizer from inlining it there.
    with_timeline = purchases.withColumn("timeline", timeline).withColumn(
        "timeline", F.expr("explode(array(timeline))")
    )
    state_sales = with_timeline.groupBy(
        F.expr(effective_filename_sql).alias("filename"), "state"
    ).agg(*sales_aggregates())
    territory_sales = state_sales.join(
        parse_uploads(uploads), ["filename", "state"], "left"
    )
    return territory_sales.groupBy(
        "filename", territory_or_default().alias("territory")
    ).agg(*sales_rollup_aggregates())


def territory_sales_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        folder,
        ["filename", "territory"],
        Aggregate({"purchases": "sum", "total_sales": "sum"}),
    )


def maintain_territory_sales_as_of(
    purchases: DataFrame, read_uploads: Callable[[], DataFrame], sales_table: KeyedTable
) -> Job:
    """Incrementally update territory totals, picking up new territory mappings as they are uploaded.

    Each batch reloads the uploads and adds to the stored totals, so a new mapping requires no restart
    and never reassigns a sale that has already been attributed.
    """
    sales = purchases.select("enqueuedtime", *SALE_FIELDS)
    return merge_into(
        sales,
        sales_table,
        lambda batch_df: aggregate_territory_sales_as_of(batch_df, read_uploads()),
    )
