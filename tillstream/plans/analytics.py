"""Batch reports on sales, customers and items over the archived hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.messages import ID_FIELDS, SALE_FIELDS
from tillstream.reports import customers, items, sales
from tillstream.sources.archive import Archive


def territory_state_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by territory and state, with territory subtotals and a grand total."""
    archive = Archive(spark, folder)
    return sales.territory_rollup(
        archive.purchases(*SALE_FIELDS), archive.table("territories_with_gaps")
    )


def top_items_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most purchased items in each territory."""
    archive = Archive(spark, folder)
    return sales.top_items(
        archive.purchases(*ID_FIELDS, *SALE_FIELDS), archive.table("territories")
    )


def approx_sale_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of the sale amount in each state."""
    return sales.amount_quantiles(Archive(spark, folder).purchases(*SALE_FIELDS))


def new_and_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily buyers and sales, split into new and returning customers."""
    archive = Archive(spark, folder)
    purchases = archive.purchases("customerid", "totalsaleamount")
    return customers.new_and_returning(
        purchases, archive.table("stored_last_transactions")
    )


def follow_up_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare match counts across purchase-to-view window lengths, to help tune the window."""
    hot_customers = Archive(spark, folder).hot_customers(customers.SWEEP_SLOT)
    return customers.window_sweep(
        *_read_purchases_and_views(spark, folder), hot_customers=hot_customers
    )


def purchase_view_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each purchase to the customer's latest view of that item in the preceding 24 hours."""
    return customers.attribute_purchases(
        *_read_purchases_and_views(spark, folder),
        Archive(spark, folder).hot_customers(),
    )


def item_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-item conversion: how many customers who viewed the item went on to buy it."""
    return customers.item_conversion(*_read_purchases_and_views(spark, folder))


def cross_sell_item_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For each item, return the five other items viewed by the most customers right after buying it."""
    return items.cross_sell_pairs(*_read_purchases_and_views(spark, folder))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets (pairs and triples) in customers' same-day purchases."""
    return items.bought_together(Archive(spark, folder).purchases(*ID_FIELDS))


def item_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank items by centrality in the graph linking purchases to follow-up views."""
    return items.rank_items(*_read_purchases_and_views(spark, folder))


def item_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group items that are connected in the graph linking purchases to follow-up views."""
    return items.group_items(*_read_purchases_and_views(spark, folder))


def _read_purchases_and_views(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, folder)
    return archive.purchases(*ID_FIELDS), archive.views(*ID_FIELDS)
