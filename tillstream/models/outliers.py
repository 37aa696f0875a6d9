"""Per-item sale amount baselines for detecting high outliers caused by data entry errors."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.messages import MESSAGE_KEY, deduplicate_messages
from tillstream.operators.lookup import join_lookup
from tillstream.workspace import write_and_reload

# Large orders reach several times an item's median, while a misplaced decimal point gives 100 times.
SUSPICIOUS_FACTOR = 15
# Weight of the prior (the median across items), expressed as a number of the item's own sales.
_PRIOR_SALES = 0.25


@dataclass(frozen=True)
class UsualAmounts:
    """Median sale amounts per item, which are robust to outliers in the training data."""

    items: DataFrame
    typical: float | None

    @staticmethod
    def train(purchases: DataFrame, folder: str) -> None:
        sales = deduplicate_messages(
            _filter_priced_purchases(purchases), "itemid", "totalsaleamount"
        )
        items = sales.filter(F.col("totalsaleamount") < math.inf).groupBy("itemid")
        items = items.agg(
            F.percentile_approx("totalsaleamount", 0.5).alias("median"),
            F.count("*").alias("sales"),
        )
        items = write_and_reload(items, f"{folder}/items")
        write_and_reload(
            items.agg(F.percentile_approx("median", 0.5).alias("median")),
            f"{folder}/typical",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> UsualAmounts:
        items = spark.read.schema("itemid BIGINT, median DOUBLE, sales BIGINT").parquet(
            f"{folder}/items"
        )
        return cls(
            items,
            spark.read.schema("median DOUBLE")
            .parquet(f"{folder}/typical")
            .first()["median"],
        )

    def score(self, purchases: DataFrame) -> DataFrame:
        """Return ``usual_amount`` and ``flagged`` for each purchase with an item id and a positive amount.

        Unseen items fall back to the median across items. A model trained on no sales flags nothing.
        """
        valid_purchases = _filter_priced_purchases(purchases).select(
            *MESSAGE_KEY, "itemid", "totalsaleamount"
        )
        prior_amount = (
            F.col("totalsaleamount") if self.typical is None else F.lit(self.typical)
        )
        item_weight = F.col("sales") / (F.col("sales") + _PRIOR_SALES)
        baseline = F.coalesce(
            F.pow("median", item_weight) * F.pow(prior_amount, 1 - item_weight),
            prior_amount,
        )
        return join_lookup(valid_purchases, self.items, "itemid", "left").select(
            *valid_purchases.columns,
            baseline.alias("usual_amount"),
            (F.col("totalsaleamount") > SUSPICIOUS_FACTOR * baseline).alias("flagged"),
        )


def _filter_priced_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.filter("itemid IS NOT NULL AND totalsaleamount > 0")
