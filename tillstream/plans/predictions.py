"""Train models on the earlier part of the archive and apply them to the rest."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.follow_ups import FOLLOW_UP_SLOT_WIDTH
from tillstream.messages import ID_FIELDS, MESSAGE_KEY, TRANSACTION, decode_purchases
from tillstream.models import demand, follow_up, recommendations, segments
from tillstream.models.outliers import UsualAmounts
from tillstream.plans.run import Run
from tillstream.sources.archive import Archive
from tillstream.workspace import materialize, write_and_reload

TRAINING_END = datetime(2024, 11, 5, tzinfo=UTC)


def follow_up_view_model(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    **settings: Any,
) -> DataFrame:
    """Predict each holdout purchase's probability of a follow-up view, and return it with the actual label."""
    with Run(spark, folder, **settings) as run:
        hot_customers = run.archive.hot_customers(FOLLOW_UP_SLOT_WIDTH)
        labelled = follow_up.label_purchases(
            run.archive.purchases(*ID_FIELDS), run.archive.views(), hot_customers
        )
        labelled = write_and_reload(labelled, run.folder("labels"))
        follow_up.train(
            labelled.filter(_enqueued_before(training_end)), run.folder("model")
        )
        holdout = decode_purchases(
            run.stream(TRANSACTION).filter(~_enqueued_before(training_end)), ID_FIELDS
        )
        scores = run.drain_to_files(
            follow_up.score(holdout, run.folder("model")), "scores"
        )
    return labelled.select(*MESSAGE_KEY, "followed").join(
        _deduplicate_scores(scores), list(MESSAGE_KEY)
    )


def sale_amount_outliers(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    **settings: Any,
) -> DataFrame:
    """Fit a baseline sale amount per item and flag high outliers in the holdout purchase stream."""
    fields = ("itemid", "totalsaleamount")
    with Run(spark, folder, **settings) as run:
        UsualAmounts.train(
            run.archive.purchases(*fields).filter(_enqueued_before(training_end)),
            run.folder("model"),
        )
        holdout = decode_purchases(
            run.stream(TRANSACTION).filter(~_enqueued_before(training_end)), fields
        )
        scores = run.drain_to_files(
            UsualAmounts.load(spark, run.folder("model")).score(holdout), "scores"
        )
    return _deduplicate_scores(scores)


def item_recommendations(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    neighbours: int = recommendations.NEIGHBOURS,
    work_dir: str | None = None,
) -> DataFrame:
    """Recommend ten items per customer, based on views and purchases before ``training_end``.

    ``neighbours`` is the k of the k-nearest-neighbour model: the number of similar items considered per item.
    """
    with Run(spark, folder, work_dir) as run:
        purchases = run.archive.purchases(*ID_FIELDS).filter(
            _enqueued_before(training_end)
        )
        views = run.archive.views(*ID_FIELDS).filter(_enqueued_before(training_end))
        output_table = run.table("recommendations")
        output_table.replace(
            recommendations.recommend(purchases, views, neighbours=neighbours)
        )
    return output_table.read()


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into five segments by views, purchases and spend."""
    archive = Archive(spark, folder)
    purchases = archive.purchases("customerid", "totalsaleamount")
    views = archive.views("customerid")
    return segments.segment_customers(segments.customer_activity(purchases, views))


def territory_demand_forecast(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    hours: int = 48,
) -> DataFrame:
    """Return forecast and actual hourly purchase counts per territory for the ``hours`` after ``training_end``."""
    archive = Archive(spark, folder)
    actual = materialize(
        demand.hourly_demand(archive.purchases("state"), archive.table("territories")),
        "demand",
    )
    forecast = demand.forecast_demand(actual, training_end, hours)
    comparison = forecast.join(actual, ["territory", "hour_start"], "left").fillna(
        {"actual": 0}
    )
    return comparison.select("territory", "hour_start", "actual", "forecast")


def _enqueued_before(cutoff: datetime) -> Column:
    return F.col("enqueuedtime") < F.lit(cutoff)


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Drop duplicate scores. Redelivered messages score identically, so the scoring stream can stay stateless."""
    return scores.distinct()
