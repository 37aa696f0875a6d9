"""Predict, at purchase time, the probability that the customer goes on to view another item.

The log-odds are a sum of effects, one for each factor of the purchase. Factors are fitted sequentially,
each on the residuals of the previous ones, so training takes one aggregation per factor.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.jobs.follow_ups import FOLLOW_UP_WINDOW, count_following_views
from tillstream.messages import ID_FIELDS, MESSAGE_KEY, filter_decoded
from tillstream.operators.lookup import join_lookup
from tillstream.operators.shards import HotKeys
from tillstream.workspace import write_and_reload

# The channel is the publisher's prefix (e.g. web-03, till-07); customers browse far less at a till than in the app.
# Channel is fitted last: it has a few large levels, so fitting it also calibrates the overall mean.
_FACTORS = {
    "overall": "'all'",
    "customer": "customerid",
    "item": "itemid",
    "channel": "split_part(coalesce(publisher, ''), '-', 1)",
}
# Smoothing prior worth about 24 purchases at the expected rate, which shrinks the effects of rare levels toward zero.
_PRIOR_WEIGHT = 6
_PROBABILITY = "1 / (1 + exp(-log_odds))"


def label_purchases(
    purchases: DataFrame, views: DataFrame, hot_customers: HotKeys
) -> DataFrame:
    """Label each purchase message that has customer and item ids with whether a view ``followed`` it."""
    view_counts = count_following_views(
        purchases, views, {"views": FOLLOW_UP_WINDOW}, ["publisher"], hot_customers
    )
    return view_counts.selectExpr("* EXCEPT (views)", "views > 0 AS followed")


def train(labelled: DataFrame, folder: str) -> None:
    """Fit the effects on labelled purchases and save one table per factor in a new folder.

    Each purchase is weighted by the variance of its current prediction. Purchases from shared accounts,
    which are always followed by a view, therefore have negligible influence on item and channel effects.
    """
    smoothed_rate = f"(hits + {_PRIOR_WEIGHT} * expected) / (weight + {_PRIOR_WEIGHT})"
    for index, factor in enumerate(_FACTORS):
        predictions = _with_log_odds(
            labelled, folder, list(_FACTORS)[:index]
        ).selectExpr("*", f"{_PROBABILITY} AS chance")
        levels = predictions.selectExpr(
            "*", "chance * (1 - chance) + 1E-9 AS weight"
        ).groupBy(F.expr(_level_expr(factor)))
        levels = levels.agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight * int(followed)) AS hits"),
            F.expr("sum(weight * chance) / sum(weight) AS expected"),
        )
        write_and_reload(
            levels.selectExpr(
                "level", f"{_logit(smoothed_rate)} - {_logit('expected')} AS effect"
            ),
            f"{folder}/{factor}",
        )


def score(purchases: DataFrame, folder: str) -> DataFrame:
    """Return the saved model's ``probability`` for each batch or streaming purchase with customer and item ids."""
    valid_purchases = filter_decoded(purchases, *ID_FIELDS).select(
        *MESSAGE_KEY, *ID_FIELDS, "publisher"
    )
    return _with_log_odds(valid_purchases, folder, _FACTORS).selectExpr(
        *MESSAGE_KEY, f"{_PROBABILITY} AS probability"
    )


def _with_log_odds(
    purchases: DataFrame, folder: str, factors: Iterable[str]
) -> DataFrame:
    """Add ``log_odds``, the sum of the saved effects of ``factors``. Levels unseen in training contribute zero."""
    scored = purchases.selectExpr("*", "0D AS log_odds")
    for factor in factors:
        effects = scored.sparkSession.read.parquet(f"{folder}/{factor}")
        scored = join_lookup(
            scored.selectExpr("*", _level_expr(factor)), effects, "level", "left"
        )
        scored = scored.selectExpr(
            *purchases.columns, "log_odds + coalesce(effect, 0) AS log_odds"
        )
    return scored


def _level_expr(factor: str) -> str:
    return f"{_FACTORS[factor]} AS level"


def _logit(probability: str) -> str:
    """Build the SQL expression for the log-odds of a probability, with an epsilon to keep it finite at 0 and 1."""
    return f"ln(({probability} + 1E-9) / (1 - {probability} + 1E-9))"
