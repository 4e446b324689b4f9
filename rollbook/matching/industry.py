"""Predict an enterprise's industry division from its name.

The model is a decision list (Yarowsky, 1994). Each word in a name is a feature, with an extra
feature for the last word. Each feature predicts its most frequent division, and the most reliable
prediction is used. Training is a count aggregation, inference is a join, and the rules are
human-readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rules import first_match
from rollbook.functions.text import ascii_upper
from rollbook.models.star import StarSchema
from rollbook.operators.crowds import SkewedKeys
from rollbook.sources.scratch import checkpoint, write_scratch_table

# Keys are hashes, so splitting on the first hex digit holds out a uniform 3/16 for testing.
_SPLITS = {
    "unlabelled": "division IS NULL",
    "test": "left(enterprise_key, 1) IN ('0', '1', '2')",
}
# A rule's reliability is the lower bound of the Wilson score interval at this z-score.
_Z_SCORE = 2.5
_WILSON_LOWER_BOUND_SQL = f"""
    (hits + {_Z_SCORE**2 / 2}D - {_Z_SCORE}D * sqrt(hits / seen * (seen - hits) + {_Z_SCORE**2 / 4}D))
    / (seen + {_Z_SCORE**2}D)
"""


def main_division() -> Column:
    """Return the first two digits of the smallest five-digit NIC code in ``activities``."""
    codes = r"filter(activities.nic_code, code -> code RLIKE r'\A\d{5}\z')"
    return F.expr(f"left(array_min({codes}), 2)")


def predict_divisions(star: StarSchema) -> DataFrame:
    """Return each enterprise's actual ``division``, its ``split`` and its ``predicted_division``.

    The model is fitted only on names and divisions in the train split. Names with no reliable
    feature fall back to the most frequent division.
    """
    words = F.regexp_extract_all(
        ascii_upper("enterprise_name"), F.lit(r"\p{Upper}++"), 0
    )
    examples = checkpoint(
        star.profiles("enterprise_key", "enterprise_name")
        .select(
            "enterprise_key", main_division().alias("division"), words.alias("words")
        )
        .withColumn("split", first_match(_SPLITS, "train"))
    )
    train = examples.filter("split = 'train'")
    prior = _learn_rules(train.withColumn("clue", F.lit(""))).first()
    beats_prior = F.col("reliability") > (prior.reliability if prior else 0)
    rules = write_scratch_table(_learn_rules(_extract_features(train)))
    skewed_keys = SkewedKeys(rules, ["clue"], "seen")
    votes = skewed_keys.join(
        _extract_features(examples), rules.filter(beats_prior), "left"
    )
    best_vote = F.expr(
        "min(struct(-reliability, vote)) FILTER (WHERE vote IS NOT NULL)"
    )["vote"]
    return votes.groupBy("enterprise_key", "division", "split").agg(
        F.coalesce(best_vote, F.lit(prior.vote if prior else None)).alias(
            "predicted_division"
        )
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the row count and prediction accuracy of the test split."""
    return predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows", "avg(int(predicted_division <=> division)) AS accuracy"
    )


def _extract_features(examples: DataFrame) -> DataFrame:
    features_sql = (
        "array_append(array_distinct(words), 'last ' || try_element_at(words, -1))"
    )
    return examples.selectExpr("* EXCEPT (words)", f"explode({features_sql}) AS clue")


def _learn_rules(features: DataFrame) -> DataFrame:
    """Return each feature's count (``seen``), most frequent division and rule reliability."""
    return (
        features.groupBy("clue", "division")
        .count()
        .groupBy("clue")
        .agg(
            F.sum("count").alias("seen"),
            F.expr("min(struct(-count AS lack, division)) AS best"),
        )
        .withColumn("hits", F.expr("-best.lack"))
        .selectExpr(
            "clue",
            "seen",
            "best.division AS vote",
            f"{_WILSON_LOWER_BOUND_SQL} AS reliability",
        )
    )
