"""A classifier that predicts whether buyers will accept a fuzzy match as the same product.

The similarity ratio measures how much two part numbers differ, but not where. A typo in the middle or an appended unit
still refers to the same product, while a different last digit or size indicates another variant. The features here
distinguish these cases and feed a logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.matching.evaluation import score_pairs
from feedsift.matching.strings import CLEAN_CANDIDATE, CLEAN_QUERY
from feedsift.storage.scratch import materialize

# SQL templates applied to a cleaned part number. `folded` maps letters often mistyped for digits to those digits.
_NORMALIZATIONS = {
    "form": "{0}",
    "folded": "translate({0}, 'oizb', '0128')",
    "letters": "array_join(array_sort(split({0}, '')), '')",
    "digits": "regexp_replace({0}, '[^0-9]', '')",
    "size": "regexp_extract({0}, '[0-9](x*[sl]|m)[a-z]*$', 1)",
}

# Features comparing a contract part number (q) with an invoice part number (c).
FEATURES = {
    "closeness": "ratio / 100",
    "unrelated": "ratio < 70",
    "same_form": "q.form = c.form",
    "same_when_folded": "q.folded = c.folded",
    "same_characters": "q.letters = c.letters",
    "embedded": "contains(c.form, q.form)",
    "only_omissions": "lcs_length = length(c.form)",
    "only_additions": "lcs_length = length(q.form)",
    "characters_lost": "least(length(q.form) - lcs_length, 4)",
    "length_gap": "least(abs(length(q.form) - length(c.form)), 6)",
    "same_start": "left(q.form, 3) = left(c.form, 3)",
    "same_last_character": "right(q.folded, 1) = right(c.folded, 1)",
    "same_digits": "q.digits = c.digits",
    "same_last_digit": "right(q.digits, 1) = right(c.digits, 1)",
    "same_size": "q.size = c.size",
    "same_variant": "right(q.digits, 1) = right(c.digits, 1) AND q.size = c.size",
}


def with_features(pairs: DataFrame) -> DataFrame:
    """Add the model's feature columns to pairs of non-null ``part_no`` and ``vpn``."""
    struct_exprs = [
        f"struct({', '.join(f'{template.format(clean_expr)} AS {name}' for name, template in _NORMALIZATIONS.items())}) AS {alias}"
        for alias, clean_expr in (("q", CLEAN_QUERY), ("c", CLEAN_CANDIDATE))
    ]
    feature_exprs = [
        f"double({expression}) AS {name}" for name, expression in FEATURES.items()
    ]
    return (
        score_pairs(pairs)
        .selectExpr("*", *struct_exprs)
        .selectExpr(*pairs.columns, *feature_exprs)
    )


def train_acceptance(labelled_df: DataFrame) -> PipelineModel | None:
    """Fit the model to pairs with a non-null ``accepted`` label. Returns None unless both classes are present."""
    examples = materialize(
        with_features(
            labelled_df.selectExpr("part_no", "vpn", "double(accepted) AS label")
        )
    )
    if examples.select("label").distinct().count() < 2:
        return None
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(examples)


def with_acceptance(pairs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the acceptance ``probability`` (0.5 if there is no model) and the ``predicted`` label."""
    if model is None:
        scored_df = pairs.withColumn("probability", F.lit(0.5))
    else:
        probability = F.round(vector_to_array(F.col("probability"))[1], 9).alias(
            "probability"
        )
        scored_df = model.transform(with_features(pairs)).select(
            *pairs.columns, probability
        )
    return scored_df.withColumn("predicted", F.col("probability") >= 0.5)
