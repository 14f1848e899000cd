"""Fit a logistic regression on the labelled examples and score all examples."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from scrubline.sources.scratch import checkpoint_with_metrics

# Strong enough to make the model robust to a few noisy labels and to constant features.
_REGULARISATION = 0.02
_MAX_ITERATIONS = 15

# Floating-point noise from the order of partial sums is well below this precision.
_SCORE_DECIMALS = 6


def with_score(examples: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Add a ``score`` from 0 to 1, trained on the examples with a non-null boolean ``label``.

    If the labels do not include both classes, no model is fitted and every score is 0.5.
    """
    columns = list(feature_columns)
    examples, (num_classes,) = checkpoint_with_metrics(
        examples.fillna(0, columns), "size(collect_set(label))"
    )
    if num_classes < 2:
        return examples.withColumn("score", lit(0.5))
    training = examples.filter("label IS NOT NULL").selectExpr(
        "double(label) AS label", *columns
    )
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(
        training
    )
    model = LogisticRegression(regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS).fit(
        vectors
    )
    # model.transform would ship the session to the executors, inside the training summary, and a
    # session that has observed metrics cannot be serialised in Spark 4.1.
    weights = zip(columns, model.coefficients.toArray().tolist())
    log_odds = sum(
        (col(column) * weight for column, weight in weights), lit(model.intercept)
    )
    return examples.withColumn(
        "score", F.round(1 / (1 + exp(-log_odds)), _SCORE_DECIMALS)
    )
