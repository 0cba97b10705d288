"""A generalised linear model with regularised per-group offsets.

MLlib fits the few numeric features in one pass per iteration. Repository and author cardinality is too
high for a coefficient vector, so their offsets are aggregated from the residuals into lookup tables
and joined at prediction time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, log

from mergemart.operators.joins import lookup_join
from mergemart.session import materialize

RIDGE_PENALTY = 0.001

# Prior weight that shrinks each group's offset towards 0, acting as extra observations with zero residual.
SHRINKAGE = 6.0

_SCORE = "_score"


@dataclass(frozen=True)
class OffsetModel:
    """A fitted model consisting of a linear score and one offset table per grouping column."""

    is_binary: bool
    linear_score: Column
    offsets: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the expected label value as ``output_col``. Groups unseen in training get no offset."""
        df = df.withColumn(_SCORE, self.linear_score)
        for offset_table in self.offsets:
            adjusted_score = col(_SCORE) + coalesce("_offset", lit(0.0))
            df = (
                lookup_join(df, offset_table, offset_table.columns[:1])
                .withColumn(_SCORE, adjusted_score)
                .drop("_offset")
            )
        prediction = 1 / (1 + exp(-col(_SCORE))) if self.is_binary else col(_SCORE)
        return df.withColumn(output_col, prediction).drop(_SCORE)


def fit(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    group_cols: Sequence[str],
    is_binary: bool,
) -> OffsetModel:
    """Fit least squares, or logistic regression for a 0/1 label. ``feature_cols`` must not contain nulls.

    Returns a constant model if there are fewer than two distinct labels.
    """
    train_df = materialize(train_df.select(label_col, *feature_cols, *group_cols))
    row_count, min_label, max_label = train_df.agg(
        count("*"), F.min(label_col), F.max(label_col)
    ).first()
    if min_label == max_label:
        return OffsetModel(
            is_binary, _constant_score(min_label or 0.0, row_count, is_binary)
        )

    family = "binomial" if is_binary else "gaussian"
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    glm = GeneralizedLinearRegression(
        family=family, labelCol=label_col, regParam=RIDGE_PENALTY, tol=1e-3
    ).fit(vectors)
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, glm.coefficients, strict=True)
    ]
    model = OffsetModel(is_binary, sum(terms, lit(glm.intercept)))

    prediction = col("_expected")
    hessian = prediction * (1 - prediction) if is_binary else lit(1.0)
    offset = (F.sum(col(label_col) - prediction) / (F.sum(hessian) + SHRINKAGE)).alias(
        "_offset"
    )
    for group_col in group_cols:
        offset_table = (
            model.predict(train_df, "_expected").groupBy(group_col).agg(offset)
        )
        model = OffsetModel(
            is_binary, model.linear_score, (*model.offsets, offset_table)
        )
    return model


def _constant_score(label: float, row_count: int, is_binary: bool) -> Column:
    """Return the label as a literal, or its Laplace-smoothed log odds for a binary model."""
    if not is_binary:
        return lit(label)
    return log(lit((label * row_count + 1) / ((1 - label) * row_count + 1)))
