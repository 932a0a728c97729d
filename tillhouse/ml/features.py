"""Shared helpers for training data, target encoding and classification."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    isnotnull,
    lit,
    pmod,
    when,
)

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

FOLDS = 5


def get_sold_items(facts: DataFrame) -> DataFrame:
    """Deduplicate the fact table to one row per order item, dropping items without a sale timestamp."""
    return (
        facts.groupBy("order_item_key")
        .agg(
            F.min("item_created_at").alias("sold_at"),
            bool_or("is_returned").alias("was_returned"),
            *[
                F.min(name).alias(name)
                for name in (
                    "customer_key",
                    "product_key",
                    "distribution_center_key",
                    "sale_price",
                    "delivered_at",
                )
            ],
        )
        .filter(isnotnull("sold_at"))
    )


def assign_fold(key: str, label: Column) -> Column:
    """Assign a deterministic fold to each labelled row. Unlabelled rows get null."""
    return when(label.isNotNull(), pmod(F.hash(key), lit(FOLDS)))


def with_out_of_fold_sums(
    df: DataFrame,
    examples: DataFrame,
    key: str,
    measures: Sequence[str],
    coarser: Sequence[str] = (),
) -> DataFrame:
    """Add ``<key>_<measure>``: the measure summed over labelled examples with the same key in a different ``fold``.

    This prevents a row's own label from leaking into its features. A row without a fold gets
    the sum over all folds, and a key without examples gets 0.

    The sums are also rolled up to each ``coarser`` column, which must be functionally dependent on the key. The
    rollups are joined to the examples' keys, labelled or not, so that ``df`` is joined only once.
    """
    folds = range(FOLDS + 1)

    def sum_out_of_fold(measure: str) -> Column:
        sums = [F.sum(when(col("fold") != fold, col(measure))) for fold in folds]
        return array(*sums).alias(f"{key}_{measure}")

    def roll_up(level: str, measure: str) -> Column:
        return array(*[F.sum(get(f"{key}_{measure}", fold)) for fold in folds]).alias(
            f"{level}_{measure}"
        )

    lookup = per_key = (
        examples.dropna(subset=key)
        .groupBy(key, *coarser)
        .agg(*map(sum_out_of_fold, measures))
    )
    if coarser:
        lookup = per_key = materialize(per_key)
    for level in coarser:
        per_level = per_key.groupBy(level).agg(
            *[roll_up(level, measure) for measure in measures]
        )
        lookup = lookup_join(lookup, per_level, level, "left").drop(level)

    sum_cols = [
        f"{level}_{measure}" for level in (key, *coarser) for measure in measures
    ]
    fold_index = coalesce("fold", lit(FOLDS))
    return lookup_join(df, lookup, key, "left").withColumns(
        {name: zero_if_null(get(name, fold_index)) for name in sum_cols}
    )


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over ``features``.

    If either class is missing from the training data, skip fitting and return the smoothed positive rate.
    """
    num_rows, num_positives = training_df.agg(count("*"), count_if(label)).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    examples = training_df.select(
        array_to_vector(array(*features)), label.cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(examples)
    weighted_features = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-sum(weighted_features, lit(model.intercept))))
