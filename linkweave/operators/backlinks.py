"""Predict which one-way edges will be reciprocated."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, exp, lit, log1p, try_divide

from linkweave.operators.articles import compute_directed_degrees
from linkweave.operators.graphs import (
    join_endpoint_attributes,
    filter_one_way_edges,
    two_way,
)
from linkweave.operators.neighbourhoods import count_shared_mutual_neighbours
from linkweave.operators.skew import add_running_aggregates
from linkweave.sources.scratch import materialize

FEATURES = [
    "n_shared",
    "src_in_degree",
    "src_out_degree",
    "src_mutual_degree",
    "dst_in_degree",
    "dst_out_degree",
    "dst_mutual_degree",
]


def build_one_way_features(dyads_df: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the ``FEATURES`` of each one-way edge in materialized dyads."""
    edges = filter_one_way_edges(dyads_df)
    shared_counts = count_shared_mutual_neighbours(edges, two_way(dyads_df))
    with_degrees = join_endpoint_attributes(
        edges, materialize(compute_directed_degrees(dyads_df, vertices))
    )
    features = with_degrees.join(shared_counts, ["src", "dst"], "left").fillna(
        0, ["n_shared"]
    )
    return features.select("src", "dst", *FEATURES)


def fit_reciprocation_model(examples: DataFrame, is_reciprocated: Column) -> Column:
    """Fit a logistic regression on materialized examples; return its probability expression."""
    features = [log1p(name) for name in FEATURES]
    label = is_reciprocated.cast("double")
    positive_rate = examples.agg(avg(label)).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return lit(positive_rate or 0.0)
    training_df = examples.select(
        label.alias("label"), array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def area_under_roc(predictions: DataFrame, is_positive: Column) -> float | None:
    """Compute the exact ROC AUC: the probability that a positive row outscores a negative one.

    Ties in ``score`` count as half. Returns None unless both classes are present.
    """
    counts_by_score = predictions.groupBy("score").agg(
        count_if(is_positive).cast("double").alias("n_positive"),
        count_if(~is_positive).cast("double").alias("n_negative"),
    )
    cumulative = add_running_aggregates(
        counts_by_score, [], ["score"], n_up_to=(F.sum, col("n_negative"))
    )
    u_statistic = F.sum(col("n_positive") * (col("n_up_to") - col("n_negative") / 2))
    return cumulative.agg(
        try_divide(u_statistic, F.sum("n_positive") * F.sum("n_negative"))
    ).first()[0]
