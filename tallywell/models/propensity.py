"""Random forest propensity model for binary client outcomes, such as churn.

Categorical features are target encoded (replaced by the outcome rate for each category), so
features of any cardinality are supported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import as_double, finite_or_null, safe_divide
from tallywell.operators.joins import join_dimension
from tallywell.operators.significance import mann_whitney
from tallywell.workspace import materialize, collect_single_row

FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 6,
    "maxBins": 64,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "0.5",
    "seed": 1,
}

# Prior weight, in clients, for shrinking a category's rate towards the base rate.
PRIOR_CLIENTS = 20

# Training rows are encoded with out-of-fold rates to prevent target leakage.
NUM_FOLDS = 5

# Sentinel far below any real value, so that trees can split off rows with a missing value.
_MISSING_VALUE = -1e30


def with_holdout_flag(df: DataFrame, key: str, share: float) -> DataFrame:
    """Add a deterministic ``held_out`` flag that is true for about ``share`` of the keys."""
    num_buckets = 10_000
    return df.withColumn(
        "held_out", F.pmod(F.xxhash64(key), F.lit(num_buckets)) < share * num_buckets
    )


def _out_of_fold_rates(
    train_df: DataFrame, feature_col: str, label: str, base_rate: float
) -> DataFrame:
    """Return an array per category: the smoothed rate excluding each fold, then over all folds."""

    def smoothed_rate(included: Column) -> Column:
        positives = F.count_if(included & F.col(label)) + PRIOR_CLIENTS * base_rate
        return positives / (F.count_if(included) + PRIOR_CLIENTS)

    rates = F.array(
        *(smoothed_rate(F.col("_fold") != fold) for fold in range(NUM_FOLDS + 1))
    )
    return materialize(
        train_df.groupBy(feature_col).agg(rates.alias(f"_{feature_col}_rates"))
    )


@dataclass(frozen=True)
class _FeatureEncoder:
    numeric: Sequence[str]
    value_rates: Mapping[str, DataFrame]
    base_rate: float

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the ``_features`` vector. Requires ``_fold``; unseen categories get the base rate."""
        features = [
            F.coalesce(finite_or_null(as_double(name)), F.lit(_MISSING_VALUE))
            for name in self.numeric
        ]
        encoded_df = df
        for name, rates in self.value_rates.items():
            encoded_df = join_dimension(encoded_df, rates, [name], skew_like=df)
            features.append(
                F.coalesce(F.get(f"_{name}_rates", "_fold"), F.lit(self.base_rate))
            )
        return encoded_df.withColumn("_features", array_to_vector(F.array(*features)))


@dataclass(frozen=True)
class PropensityModel:
    """A fitted propensity model. Without training data, it has no forest and predicts 0.5."""

    encoding: _FeatureEncoder | None = None
    forest: RandomForestRegressionModel | None = None

    def predict(self, df: DataFrame, probability_col: str) -> DataFrame:
        """Add the predicted probability as ``probability_col``."""
        if self.forest is None:
            return df.withColumn(probability_col, F.lit(0.5))
        encoded_df = self.encoding.with_features(
            df.withColumn("_fold", F.lit(NUM_FOLDS))
        )
        scored_df = self.forest.transform(encoded_df)
        return scored_df.select(
            *df.columns, F.col("_probability").alias(probability_col)
        )


def fit_propensity_model(
    train_df: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
) -> PropensityModel:
    """Fit a model that predicts the boolean ``label`` column.

    The trees regress on a 0/1 target, so leaf values are observed rates and need no calibration.
    """
    (base_rate,) = collect_single_row(train_df.agg(F.avg(as_double(label))))
    if base_rate is None:
        return PropensityModel()
    fold = F.pmod(F.xxhash64(*train_df.drop(label).columns), F.lit(NUM_FOLDS)).cast(
        "int"
    )
    folds_df = train_df.withColumn("_fold", fold)
    category_rates = {
        name: _out_of_fold_rates(folds_df, name, label, base_rate)
        for name in categorical
    }
    encoder = _FeatureEncoder(numeric, category_rates, base_rate)
    features_df = encoder.with_features(folds_df).select(
        "_features", as_double(label).alias("label")
    )
    regressor = RandomForestRegressor(
        featuresCol="_features", predictionCol="_probability", **FOREST_PARAMS
    )
    return PropensityModel(encoder, regressor.fit(features_df))


def evaluate_ranking(scores: DataFrame, probability_col: str, label: str) -> DataFrame:
    """Return one row with the exact ROC AUC, the observed rate and the mean predicted probability."""
    positives, negatives = F.col("n_a"), F.col("n_b")
    total_count = positives + negatives
    score_sum = positives * F.zeroifnull("mean_a") + negatives * F.zeroifnull("mean_b")
    return mann_whitney(scores, probability_col, label, True, False).select(
        total_count.alias("n"),
        safe_divide("u", as_double(positives) * negatives).alias("roc_auc"),
        safe_divide(positives, total_count).alias("observed_rate"),
        safe_divide(score_sum, total_count).alias("mean_probability"),
    )
