"""Gradient-boosted regression trees (Friedman 2001): distributed training and MLlib inference."""

import math
import os
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import clip_at_zero
from shelfcast.models.tree_growth import fit_ensembles
from shelfcast.operators.skew import Transform
from shelfcast.operators.splits import require_rows
from shelfcast.sources import files

ROUNDS_VARIABLE = "SHELFCAST_ROUNDS"


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. With ``log_target``, the model is trained on ln(1 + sales)."""

    rounds: int
    learning_rate: float
    max_leaves: int
    feature_share: float = 0.8
    min_leaf_rows: int = 20
    n_bins: int = 255
    seed: int = 67
    log_target: bool = False

    def __post_init__(self) -> None:
        rates = (self.learning_rate, self.feature_share)
        if (
            self.rounds < 1
            or self.max_leaves < 2
            or not all(0 < rate <= 1 for rate in rates)
        ):
            raise ValueError(f"No trees can be grown with {self}.")

    def tuned(
        self, rounds: int | None = None, **overrides: float
    ) -> "BoostingSettings":
        """Return a copy of these settings with the given overrides.

        If ``rounds`` is omitted, the ``SHELFCAST_ROUNDS`` environment variable can override it
        for all jobs, for example to smoke-test a new cluster.
        """
        if rounds is None:
            rounds = int(os.environ.get(ROUNDS_VARIABLE, self.rounds))
        return replace(self, rounds=rounds, **overrides)


MAIN_SETTINGS = BoostingSettings(rounds=2000, learning_rate=0.03, max_leaves=63)
EARLY_STOP_SETTINGS = BoostingSettings(rounds=2000, learning_rate=0.03, max_leaves=31)
BASELINE_SETTINGS = BoostingSettings(rounds=500, learning_rate=0.05, max_leaves=31)
EARLY_STOPPING_ROUNDS = 200

# Multiplier applied to the number of rounds on each early stopping attempt.
_ROUNDS_GROWTH_FACTOR = 4


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the MLlib ``features`` vector, unless it is already the only feature column."""
    if list(features) == ["features"]:
        return df
    return df.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )


def _unpack_features(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return one column per feature, unpacking a preassembled vector if necessary."""
    if list(features) != ["features"]:
        return [F.col(name) for name in features]
    require_rows(df)
    (vector,) = df.select("features").first()
    return [vector_to_array("features")[index] for index in range(len(vector))]


def _label(settings: BoostingSettings) -> Column:
    return F.log1p(clip_at_zero("sales")) if settings.log_target else F.col("sales")


def _prepare_examples(
    df: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> DataFrame:
    return _with_feature_vector(df, features).select(
        "features", _label(settings).alias("label")
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble that predicts ``sales``. Label-encoded features are treated as numeric.

    ``training_errors`` is :meth:`rmse_by_round` on the training data, and empty for loaded models.
    """

    ensemble: GBTRegressionModel
    features: list[str]
    settings: BoostingSettings
    training_errors: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        settings: BoostingSettings,
        indicators: Sequence[int] = (),
        prepare: Transform = lambda df: df,
    ) -> "BoostedTrees":
        """Train for all rounds on numeric columns or a preassembled ``features`` vector.

        ``indicators`` gives the sizes of one-hot blocks represented by the trailing columns, each
        holding its block's active index. Such a model needs the expanded vector for prediction.
        ``prepare`` adds features that are expensive to compute and must not drop or duplicate rows.
        """
        return cls.fit_each(df, features, [settings], indicators, prepare)[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        features: Sequence[str],
        variants: Sequence[BoostingSettings],
        indicators: Sequence[int] = (),
        prepare: Transform = lambda df: df,
    ) -> list["BoostedTrees"]:
        """Like :meth:`fit` for several learning rates or tree sizes, sharing each data pass."""
        columns = _unpack_features(df, features)
        label = _label(variants[0])
        fitted = fit_ensembles(df, columns, indicators, label, variants, prepare)
        return [
            cls(
                ensemble,
                ["features"] if indicators else list(features),
                settings,
                errors,
            )
            for settings, (ensemble, errors) in zip(variants, fitted, strict=True)
        ]

    def predict(
        self, df: DataFrame, clip: bool = True, leaves_as: str = ""
    ) -> DataFrame:
        """Add ``pred_sales`` and, optionally, a vector of leaf indices named ``leaves_as``."""
        features_df = _with_feature_vector(df, self.features)
        params = {self.ensemble.leafCol: leaves_as} if leaves_as else None
        prediction = (
            F.expm1("prediction") if self.settings.log_target else F.col("prediction")
        )
        return (
            self.ensemble.transform(features_df, params)
            .withColumn("pred_sales", clip_at_zero(prediction) if clip else prediction)
            .drop("features", "prediction")
        )

    def rmse_by_round(self, df: DataFrame) -> list[float | None]:
        """Return the unclipped RMSE on the label scale per round; all None if ``df`` is empty."""
        if df.isEmpty():
            return [None] * self.settings.rounds
        examples = _prepare_examples(df, self.features, self.settings)
        return list(
            map(math.sqrt, self.ensemble.evaluateEachIteration(examples, "squared"))
        )

    def first_rounds(self, rounds: int) -> "BoostedTrees":
        """Return the model truncated to its first ``rounds`` trees, without refitting."""
        # The Scala model has a public constructor from trees, which PySpark does not wrap.
        jvm = SparkSession.active()._jvm
        java_model = self.ensemble._java_obj
        truncated = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
            java_model.uid(),
            java_model.trees()[:rounds],
            java_model.treeWeights()[:rounds],
        )
        settings = replace(self.settings, rounds=rounds)
        errors = self.training_errors[:rounds]
        return BoostedTrees(
            GBTRegressionModel(truncated), self.features, settings, errors
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain (reduction in squared error)."""
        gains = self.ensemble.featureImportances.toArray().tolist()
        return dict.fromkeys(self.features, 0.0) | dict(
            zip(self.features, gains, strict=False)
        )

    def save(self, path: str) -> None:
        """Write the trees, feature names and settings to a new directory."""
        self.ensemble.save(f"{path}/trees")
        metadata = {"features": self.features, "settings": asdict(self.settings)}
        files.write_json(SparkSession.active(), f"{path}/settings.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load a model written by :meth:`save`."""
        ensemble = GBTRegressionModel.load(
            files.require_path(spark, f"{path}/trees", "boosted model")
        )
        metadata = files.read_json(spark, f"{path}/settings.json")
        return cls(
            ensemble, metadata["features"], BoostingSettings(**metadata["settings"])
        )


def find_early_stopping_rounds(
    errors: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best round and the stopping round, both 1-based.

    Early stopping triggers after ``patience`` consecutive rounds without improvement.
    """
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return best_index + 1, index + 1
    return best_index + 1, len(errors)


def fit_with_early_stopping(
    train_df: DataFrame,
    holdout_df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> tuple[BoostedTrees, list[float]]:
    """Return the model at the best round and the per-round holdout RMSE up to the stopping round.

    Trains a small ensemble first and refits with more rounds only if it did not stop early.
    """
    if patience < 1:
        raise ValueError("Patience must be at least one round.")
    rounds = patience
    while True:
        rounds = min(rounds * _ROUNDS_GROWTH_FACTOR, settings.rounds)
        model = BoostedTrees.fit(train_df, features, replace(settings, rounds=rounds))
        errors = model.rmse_by_round(holdout_df)
        best_round, stop_round = find_early_stopping_rounds(errors, patience)
        if stop_round - best_round >= patience or rounds == settings.rounds:
            return model.first_rounds(best_round), errors[:stop_round]
