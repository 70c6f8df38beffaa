"""Feature engineering and gradient boosting as one ``pyspark.ml`` stage, for use in pipelines and tuners."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from riskframe.model.scoring import predict
from riskframe.model.store import RiskModel, load_model, write_model_tables
from riskframe.operators.features import FeatureSet, History
from riskframe.operators.validation import require_valid_applications
from riskframe.plans.scoring import score_applications
from riskframe.session import map_concurrently, materialize, run_concurrently
from riskframe.training.boosting import ModelSpec, fit_model
from riskframe.training.settings import BoostingSettings


class RiskClassifier(Estimator, HasLabelCol, HasProbabilityCol):
    """Fits category codes and one boosted model on raw applications and their histories.

    Each ``BoostingSettings`` field is exposed as a Param of the same name, so it can be tuned in a parameter grid.
    History profiles are computed once: the fitted stage reuses them for scoring and saves them with the model.
    """

    def __init__(self, key: str, histories: Sequence[History] = (), **params: object):
        super().__init__()
        self._key, self._histories = key, histories
        for field in fields(BoostingSettings):
            setattr(
                self, field.name, Param(self, field.name, f"See Settings.{field.name}")
            )
            self._setDefault(**{field.name: field.default})
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> RiskClassificationModel:
        label = self.getLabelCol()
        settings = BoostingSettings(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(BoostingSettings)
            }
        )
        require_valid_applications(dataset, "The training table", self._key, label)
        feature_set = FeatureSet.fit(dataset, self._histories, self._key, [label])
        profiles = map_concurrently(
            dataset.sparkSession, materialize, feature_set.profiles(self._histories)
        )
        vectors = materialize(
            feature_set.assemble(dataset, profiles, [self._key, label])
        )
        forest = fit_model(vectors, label, len(feature_set.names), ModelSpec(settings))
        return self._copyValues(
            RiskClassificationModel(
                RiskModel(feature_set, forest), self._histories, profiles
            )
        )


class RiskClassificationModel(Model, HasProbabilityCol, MLReadable, MLWritable):
    """Adds the probability of label 1 to raw applications. Supports standard Spark ML persistence.

    The saved folder includes the history profiles, so a loaded stage is self-contained.
    """

    def __init__(
        self,
        model: RiskModel,
        histories: Sequence[History] = (),
        profiles: Sequence[DataFrame] = (),
    ):
        super().__init__()
        self.model = model
        self._histories = histories
        self._profiles = profiles

    def with_histories(self, histories: Sequence[History]) -> RiskClassificationModel:
        """Return a copy that applies the same trees and category codes to the given histories."""
        return self._copyValues(RiskClassificationModel(self.model, histories))

    def profiles(self) -> Sequence[DataFrame]:
        """Return the profile of each history in packed array form."""
        return self._profiles or self.model.feature_set.profiles(self._histories)

    def write(self) -> MLWriter:
        """Return an ``MLWriter`` for this stage."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return an ``MLReader`` for this class."""
        return _StageReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability_col = self.getProbabilityCol()
        if not self._profiles:
            return score_applications(
                dataset, self._histories, self.model, probability_col, all_folds=True
            )
        vectors = self.model.feature_set.assemble(
            dataset, self._profiles, dataset.columns
        )
        return predict(vectors, self.model.forest, probability_col)


class _StageWriter(MLWriter):
    def __init__(self, stage: RiskClassificationModel):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        model = self._stage.model
        profiles = self._stage.profiles()
        extra_metadata = {"key": model.feature_set.key, "n_profiles": len(profiles)}
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, extra_metadata
        )
        write_tasks = (
            partial(df.write.parquet, f"{path}/profile_{index}")
            for index, df in enumerate(profiles)
        )
        run_concurrently(
            self.sparkSession, partial(write_model_tables, model, path), *write_tasks
        )


class _StageReader(MLReader):
    def load(self, path: str) -> RiskClassificationModel:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        profiles = [
            spark.read.parquet(f"{path}/profile_{index}")
            for index in range(metadata["n_profiles"])
        ]
        stage = RiskClassificationModel(
            load_model(spark, path, metadata["key"]), profiles=profiles
        )
        DefaultParamsReader.getAndSetParams(stage._resetUid(metadata["uid"]), metadata)
        return stage
