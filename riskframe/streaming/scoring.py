"""Streaming jobs that score new applications and rescore open applications as history records arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from riskframe.model.scoring import predict
from riskframe.model.store import RiskModel
from riskframe.operators.features import History
from riskframe.plans.refresh import ScoreTable
from riskframe.sources.incremental import AppendTable
from riskframe.streaming.job import StreamJob


class MicroBatchScorer:
    """Scores micro-batches of applications against history profiles that are computed once and persisted."""

    def __init__(
        self, histories: Sequence[History], model: RiskModel, profiles_dir: str
    ):
        self._feature_set = model.feature_set
        self._forest = model.forest.last_fold()
        spark = model.feature_set.spark
        key = model.feature_set.key
        self._profiles = AppendTable(spark, profiles_dir, [key])
        if not self._profiles.exists() and (
            profiles := model.feature_set.profiles(histories)
        ):
            self._profiles.add(
                reduce(lambda left, right: left.join(right, key, "full"), profiles),
                "first-load",
            )

    def score(
        self, batch_df: DataFrame, keep_cols: Sequence[str], score_col: str
    ) -> DataFrame:
        """Return the raw ``keep_cols`` and the score, reading only the profile buckets that match the batch."""
        profiles = (
            [self._profiles.read(matching=batch_df)] if self._profiles.exists() else []
        )
        return predict(
            self._feature_set.assemble(batch_df, profiles, keep_cols),
            self._forest,
            score_col,
        )


def score_application_stream(
    applications: DataFrame,
    histories: Sequence[History],
    model: RiskModel,
    job_dir: str,
    keep_cols: Sequence[str],
    score_col: str,
) -> StreamJob:
    """Append each incoming application's ``keep_cols`` and score to a table, with exactly-once semantics."""
    scorer = MicroBatchScorer(histories, model, f"{job_dir}/profiles")
    scores = AppendTable(applications.sparkSession, f"{job_dir}/scores")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        scores.add(scorer.score(batch_df, keep_cols, score_col), batch_id)

    return StreamJob(applications, job_dir, process_batch, scores.read)


def rescore_on_reports(
    reports: DataFrame,
    table: str,
    applications: DataFrame,
    histories: Sequence[History],
    model: RiskModel,
    job_dir: str,
) -> StreamJob:
    """Update application scores as the ``reports`` stream appends rows to the history ``table``."""
    scores = ScoreTable(job_dir, applications, histories, model)
    return StreamJob(
        reports,
        job_dir,
        lambda batch_df, batch_id: scores.apply({table: batch_df}, batch_id),
        scores.read,
    )
