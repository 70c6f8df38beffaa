"""The ``training`` queries with ten trees per model, for smoke testing a dataset or cluster in seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries import training
from riskframe.training.settings import TRIAL_RUN


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.train_job(spark, data_dir, TRIAL_RUN)


def train_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.train_job_restart(spark, data_dir, TRIAL_RUN)


def train_then_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.train_then_score_job(spark, data_dir, TRIAL_RUN)


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.fit_classifier(spark, data_dir, TRIAL_RUN)


def fit_regularized_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.fit_regularized_model(spark, data_dir, TRIAL_RUN)


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.training_curve(spark, data_dir, TRIAL_RUN)


def shuffled_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.shuffled_label_check(spark, data_dir, TRIAL_RUN)


def top_feature_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.top_feature_refit(spark, data_dir, TRIAL_RUN)


def history_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.history_ablation(spark, data_dir, TRIAL_RUN)


def parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.parameter_search(spark, data_dir, TRIAL_RUN)


def repeated_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.repeated_cross_validation(spark, data_dir, TRIAL_RUN)


def time_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.time_backtest_job(spark, data_dir, TRIAL_RUN)


def model_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.model_update_job(spark, data_dir, TRIAL_RUN)


def saved_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.saved_stages_job(spark, data_dir, TRIAL_RUN)
