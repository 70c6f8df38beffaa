"""Aggregate profiles of the history tables, plus the same operators applied to an order-management schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.columns import fill_missing_numeric, numeric_columns
from riskframe.operators.joins import join_features
from riskframe.operators.profiles import (
    Profile,
    approximate_medians,
    build_nested_profile,
    profile,
)
from riskframe.operators.vocabulary import label_encode
from riskframe.session import run_concurrently
from riskframe.sources.lending import BUREAU, CARD, KEY, LOAN_KEY, POS, PREVIOUS, Inputs
from riskframe.sources.tables import read_input


def bureau_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, count, median and max of each credit bureau column per applicant."""
    return profile(Inputs(spark, data_dir).read(BUREAU), [KEY])


def card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, count, median and max of each card statement column per applicant, across all cards."""
    return profile(Inputs(spark, data_dir).read(CARD), [KEY])


def previous_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, count, median and max of each previous application column per applicant."""
    return profile(Inputs(spark, data_dir).read(PREVIOUS), [KEY])


def pos_loan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, count, median and max of each monthly statement column per loan and applicant."""
    return profile(Inputs(spark, data_dir).read(POS), [LOAN_KEY, KEY])


def pos_applicant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the loan-level statistics per applicant, so that all loans are weighted equally."""
    return build_nested_profile(Inputs(spark, data_dir).read(POS), LOAN_KEY, KEY)


def pos_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians over each applicant's monthly statements, within 0.1% rank error."""
    statements = Inputs(spark, data_dir).read(POS)
    return approximate_medians(
        statements, KEY, numeric_columns(statements, [LOAN_KEY, KEY])
    )


def customer_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to their order statistics and their per-order line item statistics, averaged per customer."""
    customer_key = "c_custkey"
    order_key = "o_orderkey"
    customers = read_input(spark, data_dir, "customer").drop("c_name")
    orders = (
        read_input(spark, data_dir, "orders")
        .drop("o_orderdate")
        .withColumnRenamed("o_custkey", customer_key)
    )
    line_items = (
        read_input(spark, data_dir, "lineitem")
        .drop("l_shipdate")
        .withColumnRenamed("l_orderkey", order_key)
    )
    customer_features, order_profile, line_profile = run_concurrently(
        spark,
        lambda: fill_missing_numeric(label_encode(customers), [customer_key]),
        lambda: profile(orders, [customer_key]),
        lambda: Profile.of(line_items, [order_key]),
    )
    joined_profile = replace(
        line_profile,
        rows=line_profile.rows.join(orders.select(order_key, customer_key), order_key),
    )
    return join_features(
        customer_features,
        [order_profile, joined_profile.averaged(customer_key).as_columns()],
        customer_key,
    )
