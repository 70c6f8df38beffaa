"""Jobs that build wide feature tables and their summary and coverage reports."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifiers, quote_identifier
from riskframe.functions.values import MISSING_NUMBER
from riskframe.operators.columns import fill_missing_numeric
from riskframe.operators.features import APPLICATION, RAW, FeatureSet, History
from riskframe.operators.joins import join_features
from riskframe.operators.profiles import build_nested_profile, profile
from riskframe.operators.vectors import explode_vectors, with_feature_names
from riskframe.operators.vocabulary import Vocabulary
from riskframe.session import map_concurrently
from riskframe.sources.folders import ScratchFolder
from riskframe.sources.tables import load_csv, write_table


def build_feature_table(
    base_df: DataFrame,
    histories: Sequence[History],
    key: str,
    exclude: Collection[str] = (),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Return one wide row per base row: its encoded and imputed columns, followed by each history's profile.

    Columns in ``exclude``, such as the label, pass through unchanged. If no ``vocabulary`` is given, one is
    fitted on these tables. ``FeatureSet.vectors`` returns the same values as model input vectors.
    """
    vocabulary = (
        vocabulary or FeatureSet.fit(base_df, histories, key, exclude).vocabulary
    )
    prepared_df = fill_missing_numeric(
        vocabulary.encode(base_df, APPLICATION, [key, *exclude]), [key, *exclude]
    )
    profiles = map_concurrently(
        base_df.sparkSession,
        lambda history: history.profile(key, vocabulary),
        histories,
    )
    return join_features(
        prepared_df, [history_profile.as_columns() for history_profile in profiles], key
    )


def profile_csv_history(
    spark: SparkSession,
    csv_path: str,
    key: str,
    inner_key: str | None,
    output_folder: str,
) -> DataFrame:
    """Compute and write the profile of a history stored as CSV files with a header and no declared schema."""
    with ScratchFolder(spark, "parsed-csv") as staging:
        df = load_csv(spark, csv_path, staging.path)
        return write_table(
            (
                build_nested_profile(df, inner_key, key)
                if inner_key
                else profile(df, [key])
            ),
            output_folder,
        )


def summarize_features(
    vectors: DataFrame, feature_set: FeatureSet, group_cols: Sequence[str]
) -> DataFrame:
    """Compute null and sentinel counts per group and feature, and the mean, min and max of the remaining values."""
    raw_flags = ", ".join(
        str(feature.statistic == RAW) for feature in feature_set.features
    )
    exploded_df = explode_vectors(vectors, group_cols).selectExpr(
        "*", f"value = {MISSING_NUMBER} AND array({raw_flags})[place] AS filled"
    )
    summary_df = exploded_df.groupBy(*quote_identifiers(group_cols), "place").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(value IS NULL) AS n_missing"),
        F.expr("count_if(filled) AS n_filled"),
        F.expr("avg(IF(filled, NULL, value)) AS mean_value"),
        F.expr("min(IF(filled, NULL, value)) AS min_value"),
        F.expr("max(IF(filled, NULL, value)) AS max_value"),
    )
    return with_feature_names(summary_df, feature_set.names)


def count_coverage(
    applications: DataFrame,
    histories_by_flag: Mapping[str, History],
    key: str,
    label: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute the applicant count and default rate per group and combination of history coverage flags."""
    flag_dfs = [
        history.keyed_rows(key)
        .select(quote_identifier(key))
        .distinct()
        .withColumn(flag, F.lit(True))
        for flag, history in histories_by_flag.items()
    ]
    flagged_df = join_features(
        applications.select(*quote_identifiers([key, label, *group_cols])),
        flag_dfs,
        key,
    )
    return (
        flagged_df.fillna(False, list(histories_by_flag))
        .groupBy(*quote_identifiers([*group_cols, *histories_by_flag]))
        .agg(
            F.expr("count(*) AS n_applicants"),
            F.expr(f"avg({quote_identifier(label)}) AS default_rate"),
        )
    )
