"""Build one ordered feature vector per application from the application and history tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.sql_text import quote_identifiers, quote_identifier
from riskframe.functions.values import all_not_null, to_nullable_double_array
from riskframe.operators.columns import (
    feature_columns,
    fill_missing_numeric,
    text_columns,
)
from riskframe.operators.joins import (
    join_features,
    resolve_join_column_names,
    make_semi_join_filter,
    salted_join,
)
from riskframe.operators.profiles import STATISTICS, Profile, statistic_name
from riskframe.operators.skew import HotKeys, find_hot_keys
from riskframe.operators.validation import require_columns
from riskframe.operators.vectors import FEATURES
from riskframe.operators.vocabulary import Vocabulary
from riskframe.session import map_concurrently

# Source table name and statistic name used for application features.
APPLICATION = "application"
RAW = "raw"

_KEPT = "_kept"


@dataclass(frozen=True)
class History:
    """A table with many rows per applicant. If ``inner_key`` is set, it is aggregated per loan first."""

    name: str
    rows: DataFrame
    inner_key: str | None = None

    def keys(self, key: str) -> list[str]:
        """Return the grouping key columns, which are excluded from the features."""
        return [self.inner_key, key] if self.inner_key else [key]

    def keyed_rows(self, key: str) -> DataFrame:
        """Return the rows with no null keys. Only these contribute to a profile."""
        return self.rows.where(all_not_null(quote_identifiers(self.keys(key))))

    def profile(self, key: str, vocabulary: Vocabulary) -> Profile:
        """Compute aggregate statistics per applicant."""
        encode = partial(vocabulary.encode, table=self.name, exclude=self.keys(key))
        group_profile = Profile.of(self.rows, self.keys(key), encode=encode)
        return group_profile.averaged(key) if self.inner_key else group_profile


class Feature(NamedTuple):
    """A model input: a raw application column, or one statistic of a history column.

    ``column_type`` is the column's type at training time; older stored models do not have it.
    """

    name: str
    table: str
    column: str
    statistic: str
    column_type: str | None = None


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered features and the category codes used to compute them."""

    features: tuple[Feature, ...]
    vocabulary: Vocabulary
    key: str

    @classmethod
    def fit(
        cls,
        applications: DataFrame,
        histories: Sequence[History],
        key: str,
        exclude: Collection[str] = (),
    ) -> FeatureSet:
        """Derive the features from the schemas and fit category codes on all rows.

        Application columns come first, then each history's statistics. Name collisions are resolved as
        in a chain of joins.
        """
        tables = {APPLICATION: applications.drop(key, *exclude)}
        tables |= {
            history.name: history.rows.drop(*history.keys(key)) for history in histories
        }
        names = feature_columns(tables[APPLICATION])
        sources = [(APPLICATION, column, RAW) for column in names]
        for history in histories:
            column_statistics = list(
                product(feature_columns(tables[history.name]), STATISTICS)
            )
            names = resolve_join_column_names(
                names, [statistic_name(*pair) for pair in column_statistics]
            )
            sources += [(history.name, *pair) for pair in column_statistics]
        types = {table: dict(df.dtypes) for table, df in tables.items()}
        features = tuple(
            Feature(name, table, column, statistic, types[table][column])
            for name, (table, column, statistic) in zip(names, sources, strict=True)
        )
        return cls(features, Vocabulary.fit(tables), key)

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the vocabulary DataFrame."""
        return self.vocabulary.entries.sparkSession

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [feature.name for feature in self.features]

    def of_table(self, table: str) -> list[Feature]:
        """Return the features derived from the given table."""
        return [feature for feature in self.features if feature.table == table]

    def column_types(self, table: str) -> dict[str, str | None]:
        """Return the training-time types of a table's source columns. None means an unknown non-string type."""
        encoded_columns = self.vocabulary.columns(table)
        return {
            feature.column: feature.column_type
            or ("string" if feature.column in encoded_columns else None)
            for feature in self.of_table(table)
        }

    def places_of(self, tables: Collection[str]) -> tuple[int, ...]:
        """Return the vector indices of the features derived from the given tables."""
        return tuple(
            index
            for index, feature in enumerate(self.features)
            if feature.table in tables
        )

    def subset(self, feature_indices: Sequence[int]) -> FeatureSet:
        """Return a feature set with only the features at the given 0-based indices."""
        return replace(
            self, features=tuple(self.features[index] for index in feature_indices)
        )

    def vectors(
        self,
        applications: DataFrame,
        histories: Sequence[History],
        passthrough_columns: Sequence[str],
    ) -> DataFrame:
        """Return the raw ``passthrough_columns`` and ``features``, an array of doubles with null for missing values."""
        return self.assemble(
            applications, self.profiles(histories), passthrough_columns
        )

    def profiles(self, histories: Sequence[History]) -> list[DataFrame]:
        """Return one DataFrame per history used, with the key and a feature array column named after the history.

        Packing features into arrays keeps downstream joins narrow regardless of the feature count.
        """
        provided_tables = {APPLICATION, *(history.name for history in histories)}
        if missing_tables := sorted(
            {feature.table for feature in self.features} - provided_tables
        ):
            raise InputError(
                f"The features need the histories {', '.join(missing_tables)}"
            )
        return self._packed_profiles(histories)

    def assemble(
        self,
        applications: DataFrame,
        profiles: Sequence[DataFrame],
        passthrough_columns: Sequence[str],
        repeated_keys: bool = False,
    ) -> DataFrame:
        """Build the same output as ``vectors`` from precomputed profiles. A history with no profile counts as empty.

        Only numeric application columns are imputed: for an applicant with no history, even counts are null.
        With ``repeated_keys``, skewed applicant keys are detected and salted.
        """
        columns = [feature.column for feature in self.of_table(APPLICATION)]
        self._require_sources(applications, APPLICATION, [self.key])
        passthrough_expr = (
            f"struct({', '.join(quote_identifiers(passthrough_columns))}) AS {_KEPT}"
        )
        # Select the struct last: every aliased column after it would double the constraints that Catalyst infers.
        raw_df = applications.selectExpr(
            *quote_identifiers(dict.fromkeys([self.key, *columns])), passthrough_expr
        )
        prepared_df = fill_missing_numeric(
            self.vocabulary.encode(raw_df, APPLICATION, [self.key]), [self.key]
        )
        base_df = prepared_df.selectExpr(
            quote_identifier(self.key),
            _KEPT,
            f"{to_nullable_double_array(quote_identifiers(columns))} AS {APPLICATION}",
        )
        hot_keys = (
            find_hot_keys(applications, [quote_identifier(self.key)])
            if repeated_keys
            else HotKeys()
        )
        joined_df = reduce(
            lambda df, profile_df: salted_join(
                df, profile_df, [self.key], "left", hot_keys
            ),
            profiles,
            base_df,
        )
        null_vector = f"array_repeat(CAST(NULL AS DOUBLE), {len(self.features)})"
        return joined_df.selectExpr(
            f"{_KEPT}.*",
            f"{self._vector(joined_df.columns, null_vector)} AS {FEATURES}",
        )

    def update(self, vectors: DataFrame, histories: Sequence[History]) -> DataFrame:
        """Recompute the features of the given histories, leaving all other features unchanged."""
        joined_df = join_features(vectors, self._packed_profiles(histories), self.key)
        vector_expr = self._vector(
            [history.name for history in histories], otherwise=FEATURES
        )
        return joined_df.withColumn(FEATURES, F.expr(vector_expr)).selectExpr(
            *quote_identifiers(vectors.columns)
        )

    def _require_sources(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Validate that the key and source columns exist and that numeric columns are not typed as strings.

        Encoding such a column would let one malformed value change the features of every row.
        """
        require_columns(
            df, [*keys, *(feature.column for feature in self.of_table(table))], table
        )
        expected_types = self.column_types(table)
        if mismatched_columns := [
            name
            for name in text_columns(df)
            if expected_types.get(name, "string") != "string"
        ]:
            raise InputError(
                f"{table} has text in the model's number columns {', '.join(mismatched_columns)}"
            )

    def _vector(self, packed_tables: Collection[str], otherwise: str) -> str:
        """Build SQL that concatenates the packed arrays in feature order, taking the rest from ``otherwise``."""
        offsets, slices = Counter(), []
        for table, features in groupby(
            self.features, key=lambda feature: feature.table
        ):
            width = len(list(features))
            if table in packed_tables:
                slice_expr = (
                    f"slice({quote_identifier(table)}, {offsets[table] + 1}, {width})"
                )
                slices.append(
                    f"coalesce({slice_expr}, array_repeat(CAST(NULL AS DOUBLE), {width}))"
                )
            else:
                slices.append(f"slice({otherwise}, {offsets.total() + 1}, {width})")
            offsets[table] += width
        return f"concat({', '.join(slices)})"

    def _packed_profiles(self, histories: Sequence[History]) -> list[DataFrame]:
        used_histories = [
            history for history in histories if self.of_table(history.name)
        ]
        return map_concurrently(self.spark, self._packed_profile, used_histories)

    def _packed_profile(self, history: History) -> DataFrame:
        features = self.of_table(history.name)
        required_columns = list(
            dict.fromkeys(
                [*history.keys(self.key), *(feature.column for feature in features)]
            )
        )
        self._require_sources(history.rows, history.name, history.keys(self.key))
        pruned_history = replace(
            history, rows=history.rows.selectExpr(*quote_identifiers(required_columns))
        )
        column_statistics = [
            (feature.column, feature.statistic) for feature in features
        ]
        return pruned_history.profile(self.key, self.vocabulary).as_array(
            column_statistics, history.name
        )


def filter_histories(
    applications: DataFrame, histories: Sequence[History], key: str
) -> list[History]:
    """Filter the histories to the given applicants, to avoid aggregating rows that affect no features."""
    spark = applications.sparkSession
    semi_join_filter = make_semi_join_filter(applications, [key])
    return map_concurrently(
        spark,
        lambda history: replace(history, rows=semi_join_filter(history.rows)),
        histories,
    )
