"""Incremental refresh of stored profiles and scores, recomputing only the keys affected by new history rows.

A delivery is written to several tables in sequence. Each step is skipped if its table already contains
the delivery, and reads only what earlier steps persisted. Applying a delivery is therefore idempotent,
and retrying after a failure completes the remaining steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifiers, quote_identifier
from riskframe.model.scoring import predict
from riskframe.model.store import RiskModel
from riskframe.operators.columns import feature_columns, union_all
from riskframe.operators.features import History, filter_histories
from riskframe.operators.joins import semi_join
from riskframe.operators.profiles import Profile, max_count_sql
from riskframe.operators.skew import find_hot_keys_by_size
from riskframe.operators.vectors import FEATURES
from riskframe.operators.vocabulary import Vocabulary
from riskframe.session import map_concurrently, materialize
from riskframe.sources.incremental import AppendTable, KeyedTable, KeySet

# Maximum number of large deliveries that may remain unbucketed during a bulk load of a profile.
BULK_DELIVERIES = 4

_INITIAL_LOAD = "first-load"


class NestedProfileTable:
    """A two-level profile, aggregated per loan and then per applicant, updated incrementally from new statements.

    Medians cannot be updated from aggregates, so the encoded statements are retained. Only the loans in a
    delivery are re-profiled, and their applicants' averages are recomputed from the stored loan profiles.
    For example, one new statement for a dealer does not re-profile the dealer's other loans.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        inner_key: str,
        key: str,
        vocabulary: Vocabulary,
    ):
        self._table = table
        self._keys = [inner_key, key]
        self._vocabulary = vocabulary
        self._statements = AppendTable(
            spark, f"{folder}/statements", self._keys, bulk_deliveries=BULK_DELIVERIES
        )
        self._loans = KeyedTable(
            spark,
            f"{folder}/loan_profiles",
            self._keys,
            bulk_deliveries=BULK_DELIVERIES,
        )
        self._profiles = KeyedTable(
            spark, f"{folder}/profiles", [key], bulk_deliveries=BULK_DELIVERIES
        )

    def apply(self, df: DataFrame, delivery_id: str) -> None:
        """Apply a delivery of raw statements, including late-arriving ones of any age."""
        if self._profiles.holds(delivery_id):
            return
        inner_key, key = self._keys
        keyed_df = History(self._table, df, inner_key).keyed_rows(key)
        new_rows = self._statements.add(
            self._vocabulary.encode(keyed_df, self._table, self._keys), delivery_id
        )
        updates_df = (
            self._update(new_rows, delivery_id)
            if self._profiles.exists()
            else self._load(new_rows, delivery_id)
        )
        self._profiles.add(
            updates_df.withColumn("last_delivery", F.lit(delivery_id)), delivery_id
        )

    def read(self, outcome_of: str | None = None) -> DataFrame:
        """Return the current applicant profiles.

        Pass the latest delivery ID as ``outcome_of`` to add an ``outcome`` column showing whether
        that delivery kept, inserted or updated each row.
        """
        profiles = self._profiles.read()
        if outcome_of is not None:
            outcome = (
                F.when(F.col("first_delivery") == outcome_of, "inserted")
                .when(F.col("last_delivery") == outcome_of, "updated")
                .otherwise("kept")
            )
            profiles = profiles.withColumn("outcome", outcome)
        return profiles.drop("first_delivery", "last_delivery")

    def _load(self, new_rows: DataFrame, delivery_id: str) -> DataFrame:
        """Store the loan profiles for the initial load and return the applicant profiles."""
        loan_profile = Profile.of(new_rows, self._keys)
        stored_profile = replace(
            loan_profile, rows=self._loans.add(loan_profile.rows, delivery_id)
        )
        return (
            stored_profile.averaged(self._keys[-1])
            .as_columns()
            .withColumn("first_delivery", F.lit(delivery_id))
        )

    def _update(self, new_rows: DataFrame, delivery_id: str) -> DataFrame:
        """Upsert the profiles of the loans in an incremental delivery and return their applicants' profiles."""
        key = self._keys[-1]
        quoted_keys = quote_identifiers(self._keys)
        loan_keys = KeySet(
            new_rows.groupBy(*quoted_keys).agg(F.expr("count(*) AS _added")), self._keys
        )
        applicant_keys = KeySet(
            loan_keys.rows.select(quote_identifier(key)).distinct(), [key]
        )
        affected_statements = self._statements.read(matching=loan_keys)
        loan_sizes = materialize(
            self._loan_sizes(
                loan_keys,
                applicant_keys,
                feature_columns(affected_statements, self._keys),
            )
        )
        unchanged_loans = self._loans.read(matching=loan_sizes.where("NOT _touched"))
        hot_keys = find_hot_keys_by_size(
            loan_sizes.where("_touched"), quoted_keys, "_size"
        )

        loan_profile = Profile.of(affected_statements, self._keys, hot=hot_keys)
        all_loans = self._loans.add(loan_profile.rows, delivery_id).unionByName(
            unchanged_loans
        )
        updates_df = replace(loan_profile, rows=all_loans).averaged(key).as_columns()
        existing_df = self._profiles.read(matching=applicant_keys).select(
            quote_identifier(key), "first_delivery"
        )
        return updates_df.join(existing_df, key, "left").fillna(
            {"first_delivery": delivery_id}
        )

    def _loan_sizes(
        self, loan_keys: KeySet, applicant_keys: KeySet, columns: Sequence[str]
    ) -> DataFrame:
        """Return these applicants' loans with ``_touched`` (in this delivery) and ``_size`` (largest per-column count).

        Sizes come from the stored profiles, so no statements are read. Counts never decrease, so the max is the latest.
        Applicants are filtered last so that no join shuffles full profiles; Spark pushes a broadcast join down to the scan.
        """
        quoted_keys = quote_identifiers(self._keys)
        stored_counts = self._loans.candidates(applicant_keys.rows).selectExpr(
            *quoted_keys, f"{max_count_sql(columns)} AS _stored"
        )
        agg_exprs = [
            "count(_added) > 0 AS _touched",
            "zeroifnull(max(_stored)) + zeroifnull(max(_added)) AS _size",
        ]
        counts = stored_counts.unionByName(loan_keys.rows, allowMissingColumns=True)
        return applicant_keys.keep(
            counts.groupBy(*quoted_keys).agg(*map(F.expr, agg_exprs))
        )


class ScoreTable:
    """Scores of open applications, updated incrementally as new rows are appended to the base histories.

    Each applicant's feature vector is stored with the score. A delivery recomputes features only for the
    tables and applicants it contains. The first delivery to a history copies the scored applicants' base
    rows into the table, so later deliveries read only the buckets they affect.
    """

    def __init__(
        self,
        folder: str,
        applications: DataFrame,
        histories: Sequence[History],
        model: RiskModel,
    ):
        """Open the table in ``folder``. If it is new, score ``applications`` using the base histories."""
        spark = applications.sparkSession
        key = model.feature_set.key
        self._feature_set = model.feature_set
        self._forest = model.forest.last_fold()
        self._standing = {history.name: history for history in histories}
        self._histories = {
            name: AppendTable(spark, f"{folder}/histories/{name}", [key])
            for name in self._standing
        }
        self._scores = KeyedTable(spark, f"{folder}/scores", [key])
        if not self._scores.exists():
            vectors = self._feature_set.vectors(
                applications, filter_histories(applications, histories, key), [key]
            )
            scored_df = predict(
                vectors.withColumn("n_new_rows", F.expr("0L")),
                self._forest,
                keep_features=True,
            )
            self._store(
                scored_df.withColumn("initial_score", F.col("score")), _INITIAL_LOAD
            )

    def apply(self, new_rows: Mapping[str, DataFrame], delivery_id: str) -> None:
        """Apply a delivery of raw rows, keyed by history name. Rows for unknown applicants do not affect scores."""
        if self._scores.holds(delivery_id):
            return
        spark = self._scores.spark
        key = self._feature_set.key

        def append_history(name: str) -> DataFrame:
            base_history = self._standing[name]
            table = self._histories[name]
            if not table.exists():
                table.add(
                    semi_join(base_history.rows, self._scores.read(), [key]),
                    _INITIAL_LOAD,
                )
            keyed_df = replace(
                base_history,
                rows=new_rows[name].to(base_history.rows.schema.toNullable()),
            ).keyed_rows(key)
            return table.add(keyed_df, delivery_id).select(quote_identifier(key))

        counts = (
            union_all(map_concurrently(spark, append_history, new_rows))
            .groupBy(quote_identifier(key))
            .agg(F.expr("count(*) AS _added"))
        )
        matched_df = self._scores.read(matching=counts).join(counts, key)
        affected_df = materialize(
            matched_df.withColumn("n_new_rows", F.expr("n_new_rows + _added")).drop(
                "_added", "score"
            )
        )
        full_histories = [
            replace(
                self._standing[name],
                rows=self._histories[name].read(matching=affected_df),
            )
            for name in new_rows
        ]
        vectors = self._feature_set.update(affected_df, full_histories)
        self._store(predict(vectors, self._forest, keep_features=True), delivery_id)

    def read(self) -> DataFrame:
        """Return each applicant's cumulative ``n_new_rows``, ``initial_score`` and current ``score``."""
        return self._scores.read().drop(FEATURES)

    def _store(self, scored_df: DataFrame, delivery_id: str) -> None:
        columns = [
            self._feature_set.key,
            "n_new_rows",
            "initial_score",
            "score",
            FEATURES,
        ]
        self._scores.add(scored_df.select(*quote_identifiers(columns)), delivery_id)
