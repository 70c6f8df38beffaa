"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical sets, then assign each set to the *cluster* (``family`` column) of a central set
   it is verified to match. Connecting near-duplicates then takes one comparison each instead of all pairs.
2. Split clusters into *groups* of bounded size. A group's column in the matrix is the union of its
   members' shingles.
3. Use each set as a query, and find its candidate clusters by prefix filtering on its rarest shingles.
4. The query's overlap with a group's union is an upper bound on its overlap with any member. Prune groups
   whose bound is below the threshold, and compare the members of the remaining groups exactly.

Cluster assignment only affects performance, never which documents end up connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifier
from riskframe.llm.components import connected_components
from riskframe.llm.frames import (
    join_on_identity,
    text_or_empty,
    temp_column_name,
    temp_tables,
)
from riskframe.llm.shingles import build_shingle_sets
from riskframe.operators.joins import salted_join
from riskframe.session import materialize

GROUP_TOKENS = 20_000


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words has one shingle; a text with no words has none and matches nothing. Two
    documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Ids must be integers. Rows with the same id are treated as versions of one document, which gets the
    matches of all of them. A row with a null id matches nothing and has a null component.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    jaccard = _JaccardThreshold(Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(
        F.col(quote_identifier(key)).cast("long").alias("id"),
        text_or_empty(text).alias("text"),
    )
    with temp_tables(docs.sparkSession, "jaccard-join") as store:
        documents = store(build_shingle_sets(texts, shingle_words, jaccard.share))
        set_aggs = [
            F.first(name).alias(name)
            for name in ("size", "commonness", "signatures", "tokens")
        ]
        valid_docs = documents.dropna(subset=["id", "digest"])
        distinct_sets = valid_docs.groupBy("digest").agg(
            F.min("id").alias("original"), *set_aggs
        )
        # Give each set a surrogate key, since one document id can have any number of sets.
        sets = store(distinct_sets.withColumn("id", F.monotonically_increasing_id()))
        leader_candidates = store(
            _join_band_leaders(sets, store(_select_band_leaders(sets)))
        )
        clusters = store(
            _assign_cluster_groups(
                store(_assign_clusters(sets, leader_candidates, jaccard))
            )
        )
        candidates = store(_find_candidate_clusters(sets, clusters, jaccard))
        cross_cluster_edges = store(
            _verify_candidates(sets, clusters, candidates, jaccard)
        )
        edges = _to_document_edges(
            clusters.select("id", "family").union(cross_cluster_edges), sets
        )
        duplicates = salted_join(
            valid_docs.select("digest", "id"),
            sets.select("digest", "original"),
            ["digest"],
            "inner",
        )
        roots = connected_components(edges.union(duplicates.drop("digest")), store)
        result = salted_join(documents.select("id", "size"), roots, ["id"], "left")
        return materialize(
            result.select("id", "size", F.coalesce("root", "id")).toDF(
                key, "n_shingles", "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component found by ``similarity_components``.

    Ties on id go to the row whose text sorts first. Rows with a null id are always kept.
    """
    components = similarity_components(docs, shingle_words, threshold, key, text).toDF(
        "id", "size", "component"
    )
    ids = (
        components.dropna()
        .groupBy("id")
        .agg(F.count("*").alias("rows"), F.min("component").alias("component"))
    )
    id_col = F.col(quote_identifier(key)).cast("long")
    unique_docs = join_on_identity(
        docs, id_col, ids.where("id != component OR rows > 1").select("id"), "left_anti"
    )
    tied_ids = ids.where("id = component AND rows > 1").select("id")
    if tied_ids.isEmpty():
        return unique_docs
    rank_col = temp_column_name()
    window = Window.partitionBy(id_col).orderBy(text_or_empty(text))
    ranked = join_on_identity(docs, id_col, tied_ids, "left_semi").withColumn(
        rank_col, F.row_number().over(window)
    )
    return unique_docs.union(ranked.where(F.col(rank_col) == 1).drop(rank_col))


@dataclass(frozen=True)
class _JaccardThreshold:
    """Bounds and predicates for a Jaccard threshold, computed with integer arithmetic."""

    share: Fraction

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match a set of ``size`` with the given overlap."""
        numerator, denominator = self.share.as_integer_ratio()
        return (
            F.call_function(
                "div",
                overlap.cast("long") * (numerator + denominator),
                F.lit(numerator),
            )
            - size
        )

    def links(
        self, tokens: Column, size: Column, other_tokens: Column, other_size: Column
    ) -> Column:
        """Return whether the Jaccard similarity of two sets meets the threshold."""
        return (
            self.largest_partner(F.size(F.array_intersect(tokens, other_tokens)), size)
            >= other_size
        )

    def prefix(self, tokens: Column, size: Column) -> Column:
        """Return a set's rarest tokens, enough to include the first token it shares with any matching set."""
        numerator, denominator = self.share.as_integer_ratio()
        min_overlap = F.call_function(
            "div", size * numerator + (denominator - 1), F.lit(denominator)
        )
        return F.slice(tokens, 1, (F.size(tokens) - min_overlap + 1).cast("int"))


def _to_document_edges(set_edges: DataFrame, sets: DataFrame) -> DataFrame:
    """Map edges between sets (``id``, ``family``) to edges between the smallest document ids of those sets."""
    doc_ids = sets.select("id", "original")
    to_centres = salted_join(
        set_edges.where("id != family"),
        doc_ids.toDF("family", "centre"),
        ["family"],
        "inner",
    )
    return to_centres.join(doc_ids, "id").select("original", "centre")


def _explode_bands(sets: DataFrame) -> DataFrame:
    return sets.select("id", "commonness", F.explode("signatures").alias("signature"))


def _select_band_leaders(sets: DataFrame) -> DataFrame:
    """Select the most central set (highest ``commonness``) for each ``signature`` shared by multiple sets."""
    most_central = F.max(F.struct("commonness", "id"))["id"].alias("leader")
    return (
        _explode_bands(sets)
        .groupBy("signature")
        .agg(most_central, F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )


def _join_band_leaders(sets: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pair each set's ``id`` with the ``leader`` of each of its bands."""
    with_leaders = salted_join(_explode_bands(sets), leaders, ["signature"], "inner")
    return with_leaders.where("id != leader").select("id", "leader").distinct()


def _assign_clusters(
    sets: DataFrame, leader_candidates: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Assign each set a cluster (``family``): its most central matching leader, or itself if none matches."""
    attrs = sets.select("id", "commonness", "size", "tokens")
    pairs = leader_candidates.join(attrs, "id").drop("commonness")
    pairs = salted_join(
        pairs,
        attrs.toDF("leader", "commonness", "leader_size", "leader_tokens"),
        ["leader"],
        "inner",
    )
    matches = pairs.where(
        jaccard.links(*map(F.col, ("tokens", "size", "leader_tokens", "leader_size")))
    )
    assignments = matches.groupBy("id").agg(
        F.max(F.struct("commonness", "leader"))["leader"].alias("family")
    )
    return sets.join(assignments, "id", "left").select(
        "id", "size", F.coalesce("family", "id").alias("family")
    )


def _assign_cluster_groups(clusters: DataFrame) -> DataFrame:
    """Add each cluster's ``n_members`` and ``n_groups``, and hash each set into a ``group`` within its cluster."""
    totals = clusters.groupBy("family").agg(
        F.count("*").alias("n_members"),
        F.least(F.count("*"), F.ceil(F.sum("size") / GROUP_TOKENS)).alias("n_groups"),
    )
    with_totals = salted_join(clusters.drop("size"), totals, ["family"], "inner")
    return with_totals.withColumn("group", F.pmod(F.xxhash64("id"), "n_groups"))


def _find_candidate_clusters(
    sets: DataFrame, clusters: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return the pairs of query ``id`` and cluster (``family``) that pass the prefix and positional filters.

    The overlap of two sets is bounded by the number of tokens from their first shared token onwards.
    For each pair of clusters, only members of the smaller cluster are used as queries.
    """
    prefixes = sets.select(
        "id", "size", F.size("tokens"), jaccard.prefix(F.col("tokens"), F.col("size"))
    )
    entries = prefixes.toDF("id", "size", "n_tokens", "prefix").join(clusters, "id")
    entries = entries.select("*", F.posexplode("prefix").alias("place", "token"))
    entries = entries.withColumn(
        "limit",
        jaccard.largest_partner(F.col("n_tokens") - F.col("place"), F.col("size")),
    )
    cells = entries.groupBy("token", "family", "n_members", "n_groups").agg(
        F.min("size").alias("size"), F.max("limit").alias("limit")
    )
    # In the smaller set of a matching pair, the shared token occurs early enough that limit >= size.
    # Adding this flag to the join key avoids pairing up the many sets that only loosely resemble the same text.
    cells = cells.withColumn("early_cell", F.expr("limit >= size")).alias("cell")
    probe_flags = F.explode(
        F.expr("IF(limit >= size, array(true, false), array(true))")
    )
    queries = entries.withColumn("early_cell", probe_flags).alias("query")
    return (
        queries.join(cells, ["token", "early_cell"])
        .where("query.limit >= cell.size AND cell.limit >= query.size")
        .where("(query.n_members, query.family) < (cell.n_members, cell.family)")
        .select("query.id", "cell.family", "cell.n_groups")
        .distinct()
    )


def _verify_candidates(
    sets: DataFrame,
    clusters: DataFrame,
    candidates: DataFrame,
    jaccard: _JaccardThreshold,
) -> DataFrame:
    """Keep the candidate pairs whose query matches at least one member of the cluster."""
    token_sets = sets.select("id", "size", "tokens")
    candidate_members = clusters.join(
        candidates.select("family").distinct(), "family", "left_semi"
    )
    matrix = (
        candidate_members.join(token_sets, "id")
        .groupBy("family", "group")
        .agg(
            F.min("size").alias("smallest"),
            F.collect_list(F.struct("size", "tokens")).alias("members"),
        )
        .withColumn("token_union", F.array_distinct(F.flatten("members.tokens")))
    )
    queries = candidates.join(token_sets, "id").withColumn(
        "group", F.explode(F.expr("sequence(0, n_groups - 1)"))
    )
    tokens, size = F.col("tokens"), F.col("size")
    max_overlap = F.size(F.array_intersect("token_union", tokens))
    may_match = jaccard.largest_partner(max_overlap, size) >= F.greatest(
        "smallest", max_overlap
    )
    has_match = F.exists(
        "members",
        lambda member: jaccard.links(tokens, size, member.tokens, member.size),
    )
    matches = queries.join(matrix, ["family", "group"]).where(
        F.when(may_match, has_match).otherwise(False)
    )
    return matches.select("id", "family").distinct()
