"""Mixing sources to target weights by pivotal dependent rounding, with built-in functions only.

A source that is to give 1.4 times its size gives each document once, and again with probability 0.4.
Independent coins would miss the target by chance. The pivotal method (Deville and Tille, 1998) pairs
two undecided documents instead, and moves expected words from one to the other until one of them is
certain. Each keeps its probability, and the total stays fixed. Nodes of ``FAN_IN`` documents play in
parallel and pass their one undecided document up a tree, so no task ever holds a source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifier
from riskframe.llm.frames import join_on_identity, text_or_empty, temp_column_name
from riskframe.operators.joins import is_broadcastable, salted_join
from riskframe.operators.ordering import add_row_numbers
from riskframe.session import materialize

FAN_IN = 64


def document_sizes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """For each row: ``document`` (its id, source and a hash of its text), ``source``, and ``size`` in words."""
    size = F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = docs.select(
        _document_key(key, text, source), F.col(quote_identifier(source)), size
    )
    return materialize(sizes.toDF("document", "source", "size"))


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` for each ``source``: the values of ``cycle`` in turn, by code point and with null last."""
    ranked = add_row_numbers(
        sizes.select("source").distinct(), [], [F.col("source").asc_nulls_last()]
    )
    return ranked.select(
        "source",
        F.lit(list(map(float, cycle)))[(F.col("position") - 1) % len(cycle)].alias(
            "weight"
        ),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """For each ``source``: ``n_documents``, ``source_size`` and its ``target`` in words.

    The sources divide ``share`` of all words by the table ``weights`` (``source``, ``weight``). A target
    stops at ``max_repeats`` times its source's size, and the others divide the excess. Null is a source
    like any other, and a source without a weight gets nothing.
    """
    measured = sizes.selectExpr(
        "source", "1L AS n_documents", "size AS source_size", "0D AS weight"
    )
    weighed = measured.union(weights.selectExpr("source", "0L", "0L", "double(weight)"))
    sources = materialize(
        weighed.groupBy("source").agg(
            *(F.sum(name).alias(name) for name in measured.columns[1:])
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)

    words_per_weight, n_capped = 0.0, None
    while True:
        capped = (weight > 0) & (weight * words_per_weight >= cap)
        spare = F.sum("source_size") * share - F.zeroifnull(F.sum(F.when(capped, cap)))
        count, raised = sources.select(
            F.count_if(capped), F.try_divide(spare, F.sum(F.when(~capped, weight)))
        ).first()
        if count == n_capped or raised is None:
            return sources.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = max(raised, words_per_weight)
        n_capped = count


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to the rows of ``document_sizes``.

    Copies are the source's ``target / source_size`` rounded up or down, and a source misses its target
    by less than one document. The same seed gives the same plan under any partitioning. Repeated rows
    are rounded together, as one document of their total size. Documents without words get no copies.
    """
    named = targets.select(
        F.struct("source").alias("named"), "n_documents", "source_size", "target"
    )
    sizes = sizes.withColumn("named", F.struct("source"))
    if is_broadcastable(targets):
        rated = sizes.join(F.broadcast(named), "named")
    else:
        rated = salted_join(sizes, named, ["named"], "inner")
    rated = rated.withColumn("rate", F.expr("IF(size > 0, target / source_size, 0)"))

    players = rated.where("rate > floor(rate)").groupBy(
        "document", "n_documents", "rate"
    )
    undecided = players.agg(F.sum("size").alias("mass")).selectExpr(
        f"pmod(xxhash64({seed:d}L, document), ceil(n_documents / {FAN_IN})) AS node",
        "document",
        "double(mass) AS mass",
        "rate - floor(rate) AS chance",
    )
    winners = []
    n_entrants = targets.select(F.zeroifnull(F.max("n_documents"))).first()[0]
    while n_entrants > 1:
        played = materialize(
            _sample_tree_nodes(undecided, _seeded_uniform(seed, len(winners)))
        )
        winners.append(played.select(F.explode("winners").alias("document")))
        undecided = played.selectExpr(
            f"node div {FAN_IN} AS node", "pivot.document", "pivot.mass", "pivot.chance"
        )
        n_entrants = -(-n_entrants // FAN_IN)
    winners.append(
        undecided.where(_seeded_uniform(seed, len(winners)) < F.col("chance")).select(
            "document"
        )
    )

    extra = reduce(DataFrame.union, winners).withColumn("extra", F.lit(1))
    copies = (F.floor("rate") + F.zeroifnull("extra")).cast("int").alias("copies")
    return rated.join(extra, "document", "left").select(
        "document", "source", "size", "source_size", "target", copies
    )


def plan_cyclic_mix(
    docs: DataFrame, cycle: Sequence[float], seed: int = 0
) -> DataFrame:
    """The ``plan_mix`` for a mix as large as the corpus, in which the sources take the weights of ``cycle`` in turn."""
    sizes = document_sizes(docs)
    return plan_mix(
        sizes, compute_source_targets(sizes, cyclic_weights(sizes, cycle)), seed
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The mixed corpus: every row as often as ``plan_mix`` says, with its ``copy_no`` from 1."""
    copies = temp_column_name()
    chosen = (
        plan.where("copies > 0")
        .select("document", F.col("copies").alias(copies))
        .distinct()
    )
    counted = join_on_identity(docs, _document_key(key, text, source), chosen, "inner")
    return counted.withColumn("copy_no", F.explode(F.sequence(F.lit(1), copies))).drop(
        copies
    )


def _document_key(key: str, text: str, source: str) -> Column:
    fields = {
        "id": F.col(quote_identifier(key)),
        "source": F.col(quote_identifier(source)),
        "content": F.xxhash64(text_or_empty(text)),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _seeded_uniform(seed: int, level: int) -> Column:
    """A uniform number below 1, fixed by the seed, the level of the tree and the document."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(level), "document"), 11)
        / 2.0**53
    )


def _sample_tree_nodes(undecided: DataFrame, coin: Column) -> DataFrame:
    """For each node: the ``winners`` of an extra copy, and the one document left undecided, its ``pivot``.

    The longest play first. The pivot then tends to be short, and so does the error of the very last coin.
    """
    entrants = F.sort_array(
        F.collect_list(F.struct("mass", "document", "chance", coin.alias("coin"))),
        asc=False,
    )
    nodes = undecided.groupBy("document.source", "node").agg(entrants.alias("entrants"))
    document_type = undecided.schema["document"].dataType.simpleString()
    entrant_type = nodes.schema["entrants"].dataType.elementType.simpleString()
    state_type = f"struct<winners: array<{document_type}>, pivot: {entrant_type}>"
    opening = F.struct(F.array(), F.col("entrants")[0]).cast(state_type)
    outcome = F.aggregate(
        F.slice("entrants", 2, F.size("entrants")), opening, _pivotal_step
    )
    return nodes.select("node", outcome.alias("outcome")).select("node", "outcome.*")


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """One pivotal step. The lucky one of the two takes as much of their expected words as it can hold.

    If that fills it, it has won and the other keeps the remainder. Otherwise the other has lost.
    """
    pivot = state["pivot"]
    stake = pivot.mass * pivot.chance
    pool = stake + challenger.mass * challenger.chance
    most = F.least(pivot.mass, pool)
    least = F.greatest(pool - challenger.mass, F.lit(0.0))

    def settle(lucky: Column, other: Column) -> Column:
        filled = pool >= lucky.mass
        winners = F.when(
            filled, F.array_append(state.winners, lucky.document)
        ).otherwise(state.winners)
        remainder = other.withField("chance", (pool - lucky.mass) / other.mass)
        undecided = F.when(filled, remainder).otherwise(
            lucky.withField("chance", pool / lucky.mass)
        )
        return F.struct(winners.alias("winners"), undecided.alias("pivot"))

    pivot_is_lucky = challenger.coin * (most - least) < stake - least
    return F.when(pivot_is_lucky, settle(pivot, challenger)).otherwise(
        settle(challenger, pivot)
    )
