"""Operators over a parent-pointer hierarchy (each row names at most one parent row).

Both are iterative DataFrame jobs: every round is one join or aggregate over the whole node
set, followed by a reliable checkpoint into the shared checkpoint folder, so lineage stays one
round long and a lost executor recomputes at most one round. The driver only reads one count
per round to decide whether to stop.

* ``chain_roots`` follows parent links to the top by pointer jumping: each round doubles the
  distance every pointer covers, so it takes about log2(depth) rounds.
* ``subtree_totals`` rolls measures up from the leaves, one level of the hierarchy per round
  (rounds = height of the tallest tree), so no (node, ancestor) pairs are ever materialised.

Nodes whose chain enters a cycle never reach a top, and nodes on a cycle never become leaves;
both are reported as null instead of looping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.session import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def valid_parents(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, parent) with the parent set to null when it names no node."""
    keys = nodes.select(F.col(node).alias("__p")).where(F.col("__p").isNotNull()).distinct()
    linked = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    return (linked.join(keys, linked["parent"] == keys["__p"], "left")
            .select("node", F.col("__p").alias("parent")))


def chain_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """For every node: ``root``, the node reached by following parent links until one has no
    parent (or names no node), and ``depth``, the number of links followed. Both are null when
    the chain enters a cycle."""
    links = valid_parents(nodes, node, parent)
    state = _checkpoint(links.select(
        "node",
        F.coalesce("parent", "node").alias("anc"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
        F.col("parent").isNull().alias("done")))
    pending = state.where(~F.col("done")).count()
    while pending:
        ahead = state.select(F.col("node").alias("a_node"), F.col("anc").alias("a_anc"),
                             F.col("dist").alias("a_dist"), F.col("done").alias("a_done"))
        open_ = state.where(~F.col("done"))
        jumped = (open_.join(ahead, open_["anc"] == ahead["a_node"], "inner")
                  .select("node", F.col("a_anc").alias("anc"), (F.col("dist") + F.col("a_dist")).alias("dist"),
                          F.col("a_done").alias("done")))
        state = _checkpoint(state.where(F.col("done")).unionByName(jumped))
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.select(
        F.col("node").alias(node),
        F.when(F.col("done"), F.col("anc")).alias("root"),
        F.when(F.col("done"), F.col("dist")).alias("depth"))


def subtree_totals(nodes: DataFrame, node: str, parent: str, measures: Sequence[str]) -> DataFrame:
    """For every node, the sum of each measure over its subtree (itself and every node whose
    parent chain reaches it) and ``subtreeNodes``, the subtree's size. Nodes on a cycle get
    null; nodes below or leading into a cycle are counted normally."""
    links = valid_parents(nodes, node, parent)
    own = nodes.select(F.col(node).alias("node"), *[F.col(m) for m in measures])
    children = (links.where(F.col("parent").isNotNull())
                .groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children")))
    acc = [F.lit(0).cast(own.schema[m].dataType).alias(f"acc_{m}") for m in measures]
    state = _checkpoint(
        links.join(own, "node", "left").join(children, "node", "left")
        .select("node", "parent",
                F.coalesce("children", F.lit(0)).cast("bigint").alias("pending"),
                *[F.coalesce(F.col(m), F.lit(0).cast(own.schema[m].dataType)).alias(m) for m in measures],
                F.lit(0).cast("bigint").alias("acc_nodes"), *acc,
                F.lit(False).alias("done")))
    totals = [(F.col(m) + F.col(f"acc_{m}")).alias(f"total_{m}") for m in measures]
    while True:
        ready = F.col("pending") == 0
        if state.where(~F.col("done") & ready).limit(1).count() == 0:
            break
        sent = (state.where(~F.col("done") & ready & F.col("parent").isNotNull())
                .groupBy(F.col("parent").alias("__to"))
                .agg(F.count(F.lit(1)).alias("__finished"),
                     F.sum(F.col("acc_nodes") + 1).alias("__nodes"),
                     *[F.sum(F.col(m) + F.col(f"acc_{m}")).alias(f"__{m}") for m in measures]))
        joined = state.join(sent, state["node"] == sent["__to"], "left")
        got = F.col("__to").isNotNull()
        state = _checkpoint(joined.select(
            "node", "parent",
            F.when(got, F.col("pending") - F.col("__finished")).otherwise(F.col("pending")).alias("pending"),
            *[F.col(m) for m in measures],
            F.when(got, F.col("acc_nodes") + F.col("__nodes")).otherwise(F.col("acc_nodes")).alias("acc_nodes"),
            *[F.when(got, F.col(f"acc_{m}") + F.col(f"__{m}")).otherwise(F.col(f"acc_{m}")).alias(f"acc_{m}")
              for m in measures],
            (F.col("done") | (F.col("pending") == 0)).alias("done")))
    return state.select(
        F.col("node").alias(node),
        F.when(F.col("done"), F.col("acc_nodes") + 1).alias("subtreeNodes"),
        *[F.when(F.col("done"), t).alias(f"subtree_{m}") for m, t in zip(measures, totals)])
