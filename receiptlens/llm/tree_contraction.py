"""Compute subtree sums with parallel tree contraction (Miller and Reif, 1985).

Each round *rakes* all leaves into their parents and then *compresses* chains by splicing out
single-child nodes. Any tree contracts fully in a logarithmic number of rounds, each on fewer rows
than the last. Expanding the rounds in reverse order yields the subtree sum of every node.

Each remaining node tracks two numbers per value column: its ``sum``, which includes everything
raked into it, and a ``carry``, the total of the nodes spliced out between it and its current
parent.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from receiptlens.scratch import materialize_as_parquet

log = logging.getLogger(__name__)

RAKED = "raked"
SPLICED = "spliced"
LEAF = "leaf"
INNER = "inner"


def compute_subtree_sums(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum each of the integer ``value_cols`` over every ``node`` and its descendants.

    ``nodes`` is a forest with one row per ``node`` and the columns ``parent`` (null for a root),
    ``depth`` (0 for a root) and ``is_leaf``. It is scanned several times. Null values count as 0,
    extra columns are ignored, and empty input produces empty output. A node's children are only
    ever aggregated, so there is no limit on fan-out.
    """
    sum_cols = _numbered_column_names("sum", len(value_cols))
    return _expand_tree(contract_tree(nodes, value_cols), sum_cols).toDF(
        "node", *value_cols
    )


def contract_tree(nodes: DataFrame, value_cols: Sequence[str]) -> list[DataFrame]:
    """Contract the forest until no edges remain.

    Returns one materialized DataFrame per round, with each node's status in the ``fate`` column.
    """
    sum_cols = _numbered_column_names("sum", len(value_cols))
    carry_cols = _numbered_column_names("carry", len(value_cols))
    tree = nodes.select(
        "node",
        "parent",
        _lowest_set_bit(col("depth")).alias("level"),
        _lowest_set_bit(col("depth") - 1).alias("parent_level"),
        when(col("is_leaf"), LEAF).otherwise(INNER).alias("fate"),
        *(
            zeroifnull(value_col).cast("bigint").alias(name)
            for value_col, name in zip(value_cols, sum_cols)
        ),
        *(lit(0).cast("bigint").alias(name) for name in carry_cols),
    )
    rounds = []
    while True:
        raked = tree.where(col("fate") == LEAF).select(
            "node", lit(RAKED).alias("fate"), *sum_cols
        )
        round_nodes = _compress_chains(
            _rake_leaves(tree, sum_cols, carry_cols), sum_cols, carry_cols
        )
        observation = Observation()
        round_nodes = round_nodes.unionByName(raked, allowMissingColumns=True).observe(
            observation, count_if(col("fate") == INNER).alias("inner")
        )
        rounds.append(materialize_as_parquet(round_nodes, "contraction"))
        log.info(
            "round %d of the contraction left %d inner nodes",
            len(rounds),
            observation.get["inner"],
        )
        if not observation.get["inner"]:
            return rounds
        tree = rounds[-1].where(col("fate").isin(LEAF, INNER)).drop("child")


def _numbered_column_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(count)]


def _lowest_set_bit(depth: Column) -> Column:
    """Return the lowest set bit of ``depth``. Roots get a sentinel larger than any other value."""
    return when(depth > 0, depth.bitwiseAND(-depth)).otherwise(2**62)


def _rake_leaves(
    tree: DataFrame, sum_cols: list[str], carry_cols: list[str]
) -> DataFrame:
    """Return the inner nodes with their leaves' sums added and remaining children aggregated."""
    is_leaf = col("fate") == LEAF

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    child_stats = tree.groupBy(col("parent").alias("node")).agg(
        count_if(~is_leaf).alias("children"),
        F.max(when(~is_leaf, col("level"))).alias("child_level"),
        F.max(when(~is_leaf, col("node"))).alias("child"),
        *(
            sum_if(~is_leaf, col(carry_col)).alias(f"child_{carry_col}")
            for carry_col in carry_cols
        ),
        *(
            sum_if(is_leaf, col(sum_col) + col(carry_col)).alias(f"raked_{sum_col}")
            for sum_col, carry_col in zip(sum_cols, carry_cols)
        ),
    )
    inner_nodes = tree.where(~is_leaf).join(child_stats, "node")
    return inner_nodes.withColumns(
        {sum_col: col(sum_col) + col(f"raked_{sum_col}") for sum_col in sum_cols}
    )


def _compress_chains(
    tree: DataFrame, sum_cols: list[str], carry_cols: list[str]
) -> DataFrame:
    """Splice out each single-child node whose level is lower than its parent's and its child's.

    Such nodes are never adjacent and alternate along a chain. A spliced node stores its subtree sum
    minus that of its ``child``, and the child is reattached to the spliced node's parent.
    """
    is_spliced = (col("children") == 1) & (
        col("level") < least("parent_level", "child_level")
    )
    sums_excluding_child = {
        sum_col: col(sum_col) + col(f"child_{carry_col}")
        for sum_col, carry_col in zip(sum_cols, carry_cols)
    }
    spliced = tree.where(is_spliced).withColumns(sums_excluding_child)
    edge_cols = ("parent", "parent_level", *carry_cols)
    new_edges = spliced.withColumns(
        {
            carry_col: col(sum_col) + col(carry_col)
            for sum_col, carry_col in zip(sum_cols, carry_cols)
        }
    ).select(col("child").alias("node"), struct(*edge_cols).alias("new"))

    with_new_edges = tree.where(~is_spliced).join(new_edges, "node", "left")
    remaining_nodes = with_new_edges.select(
        "node",
        "level",
        when(col("children") == 0, LEAF).otherwise(INNER).alias("fate"),
        *sum_cols,
        *(coalesce(col("new")[name], name).alias(name) for name in edge_cols),
    )
    removed_nodes = spliced.select(
        "node", "child", lit(SPLICED).alias("fate"), *sum_cols
    )
    return remaining_nodes.unionByName(removed_nodes, allowMissingColumns=True)


def _expand_tree(rounds: list[DataFrame], sum_cols: list[str]) -> DataFrame:
    """Restore the removed nodes in reverse round order and compute their subtree sums.

    Each node is the child of at most one spliced node per round.
    """
    subtree_sums = rounds[-1].where(col("fate") == LEAF).select("node", *sum_cols)
    for round_nodes in reversed(rounds):
        splices = round_nodes.where(col("fate") == SPLICED).select(
            col("child").alias("node"), struct("node", *sum_cols).alias("above")
        )
        spliced_parent = col("above")
        restored_parent = struct(
            spliced_parent["node"].alias("node"),
            *(
                (spliced_parent[sum_col] + col(sum_col)).alias(sum_col)
                for sum_col in sum_cols
            ),
        )
        expanded = subtree_sums.join(splices, "node", "left").select(
            inline(array(struct("node", *sum_cols), restored_parent))
        )
        raked = round_nodes.where(col("fate") == RAKED).select("node", *sum_cols)
        subtree_sums = expanded.where(col("node").isNotNull()).unionByName(raked)
    return subtree_sums
