"""Build verified similarity edges from shared signatures without enumerating all candidate pairs.

Each set is first compared with one anchor: the most representative set that shares a signature
with it. The sets that are similar to their anchor form its tight cell. They are connected through
the anchor and never need to be compared with each other, so a group of near-duplicates costs one
comparison per member. The anchor's remaining sets form its loose cell.

Any edge that could still change a connected component lies within a loose cell or between two cells
that share a signature. These cells are split into blocks of bounded size, and the blocks are
compared pairwise. Each comparison emits a spanning forest instead of all of its edges.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from swellcast.llm.joins import lookup_join, salted_join
from swellcast.runtime import materialize

# Target number of tokens per block. Each set counts as at least _MIN_WEIGHT tokens.
BLOCK_TOKENS = 250_000
_MIN_WEIGHT = 500
# Intersection sizes are accumulated in chunks of this many distinct tokens.
_TOKEN_SLICE = 8192


def spanning_edges(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph.

    ``token_sets`` is a materialized table of ``node``, ``size``, ``tokens`` (only those shared with
    other sets) and ``signatures``.
    """
    index = _shared_signatures(token_sets)
    members = _assign_anchor_cells(token_sets, index, threshold)
    anchor_edges = members.filter("cell.tight").selectExpr(
        "node AS a", "cell.anchor AS b"
    )
    cells = _summarize_cells(members, threshold)
    pairs = _candidate_cell_pairs(index, members, cells)

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left_sets"], batch["right_sets"]):
                yield _link_blocks(left.values, right.values, threshold)

    return anchor_edges.union(
        _block_pairs(members, pairs).mapInArrow(compare_blocks, "a long, b long")
    )


def _shared_signatures(token_sets: DataFrame) -> DataFrame:
    """Build an inverted index of shared signatures, each with its most representative set."""
    unique_fraction = 1 - size("tokens") / col("size")
    tie_breaker = pmod(xxhash64("node"), lit(1 << 40))
    uniqueness_score = (
        shiftleft((unique_fraction * (1 << 20)).cast("long"), 40) + tie_breaker
    )
    entries = token_sets.select(
        "node",
        uniqueness_score.alias("oddness"),
        explode("signatures").alias("signature"),
    )
    representatives = entries.groupBy("signature").agg(
        min_by("node", "oddness").alias("leader"),
        F.min("oddness").alias("oddness"),
        F.count("*").alias("holders"),
    )
    shared_entries = entries.drop("oddness").join(
        representatives.filter("holders > 1"), "signature"
    )
    return materialize(shared_entries.drop("holders"), "signature-index")


def _assign_anchor_cells(
    token_sets: DataFrame, index: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each indexed set with its anchor and assign it to a tight or loose ``cell``."""
    anchors = index.groupBy("node").agg(min_by("leader", "oddness").alias("anchor"))
    with_anchors = salted_join(
        token_sets.join(materialize(anchors, "anchors"), "node"),
        token_sets.selectExpr(
            "node AS anchor", "size AS anchor_size", "tokens AS anchor_tokens"
        ),
        "anchor",
        spread=col("node"),
    )
    overlap = size(array_intersect("tokens", "anchor_tokens")).cast("long")
    is_similar = _are_similar(overlap, col("size") + col("anchor_size"), threshold)
    cell = struct("anchor", is_similar.alias("tight")).alias("cell")
    return materialize(
        with_anchors.select(cell, "node", "size", "tokens"), "cell-members"
    )


def _are_similar(overlap, summed_sizes, threshold: Fraction):
    """Check Jaccard similarity >= ``threshold`` with integer arithmetic, on columns or arrays."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= summed_sizes * numerator


def _summarize_cells(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each cell's set count, block count, minimum set size and maximum matchable size."""
    numerator, denominator = threshold.as_integer_ratio()
    weight = greatest(size("tokens"), lit(_MIN_WEIGHT))
    cells = members.groupBy("cell").agg(
        F.count("*").alias("sets"),
        ceil(F.sum(weight) / BLOCK_TOKENS).alias("blocks"),
        F.min("size").alias("smallest"),
        F.max(
            expr(f"size(tokens) * {numerator + denominator}L DIV {numerator} - size")
        ).alias("reach"),
    )
    return materialize(cells, "cells")


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(f"{prefix}_{name}" for name in df.columns))


def _candidate_cell_pairs(
    index: DataFrame, members: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the cell pairs that may contain an edge not covered by the anchor comparisons."""
    cell_signatures = index.join(members, "node").select("signature", "cell").distinct()
    cross_cell_pairs = (
        _prefix_columns(cell_signatures, "left")
        .join(
            _prefix_columns(cell_signatures, "right"),
            expr("left_signature = right_signature"),
        )
        .filter("left_cell < right_cell")
        .select("left_cell", "right_cell")
        .distinct()
    )
    self_pairs = cells.filter("NOT cell.tight AND sets > 1").select("cell", "cell")
    pairs = (
        cross_cell_pairs.union(self_pairs)
        .join(_prefix_columns(cells, "left"), "left_cell")
        .join(_prefix_columns(cells, "right"), "right_cell")
        .filter("left_smallest <= right_reach AND right_smallest <= left_reach")
    )
    candidate_pairs = pairs.select(
        "left_cell", "left_blocks", "right_cell", "right_blocks"
    )
    return materialize(candidate_pairs, "open-pairs")


def _block_pairs(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row of ``left_sets`` and ``right_sets`` for each pair of blocks to compare."""
    block_counts = pairs.selectExpr(
        "stack(2, left_cell, left_blocks, right_cell, right_blocks) AS (key, blocks)"
    )
    block_assignments = lookup_join(
        members,
        col("cell"),
        materialize(block_counts.distinct(), "open-cells"),
        lambda match: {"block": pmod(xxhash64("node"), match["blocks"])},
        spread=col("node"),
    )
    blocks = (
        block_assignments.filter("block IS NOT NULL")
        .groupBy("cell", "block")
        .agg(collect_list(struct("node", "size", "tokens")).alias("sets"))
    )
    return (
        pairs.withColumn("left_block", explode(expr("sequence(0, left_blocks - 1)")))
        .withColumn("right_block", explode(expr("sequence(0, right_blocks - 1)")))
        .filter("left_cell != right_cell OR left_block <= right_block")
        .join(_prefix_columns(blocks, "left"), ["left_cell", "left_block"])
        .join(_prefix_columns(blocks, "right"), ["right_cell", "right_block"])
        .select("left_sets", "right_sets")
    )


def _link_blocks(
    left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> pa.RecordBatch:
    """Compare two blocks and return an edge from each non-root set to its component's root."""
    summed_sizes = np.add.outer(
        left.field("size").to_numpy(), right.field("size").to_numpy()
    )
    overlaps = _intersection_sizes(left.field("tokens"), right.field("tokens"))
    left_indices, right_indices = np.nonzero(
        _are_similar(overlaps, summed_sizes, threshold)
    )
    nodes = np.concatenate(
        [left.field("node").to_numpy(), right.field("node").to_numpy()]
    )
    roots = nodes[_component_roots(len(nodes), left_indices, right_indices + len(left))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the exact intersection size of each set in ``left`` with each set in ``right``."""
    shared_tokens = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_tokens), _TOKEN_SLICE):
        tokens = shared_tokens[start : start + _TOKEN_SLICE]
        overlaps += (
            _incidence_matrix(left, tokens) @ _incidence_matrix(right, tokens).T
        ).astype(np.int64)
    return overlaps


def _incidence_matrix(sets: pa.ListArray, tokens: np.ndarray) -> np.ndarray:
    """Build a binary set-by-token membership matrix. ``tokens`` must be sorted."""
    flat_tokens = sets.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    column_indices = np.searchsorted(tokens, flat_tokens).clip(max=len(tokens) - 1)
    is_present = tokens[column_indices] == flat_tokens
    matrix = np.zeros((len(sets), len(tokens)), np.float32)
    matrix[row_indices[is_present], column_indices[is_present]] = 1
    return matrix


def _component_roots(count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Label each of ``count`` vertices with the smallest vertex in its connected component."""
    roots = np.arange(count)
    while (roots[starts] != roots[ends]).any():
        start_roots = roots[starts]
        end_roots = roots[ends]
        np.minimum.at(
            roots,
            np.maximum(start_roots, end_roots),
            np.minimum(start_roots, end_roots),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
