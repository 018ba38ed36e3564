"""Approximate nearest neighbours by Euclidean distance.

Vectors are hash-partitioned into shards of a fixed size. The hash includes the id, so dense regions
and duplicate vectors cause no skew. Each task builds a projection forest over its shard, streams
the queries through it in batches, and ranks the leaf candidates by exact distance. Shard size is
independent of table size, so per-task memory stays bounded and recall does not degrade.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from swellcast.llm.projection_forest import ProjectionForest


@dataclass(frozen=True)
class ForestSearchParams:
    """Sharding, indexing and search parameters for the projection forest."""

    shard_rows: int = 8192
    trees: int = 64
    leaf_size: int = 16
    candidates: int = 3072
    """Number of vectors scored exactly per query and shard. Higher values improve recall."""
    seed: int = 42


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    params: ForestSearchParams = ForestSearchParams(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query.

    The result has ``query_id``, ``rank``, the id and ``score``. ``score`` is the exact distance in
    double precision, ``rank`` starts at 1, and ties are broken by the smaller id. A query never
    matches its own id, and returns fewer neighbours only if there are not enough vectors.

    Rows are skipped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Vectors may have any dimension, but are only compared with others of the
    same dimension. Results are deduplicated by id, keeping the smallest distance. If either input
    is empty, so is the result. Other input columns are ignored.
    """
    if count < 1 or params.trees < 1 or params.leaf_size < 2:
        raise ValueError("count and trees must be at least 1, and leaf_size at least 2")
    valid_vectors = _filter_valid_vectors(
        vectors, col(id_column), col(vector_column)
    ).distinct()
    num_shards = max(1, math.ceil(vectors.count() / params.shard_rows))
    shard_id = pmod(xxhash64("id", "vector"), lit(num_shards)).cast("int")
    all_shard_ids = explode(sequence(lit(0), lit(num_shards - 1)))
    valid_queries = _filter_valid_vectors(queries, col(id_column), col(vector_column))
    sharded = valid_vectors.withColumns(
        {"is_query": lit(False), "shard": shard_id}
    ).union(
        valid_queries.withColumn("is_query", lit(True)).withColumn(
            "shard", all_shard_ids
        )
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_batches, query_batches = _split_at_first_query(batches)
        indexes = {
            dim: _ShardIndex(*arrays, params)
            for dim, *arrays in _group_by_dimension(index_batches)
        }
        for batch in query_batches:
            for dim, ids, points in _group_by_dimension([batch]):
                if dim in indexes:
                    yield indexes[dim].answer(ids, points, count)

    candidates = (
        sharded.repartitionById(num_shards, "shard")
        .sortWithinPartitions("is_query", "id", xxhash64("vector"))
        .mapInArrow(search_shard, "query_id long, id long, score double")
        .groupBy("query_id", "id")
        .agg(F.min("score").alias("score"))
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked.filter(col("rank") <= count)


def _filter_valid_vectors(df: DataFrame, row_id: Column, vector: Column) -> DataFrame:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return df.filter(
        row_id.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    ).select(row_id.cast("long").alias("id"), vector.alias("vector"))


def _split_at_first_query(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Return a shard's buffered index rows and a lazy iterator over the queries that follow."""
    index_batches = []
    for batch in batches:
        num_index_rows = batch["is_query"].false_count
        index_batches.append(batch.slice(0, num_index_rows))
        if num_index_rows < len(batch):
            return index_batches, chain([batch.slice(num_index_rows)], batches)
    return index_batches, iter(())


def _group_by_dimension(
    batches: list[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct dimension with its ids and a float64 matrix of its vectors."""
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    dims = pc.list_value_length(table["vector"])
    for dim in pc.unique(dims).to_pylist():
        rows = table.filter(pc.equal(dims, dim))
        points = pc.list_flatten(rows["vector"]).to_numpy().astype(np.float64)
        yield dim, rows["id"].to_numpy(), points.reshape(-1, dim)


class _ShardIndex:
    """A projection forest index over one shard's vectors of a single dimension, sorted by id."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, params: ForestSearchParams
    ) -> None:
        self._ids = ids
        self._points = points
        self._search = params
        self._repeated_ids = len(ids) - len(np.unique(ids))
        self._forest = ProjectionForest(
            points, params.trees, params.leaf_size, params.seed
        )

    def answer(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int
    ) -> pa.RecordBatch:
        """Return the ``count`` nearest candidates for each query."""
        ids, scores = zip(
            *(self._nearest(*query, count) for query in zip(query_ids, queries))
        )
        result_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        columns = {
            "query_id": result_query_ids,
            "id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
        return pa.record_batch(columns)

    def _nearest(
        self, query_id: int, query: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        num_candidates = max(self._search.candidates, count + 1) + self._repeated_ids
        rows = self._forest.candidates(query, num_candidates)
        rows = rows[self._ids[rows] != query_id]
        distances = np.linalg.norm(self._points[rows] - query, axis=1)
        order = np.argsort(distances, kind="stable")[: count + self._repeated_ids]
        _, first_indices = np.unique(self._ids[rows[order]], return_index=True)
        top_k = order[np.sort(first_indices)[:count]]
        return self._ids[rows[top_k]], distances[top_k]
