"""Batch sequences of similar length, with bucket boundaries that minimise padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from swellcast.llm.columns import let, words_with_whitespace
from swellcast.runtime import materialize, get_shuffle_partitions


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Find up to ``buckets`` padded lengths that minimise padding, using dynamic programming.

    ``histogram`` counts the sequences of each length; each is padded to the next boundary. Ties
    are broken in favour of lower boundaries.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths.tolist())])
    # costs[n] is the minimum padded size of the n shortest lengths with the buckets used so far.
    costs = cum_counts * np.append(0, lengths)
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        best_split = np.zeros(len(costs), np.int64)
        next_costs = costs.copy()
        for end, length in enumerate(lengths, 1):
            split_costs = costs[:end] + length * (cum_counts[end] - cum_counts[:end])
            best_split[end] = split_costs.argmin()
            next_costs[end] = split_costs[best_split[end]]
        backpointers.append(best_split)
        costs = next_costs
    ends = [len(lengths)]
    for best_split in reversed(backpointers):
        ends.append(best_split[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def pack_batches(
    docs: DataFrame,
    max_length: int = 2048,
    batch_tokens: int = 65_536,
    buckets: int = 16,
    tokens: Column | None = None,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split documents into sequences and assign them to padded batches of up to ``batch_tokens``.

    The tokens are the words of the text, unless ``tokens`` gives an array column such as token ids.
    The result has one row per sequence:

    - the id, ``piece`` (zero-based), ``start`` (its token offset in the document), ``n_tokens``,
      and its chunk of the ``text`` or ``tokens``;
    - ``bucket`` (zero-based), that bucket's ``padded_length``, and the sequence's ``padding``;
    - ``batch_id`` and ``slot``, both consecutive from 0. Only a bucket's last batch may be partial.

    A document longer than ``max_length`` is split into chunks rather than truncated. A null or
    empty document produces one row with no tokens and nulls in ``bucket`` and all later columns.
    Sequences are shuffled by a seeded hash, which also breaks ties in length, independently of
    partitioning. Rows with null ids and duplicate rows are packed like any others. Empty input
    produces empty output, and other input columns are ignored.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "buckets must be at least 1, and max_length from 1 to batch_tokens"
        )
    content_column = "text" if tokens is None else "tokens"
    chunks = _pieces(col(text_column), tokens, max_length)
    sequences = _build_sequences(docs, col(id_column), chunks, seed)
    lengths = materialize(
        sequences.filter("n_tokens > 0").select("n_tokens", "slice"), "lengths"
    )
    # Safe to collect: the histogram has at most max_length rows.
    histogram = dict(lengths.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets)
    bucket = _bucket_index(col("n_tokens"), boundaries)
    ranked = _rank_in_bucket(
        sequences.withColumn("bucket", bucket), lengths.withColumn("bucket", bucket)
    )

    batch_sizes = [batch_tokens // boundary for boundary in boundaries]
    batch_offsets = _batch_offsets(histogram, boundaries, batch_sizes)
    return ranked.withColumns(
        {
            "padded_length": _lookup_by_bucket(boundaries).cast("int"),
            "capacity": _lookup_by_bucket(batch_sizes),
            "first_batch": _lookup_by_bucket(batch_offsets),
        }
    ).select(
        col("id").alias(id_column),
        *(
            "piece",
            "start",
            "n_tokens",
            col("content").alias(content_column),
            "bucket",
            "padded_length",
        ),
        expr("padded_length - n_tokens AS padding"),
        expr("first_batch + rank DIV capacity AS batch_id"),
        expr("int(rank % capacity) AS slot"),
    )


def _pieces(text: Column, tokens: Column | None, max_length: int) -> Column:
    """Return a non-empty array of chunks, each with ``start``, ``n_tokens`` and ``content``."""

    def split_into_chunks(doc_tokens: Column) -> Column:
        size = coalesce(array_size(doc_tokens), lit(0))

        def build_chunk(start: Column) -> Column:
            chunk_tokens = F.slice(doc_tokens, start + 1, max_length)
            return struct(
                start.alias("start"),
                least(size - start, lit(max_length)).alias("n_tokens"),
                (
                    array_join(chunk_tokens, "") if tokens is None else chunk_tokens
                ).alias("content"),
            )

        starts = sequence(lit(0), greatest(size - 1, lit(0)), lit(max_length))
        return transform(starts, build_chunk)

    return let(
        words_with_whitespace(text) if tokens is None else tokens, split_into_chunks
    )


def _build_sequences(
    docs: DataFrame, doc_id: Column, chunks: Column, seed: int
) -> DataFrame:
    """Return one row per chunk, with a seeded hash (``ticket``) and its hash range (``slice``)."""
    slice_bits = get_shuffle_partitions(docs.sparkSession).bit_length()
    return (
        docs.select(doc_id.alias("id"), posexplode(chunks).alias("piece", "fields"))
        .select("id", "piece", "fields.*")
        .withColumn("ticket", xxhash64(lit(seed), "id", "piece", "content"))
        .withColumn("slice", shiftright("ticket", 64 - slice_bits))
    )


def _bucket_index(length: Column, boundaries: list[int]) -> Column:
    lower_boundaries = F.filter(
        lit(boundaries).cast("array<int>"), lambda boundary: boundary < length
    )
    return when(length > 0, F.size(lower_boundaries))


def _lookup_by_bucket(values: list[int]) -> Column:
    return get(lit(values).cast("array<long>"), "bucket")


def _rank_in_bucket(sequences: DataFrame, lengths: DataFrame) -> DataFrame:
    """Rank each bucket's sequences from 0 in hash order, processing hash ranges in parallel.

    The broadcast offsets table has at most two rows per bucket and shuffle partition.
    """
    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("slice"))
    offsets = (
        lengths.groupBy("bucket", "slice")
        .count()
        .select("bucket", "slice", (running_total - col("count")).alias("offset"))
    )
    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        "ticket", "id", "piece"
    )
    return (
        sequences.withColumn("place", row_number().over(slice_window))
        .join(broadcast(offsets), ["bucket", "slice"], "left")
        .withColumn("rank", expr("offset + place - 1"))
    )


def _batch_offsets(
    histogram: Mapping[int, int], boundaries: list[int], batch_sizes: list[int]
) -> list[int]:
    """Return each bucket's first batch id, which is the number of batches in earlier buckets."""
    counts = np.zeros(len(boundaries), np.int64)
    np.add.at(
        counts, np.searchsorted(boundaries, list(histogram)), list(histogram.values())
    )
    batch_counts = -(-counts // np.array(batch_sizes, np.int64))
    return (np.cumsum(batch_counts) - batch_counts).tolist()
