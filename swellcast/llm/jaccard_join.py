"""Cluster near-duplicates with an exact Jaccard self-join on word shingles.

1. Apply a prefix filter. A text whose extended shingle prefix overlaps too little with the rest of
   the corpus cannot be similar to any single text, and is pruned.
2. Deduplicate the remaining texts into one node per distinct shingle set.
3. Count shingle frequencies across nodes, and build each node's signatures from single rare
   shingles and combinations of frequent ones (``prefixes``).
4. Verify nodes that share a signature (``verification``), and compute connected components from
   the resulting edges.

No step introduces false negatives. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from swellcast.llm.columns import temp_column_name, row_key
from swellcast.llm.components import connected_components
from swellcast.llm.hashing import (
    to_list_array,
    iter_utf8_texts,
    rolling_hashes,
    word_hashes,
)
from swellcast.llm.joins import lookup_join
from swellcast.llm.prefixes import PrefixScheme
from swellcast.llm.repeats import TextKeys, estimate_word_count, find_repeated_keys
from swellcast.llm.verification import spanning_edges
from swellcast.runtime import materialize

# Length of the filtering prefix, as a multiple of a set's maximum number of unmatched shingles.
_PREFIX_EXTENSION = 3


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``component_size`` of each input row.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words after ASCII
    lowercasing; a shorter text is one shingle. Two texts are connected if their Jaccard similarity
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    ``component_size`` is its row count. Both include the row itself.

    A text that is null or has no words has no shingles and matches nothing; long texts are not
    truncated. Duplicate rows each get a result row, and rows that share only an id are separate
    texts. A row with a null id is matched as usual, but never supplies the component id. Empty
    input produces empty output, and other input columns are ignored.
    """
    rows, components = _compute_components(
        docs, shingle_words, threshold, id_column, text_column
    )
    labelled = lookup_join(
        rows,
        col("digest"),
        components,
        lambda match: {
            "component_id": coalesce(match["first"]["doc_id"], "doc_id"),
            "component_size": coalesce(match["copies"], lit(1)),
        },
        spread=col("key"),
    )
    return labelled.select(
        col("doc_id").alias(id_column), "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`jaccard_components`, unchanged.

    Exact duplicates are reduced to one row, and null ids sort last. All rows without words are kept.
    """
    rows, components = _compute_components(
        docs, shingle_words, threshold, id_column, text_column
    )
    labelled = lookup_join(
        rows,
        col("digest"),
        components.filter("copies > 1"),
        lambda match: {"first": match["first"]["key"]},
        spread=col("key"),
    )
    # A component's first row only needs to be listed if it has exact duplicates, which is rare.
    duplicate_keys = (
        labelled.filter("first IS NOT NULL")
        .groupBy("key", expr("key = first").alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicate_keys = materialize(duplicate_keys.drop("count"), "surplus")
    key = row_key(id_column, text_column)
    match_column = temp_column_name()

    def mark_matches(keys: DataFrame) -> DataFrame:
        lookup = keys.select("key", col("key").alias("own"))
        return lookup_join(
            docs, key, lookup, lambda match: {match_column: match["own"]}, sparse=True
        )

    unique_docs = mark_matches(duplicate_keys).filter(col(match_column).isNull())
    exact_duplicates = mark_matches(duplicate_keys.filter("is_first")).filter(
        col(match_column).isNotNull()
    )
    return unique_docs.union(exact_duplicates.dropDuplicates([match_column])).drop(
        match_column
    )


def _compute_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``digest``, and the component's first row and size per digest."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    scheme = PrefixScheme(Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        col(text_column).alias("text"),
        col(id_column).cast("long").alias("doc_id"),
    )
    rows = _shingle_candidates(
        texts, _find_candidates(texts, shingle_words, scheme), shingle_words
    )
    nodes = _distinct_sets(rows)
    roots = connected_components(
        spanning_edges(_with_signatures(nodes, scheme), scheme.threshold)
    )
    return rows.drop("tokens"), _summarize_components(nodes, roots)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted hashes of a UTF-8 text's distinct shingles."""
    words = word_hashes(text.lower())
    if not len(words):
        return words
    hashes = np.sort(rolling_hashes(words, min(width, len(words))))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _find_candidates(texts: DataFrame, width: int, scheme: PrefixScheme) -> DataFrame:
    """Return the ``key`` of each text that may have a near-duplicate."""
    prefix_fraction = min(1, _PREFIX_EXTENSION * (1 - scheme.threshold))
    overlaps = find_repeated_keys(
        texts.select("key", "text"),
        partial(_extended_prefix, width=width, scheme=scheme),
        prefix_fraction * estimate_word_count(texts),
        check_bytes=4,
    )
    candidates = overlaps.filter("size(tags) >= array_min(tags)").selectExpr(
        "key", "true AS suspect"
    )
    return materialize(candidates, "suspects")


def _extended_prefix(text: bytes, width: int, scheme: PrefixScheme) -> TextKeys:
    """Return a hash-ordered prefix, tagged with its minimum overlap with any similar text's prefix.

    Similar sets share ``k`` prefix tokens if each prefix is ``k`` longer than its set's maximum
    number of unmatched tokens. The smallest possible matching set has the smallest such margin.
    """

    def max_unmatched(size: int) -> int:
        return size - scheme.least_overlap(size)

    def margin(size: int) -> int:
        return (_PREFIX_EXTENSION - 1) * max_unmatched(size) + 1

    shingles = shingle_set(text, width)
    size = len(shingles)
    prefix = shingles[: max_unmatched(size) + margin(size)]
    min_overlap = scheme.least_overlap(size)
    return TextKeys(prefix, check=prefix, tag=min(min_overlap, margin(min_overlap)))


def _shingle_candidates(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute ``n_shingles`` for every row, plus ``tokens`` and ``digest`` for candidates."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, shingle_sets = [], [], []
            for text, is_candidate in zip(
                iter_utf8_texts(batch["text"]), batch["suspect"].to_pylist()
            ):
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles) if is_candidate else None)
                shingle_sets.append(
                    shingles if is_candidate else np.empty(0, np.uint64)
                )
            yield (
                batch.select(["key", "doc_id"])
                .append_column("n_shingles", pa.array(sizes, pa.int64()))
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("tokens", to_list_array(shingle_sets))
            )

    flagged = lookup_join(
        texts,
        col("key"),
        candidates,
        lambda match: {"suspect": match["suspect"]},
        sparse=True,
    )
    schema = """
        key struct<id: long, checksum: int>, doc_id long,
        n_shingles long, digest binary, tokens array<long>
    """
    return materialize(flagged.mapInArrow(shingle_batches, schema), "shingles")


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct set, with its ``first`` row and number of ``copies``."""
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "key")
    nodes = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("copies"),
            first("n_shingles").alias("size"),
            first("tokens").alias("tokens"),
        )
    )
    return materialize(nodes.withColumn("node", monotonically_increasing_id()), "sets")


def _with_signatures(nodes: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return nodes that share enough tokens to match, with those tokens and ``signatures``."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [
                scheme.signatures(
                    size.as_py(), tokens.values.to_numpy(), counts.values.to_numpy()
                )
                for size, tokens, counts in zip(
                    batch["size"], batch["tokens"], batch["counts"]
                )
            ]
            yield batch.drop_columns("counts").append_column(
                "signatures", to_list_array(signatures)
            )

    node_tokens = nodes.select("node", explode("tokens").alias("token"))
    # Materialize the counts so that adaptive query execution can split skewed join partitions.
    token_counts = materialize(
        node_tokens.groupBy("token").count().filter("count > 1"), "token-counts"
    )
    shared_tokens = (
        node_tokens.join(token_counts, "token")
        .repartition("node")
        .groupBy("node")
        .agg(collect_list(struct("token", "count")).alias("shared"))
    )
    numerator, denominator = scheme.threshold.as_integer_ratio()
    candidates = (
        shared_tokens.join(nodes.select("node", "size"), "node")
        .filter(f"size(shared) * {denominator}L >= size * {numerator}")
        .selectExpr("node", "size", "shared.token AS tokens", "shared.count AS counts")
    )
    schema = "node long, size long, tokens array<long>, signatures array<long>"
    return materialize(candidates.mapInArrow(add_signatures, schema), "signed-sets")


def _summarize_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each digest (``key``) to its component's ``first`` row and row count (``copies``)."""
    members = nodes.join(roots, "node", "left").selectExpr(
        "digest AS key", "coalesce(root, node) AS root", "first", "copies"
    )
    components = members.groupBy(col("root").alias("key")).agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )
    summarized = lookup_join(
        members,
        col("root"),
        materialize(components, "components"),
        lambda match: {"first": match["first"], "copies": match["copies"]},
        spread=col("key"),
    )
    return materialize(summarized.drop("root"), "groups")
