"""Remove duplicate passages from a corpus, using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block. The blocks are indexed, and every word n-gram of the same length probes the index. If a
window occurs twice, the block in one occurrence matches a probe from the other, and both become
anchors.

Anchors are then extended in both directions. Pairwise comparison would be quadratic for a frequent
passage, so each anchor instead emits the windows that contain it, and a second shuffle groups
identical windows. Overlapping or adjacent confirmed windows are merged into maximal repeated spans.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from swellcast.llm.columns import let, row_key, words_with_whitespace, word_count
from swellcast.llm.hashing import rolling_hashes, word_hashes
from swellcast.llm.joins import lookup_join
from swellcast.llm.repeats import TextKeys, estimate_word_count, find_repeated_keys
from swellcast.runtime import materialize

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, including those
    within a single text. Words are compared without normalization, using hashes of more than 64
    bits. The text column is replaced by the remaining text with its original whitespace, and these
    columns are added:

    - ``n_words``: the word count before removal;
    - ``removed_spans``: the maximal repeated spans as zero-based word offsets, ``end`` exclusive;
    - ``n_removed``: the number of words in those spans.

    Null, empty and short texts are returned unchanged, and long texts are processed in full. Null
    IDs are allowed. Duplicate rows are treated like any other repeated text. Empty input yields
    empty output, and existing columns with the output names are overwritten.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("key"), col(text_column).alias("text"))
    repeated_spans = _find_repeated_spans(
        texts, _find_candidate_windows(texts, window), window
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        text = col(text_column)
        spans = coalesce(match["spans"], array().cast(_SPANS_SCHEMA))
        return {
            text_column: when(match.isNull(), text).otherwise(
                _remove_spans(text, spans)
            ),
            "n_words": word_count(text),
            "removed_spans": spans,
            "n_removed": _total_length(spans),
        }

    return lookup_join(docs, key, repeated_spans, build_output_columns, sparse=True)


def _find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """For each text with anchors, return ``spans`` of start positions of windows containing one."""
    block = (window + 1) // 2
    probe_fn = partial(_block_probes, block=block, window=window)
    matches = find_repeated_keys(
        texts, probe_fn, estimate_word_count(texts), check_bytes=4
    )
    starts = _merge_spans(col("tags"), before=window - block, after=1)
    return materialize(matches.select("key", starts.alias("spans")), "anchors")


def _block_probes(text: bytes, block: int, window: int) -> TextKeys:
    words = word_hashes(text)
    hashes = rolling_hashes(words, block) if len(words) >= window else words[:0]
    positions = np.arange(len(hashes))
    return TextKeys(hashes, check=hashes, tag=positions, indexed=positions % block == 0)


def _find_repeated_spans(
    texts: DataFrame, candidate_windows: DataFrame, window: int
) -> DataFrame:
    """For each text with repeated windows, return the word ``spans`` that they cover."""
    candidates = lookup_join(
        texts,
        col("key"),
        candidate_windows,
        lambda match: {"starts": match["spans"]},
        sparse=True,
    )
    confirmed = find_repeated_keys(
        candidates.filter(col("starts").isNotNull()),
        partial(_window_keys, window=window),
        candidate_windows.agg(F.sum(_total_length(col("spans")))).first()[0] or 0,
        check_bytes=8,
    )
    spans = _merge_spans(col("tags"), before=0, after=window)
    return materialize(confirmed.select("key", spans.alias("spans")), "repeats")


def _window_keys(text: bytes, starts: list[dict[str, int]], window: int) -> TextKeys:
    words = word_hashes(text)
    positions = np.concatenate(
        [np.arange(span["start"], span["end"]) for span in starts]
    )
    positions = positions[(positions >= 0) & (positions <= len(words) - window)]
    hashes, check_hashes = (
        rolling_hashes(words, window, family)[positions] for family in (0, 2)
    )
    return TextKeys(hashes, check_hashes, tag=positions)


def _merge_spans(positions: Column, before: int, after: int) -> Column:
    """Merge the intervals ``[p - before, p + after)`` of all positions into sorted spans."""
    max_gap = before + after

    def merge(sorted_positions: Column) -> Column:
        def is_boundary(gap: Column) -> Column:
            return coalesce(gap > max_gap, lit(True))

        starts = F.filter(
            sorted_positions, lambda p, i: is_boundary(p - get(sorted_positions, i - 1))
        )
        ends = F.filter(
            sorted_positions, lambda p, i: is_boundary(get(sorted_positions, i + 1) - p)
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(
                (start - before).alias("start"), (end + after).alias("end")
            ),
        )

    return let(sort_array(positions), merge)


def _total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the text with the words in ``spans`` removed."""

    def slice_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )

    return array_join(
        flatten(let(words_with_whitespace(text), slice_remaining_words)), ""
    )
