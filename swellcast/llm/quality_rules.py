"""Rule-based quality filtering using per-document metrics and per-host line frequencies.

This module uses only Spark SQL functions and runs entirely in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from swellcast.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    with_derived_columns,
    let,
    null_to_empty,
    temp_column_name,
    row_key,
    words,
)
from swellcast.llm.joins import lookup_join
from swellcast.runtime import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for :func:`apply_quality_rules`. A value equal to a threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of words covered by trigrams that repeat within the text."""
    max_line_documents: int = 5
    max_line_share: float = 0.001
    """A line is boilerplate if its per-host document frequency exceeds both the count and share."""
    max_boilerplate_percent: int = 50
    """A text with a higher percentage of boilerplate words is flagged as ``depleted``."""


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Remove boilerplate lines that recur across a host's documents, and add quality flags.

    Lines are compared after lowercasing, normalising digits and collapsing whitespace. Exact
    duplicates count as one document, so duplication alone does not make a text boilerplate. The
    text column is replaced by its remaining lines, and these columns are added:

    - metrics of the input text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
      (non-blank duplicates of an earlier line) and ``n_repeat_words`` (words in repeated trigrams);
    - ``base_failed``: the input text is too short or too repetitive;
    - ``n_boilerplate_lines`` and ``n_boilerplate_words``: the number of lines and words removed;
    - ``depleted``: too much of the text was removed as boilerplate;
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Null and empty texts are left unchanged, get 0 for every count and fail; long texts are not
    truncated. Null hosts are grouped as one host, and null ids are allowed. Duplicate rows get
    identical results. Empty input gives empty output. Existing columns with the same names as the
    added ones are overwritten.
    """
    text = col(text_column)
    join_key = struct(
        row_key(id_column, text_column).alias("row"),
        xxhash64(host_column).alias("host"),
    )
    boilerplate = _find_boilerplate_lines(
        docs.select(join_key.alias("key"), text.alias("text")), thresholds
    )

    def strip_boilerplate(match: Column) -> dict[str, Column]:
        lines = split(text, "\n")
        removed_indices = match["numbers"]
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return {
            text_column: when(match.isNull(), text).otherwise(
                _select_lines(lines, retained_indices)
            ),
            "n_boilerplate_lines": coalesce(array_size(removed_indices), lit(0)).cast(
                "long"
            ),
            "n_boilerplate_words": coalesce(match["n_words"], lit(0)),
        }

    # Compute the expensive metrics after the join, which may scan the documents twice.
    match_column = temp_column_name()
    joined = lookup_join(
        docs, join_key, boilerplate, lambda match: {match_column: match}, sparse=True
    )
    with_metrics = with_derived_columns(
        joined,
        _text_metrics(null_to_empty(text)),
        lambda metrics: {name: metrics[name] for name in _METRIC_NAMES},
    )
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    failed = (n_words < thresholds.min_words) | is_repetitive
    depleted = (
        100 * col("n_boilerplate_words") > thresholds.max_boilerplate_percent * n_words
    )
    return (
        with_metrics.withColumns(strip_boilerplate(col(match_column)))
        .drop(match_column)
        .withColumns(
            {"base_failed": failed, "depleted": depleted, "kept": ~failed & ~depleted}
        )
    )


def _find_boilerplate_lines(
    texts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line ``numbers`` and their ``n_words`` for each affected ``key``."""
    exploded = texts.select(
        "key",
        xxhash64("text").alias("content"),
        transform(split("text", "\n"), _fingerprint_line).alias("lines"),
    ).select("key", "content", posexplode_outer("lines").alias("number", "described"))
    non_blank = exploded.filter("described IS NOT NULL")
    lines = materialize(
        non_blank.select("key", "content", "number", "described.*"), "lines"
    )
    host_key = col("key.host")
    host_line_key = struct("key.host", "line")
    doc_count = count_distinct("content").alias("documents")
    host_sizes = materialize(
        lines.groupBy(host_key.alias("key")).agg(doc_count), "host-sizes"
    )
    line_frequencies = lines.groupBy(host_line_key.alias("key")).agg(doc_count)
    frequent_lines = lookup_join(
        line_frequencies.filter(col("documents") > thresholds.max_line_documents),
        host_key,
        host_sizes,
        lambda match: {"share": col("documents") / match["documents"]},
        spread=col("key.line"),
    ).filter(col("share") > thresholds.max_line_share)
    flagged_lines = lookup_join(
        lines,
        host_line_key,
        materialize(frequent_lines, "frequent-lines"),
        lambda match: {"is_frequent": match.isNotNull()},
        spread=col("key.row"),
        sparse=True,
    )
    line_set = collect_set(struct("number", "n_words"))
    boilerplate = flagged_lines.filter("is_frequent").groupBy("key")
    n_words = aggregate(
        line_set["n_words"], lit(0).cast("long"), lambda total, n: total + n
    )
    return materialize(
        boilerplate.agg(line_set["number"].alias("numbers"), n_words.alias("n_words")),
        "boilerplate",
    )


def _fingerprint_line(line: Column) -> Column:
    """Return the normalised line's hash and word count; null for blank lines, which are kept."""

    def build_fingerprint(normalised: Column) -> Column:
        n_spaces = octet_length(normalised) - octet_length(
            replace(normalised, lit(" "))
        )
        return struct(
            xxhash64(normalised).alias("line"), (n_spaces + 1).alias("n_words")
        )

    single_spaced = trim(
        regexp_replace(line, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    normalised = regexp_replace(lower(single_spaced), "[1-9]", "0")
    return when(line.rlike(WORD_PATTERN), let(normalised, build_fingerprint))


def _select_lines(lines: Column, indices: Column) -> Column:
    return array_join(
        let(lines, lambda all_lines: transform(indices, lambda i: all_lines[i])), "\n"
    )


_METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _text_metrics(text: Column) -> Column:
    """Return a struct of the metrics in ``_METRIC_NAMES``. ``text`` must not be null."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(tokens: Column) -> Column:
        values = (
            size(tokens),
            length(array_join(tokens, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            when(size(tokens) > 3, _repeated_word_count(tokens)).otherwise(0),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_METRIC_NAMES, values)
            )
        )

    return let(words(text), compute_metrics)


def _repeated_word_count(tokens: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Trigrams are first sorted as packed longs, with a hash in the high 32 bits and the position in
    the low 32. Only those with a duplicate hash are then sorted and compared as strings, which
    rules out hash collisions and makes the count exact.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(3)]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    packed_trigrams = transform(
        sequence(lit(0), size(tokens) - 3),
        lambda start: shiftleft(F.hash(*get_trigram(start)).cast("long"), 32).bitwiseOR(
            start
        ),
    )
    candidates = _filter_repeated_items(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    repeats = _filter_repeated_items(
        transform(candidates, unpack_trigram), lambda item: item["run"]
    )
    covered_positions = transform(
        repeats, lambda item: array(*(item["start"] + n for n in range(3)))
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_repeated_items(
    items: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the items with a duplicate ``key_func(item)``. Items must sort by that key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key_func(item) == key_func(get(sorted_items, i - 1)))
            | (key_func(item) == key_func(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), filter_adjacent_duplicates)
