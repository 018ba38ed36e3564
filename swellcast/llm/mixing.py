"""Mix sources to target weights with hash thresholds, without sorting the documents.

Each document is hashed to a deterministic sample key (the ``ticket`` column). A source is repeated
for as many full epochs as its target allows, and the remainder is filled with the documents whose
sample keys are below a threshold. That threshold comes from nested histograms: sizes are summed by
source and leading key bits, and only the bucket that exhausts the budget is split further.

Sample keys do not depend on the budget, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from swellcast.llm.columns import temp_column_name, word_count
from swellcast.llm.joins import lookup_join
from swellcast.operators.ordering import with_global_row_number
from swellcast.runtime import materialize

_BUCKET_BITS = 8
_SAMPLE_KEY_BITS = 7 * _BUCKET_BITS


def round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources in code point order, nulls last."""
    sources = materialize(
        docs.select(col(source_column).alias("source")).distinct(), "sources"
    )
    order = [asc_nulls_last("source")]
    numbered = with_global_row_number(
        sources, order, "place", row_count=sources.count()
    )
    weight = lit([float(value) for value in weight_cycle])[
        (col("place") % len(weight_cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 1,
    size: Column | None = None,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's copy count for a mix of ``budget_share`` times the corpus size.

    ``weights`` has the columns ``source`` and ``weight``. The budget is allocated by weight, with
    each source capped at ``max_copies`` times its own size; the excess is redistributed. ``size``
    measures a document and defaults to its word count. These columns are added:

    - ``size``, ``source_size`` and the source's ``target``;
    - ``copies``: the number of times the document is sampled, always in full;
    - ``taken``: ``copies`` times ``size``. A source's total differs from its target by at most half
      the size of the document at the threshold.

    A null or empty text has size 0, and long texts are not truncated. Null sources form one source.
    A source without a positive weight or without words gets no budget, and multiple weights for a
    source are summed. Null ids are allowed. Duplicate rows share a sample key and are included or
    excluded together. Empty input produces empty output; input columns with the added names are
    overwritten.
    """
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "budget_share must not be negative, and max_copies must be at least 1"
        )
    size = (
        word_count(text_column) if size is None else greatest(size, lit(0)).cast("long")
    )
    source_key = struct(col(source_column).alias("source"))
    row_hash = xxhash64(lit(seed), id_column, text_column)
    sample_key = shiftrightunsigned(row_hash, 64 - _SAMPLE_KEY_BITS)
    sample_keys = materialize(
        docs.select(
            source_key.alias("key"), sample_key.alias("ticket"), size.alias("size")
        ),
        "tickets",
    )
    plan = _find_thresholds(
        sample_keys,
        _compute_source_targets(sample_keys, weights, budget_share, max_copies),
    )
    mixed = lookup_join(
        docs,
        source_key,
        plan,
        lambda match: {
            "size": size,
            "source_size": match["source_size"],
            "target": match["target"],
            "copies": match["epochs"] + (sample_key < match["threshold"]).cast("int"),
        },
        spread=col(id_column),
    )
    return mixed.withColumn("taken", col("copies") * col("size"))


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each row of :func:`mix_sources` ``copies`` times."""
    temp_column = temp_column_name()
    return mixed.withColumn(temp_column, explode(array_repeat(lit(0), "copies"))).drop(
        temp_column
    )


def _compute_source_targets(
    sample_keys: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a token ``remainder``."""
    source_weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy(struct("source").alias("key"))
        .agg(F.sum(col("weight").cast("double")).alias("weight"))
    )
    sizes = sample_keys.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(source_weights, "key", "left").fillna({"weight": 0.0}), "sources"
    )
    token_cap = col("source_size") * max_copies
    tokens_per_weight = _tokens_per_weight(sources, token_cap, budget_share)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    return (
        sources.withColumn(
            "target", least(token_cap, col("weight") * tokens_per_weight)
        )
        .withColumn("epochs", epochs)
        .withColumn("remainder", expr("target - epochs * source_size"))
        .drop("weight")
    )


def _tokens_per_weight(
    sources: DataFrame, token_cap: Column, budget_share: float
) -> float:
    """Find the tokens per unit weight by water-filling, moving any excess to uncapped sources."""
    # Decimal sums are order-independent, so reruns give bit-identical results.
    weight = col("weight").cast("decimal(38, 18)")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (col("weight") * level >= token_cap)
        corpus_size, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, token_cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return level
        next_level = (budget_share * corpus_size - (capped_tokens or 0)) / float(
            uncapped_weight
        )
        if next_level <= level:
            return level
        level = next_level


def _find_thresholds(sample_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``threshold``, resolving ``_BUCKET_BITS`` more of its bits per pass."""
    plan = targets.withColumns(
        {"threshold": lit(0).cast("long"), "is_open": col("remainder") > 0}
    )
    candidates = sample_keys.filter("size > 0")
    for shift in range(_SAMPLE_KEY_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if plan.filter("is_open").isEmpty():
            break
        candidates = _filter_threshold_prefix(candidates, plan, shift + _BUCKET_BITS)
        if shift < _SAMPLE_KEY_BITS - _BUCKET_BITS:
            candidates = materialize(candidates, "boundary-tickets")
        plan = materialize(
            _narrow(plan, _token_histogram(candidates, shift)), "thresholds"
        )
    return plan


def _filter_threshold_prefix(
    sample_keys: DataFrame, plan: DataFrame, suffix_bits: int
) -> DataFrame:
    """Keep sample keys that match an unresolved threshold in all but the last ``suffix_bits``."""

    def flag_prefix_match(match: Column) -> dict[str, Column]:
        prefix_matches = shiftright("ticket", suffix_bits) == shiftright(
            match["threshold"], suffix_bits
        )
        return {"inside": match["is_open"] & prefix_matches}

    flagged = lookup_join(
        sample_keys, col("key"), plan, flag_prefix_match, spread=col("ticket")
    )
    return flagged.filter("inside").drop("inside")


def _token_histogram(sample_keys: DataFrame, shift: int) -> DataFrame:
    """Compute the token count, preceding token total and sample key range per source and bucket."""
    buckets = sample_keys.groupBy(
        "key", shiftright("ticket", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("tokens"),
        F.min("ticket").alias("low"),
        F.max("ticket").alias("high"),
    )
    running_total = F.sum("tokens").over(Window.partitionBy("key").orderBy("bucket"))
    return buckets.withColumn("before", running_total - col("tokens"))


def _narrow(plan: DataFrame, histogram: DataFrame) -> DataFrame:
    """Narrow each unresolved threshold to the bucket that exhausts its remaining budget.

    A bucket with a single distinct sample key ends the search, and is included if the remaining
    budget covers at least half of its tokens.
    """
    is_boundary_bucket = expr(
        "key = source AND before < remainder AND remainder <= before + tokens"
    )
    joined = plan.join(
        histogram.withColumnRenamed("key", "source"), is_boundary_bucket, "left"
    )
    is_included = expr("low = high AND 2 * (remainder - before) >= tokens")
    return joined.withColumns(
        {
            "threshold": coalesce(col("low") + is_included.cast("long"), "threshold"),
            "remainder": expr("if(low < high, remainder - before, 0D)"),
            "is_open": expr("coalesce(low < high, false)"),
        }
    ).select(plan.columns)
