"""Bucket boundaries minimize padding, and batches preserve all tokens within the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import col, lit

from swellcast.llm import queries
from swellcast.llm.length_buckets import optimal_boundaries, pack_batches
from tests.llm.texts import make_df, make_random_text, words
from tests.settings import configured


def padding(histogram, boundaries):
    return sum(
        count * (min(bound for bound in boundaries if bound >= length) - length)
        for length, count in histogram.items()
    )


def brute_force_min_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    return min(padding(histogram, [*candidate, max_length]) for candidate in candidates)


def test_boundaries_match_brute_force_min_padding():
    rng = random.Random(0)
    for _ in range(200):
        lengths = rng.sample(range(1, 60), rng.randint(1, 10))
        histogram = {length: rng.choice([1, 1, 3, 50]) for length in lengths}
        num_buckets = rng.randint(1, 5)
        boundaries = optimal_boundaries(histogram, num_buckets)
        assert len(boundaries) <= num_buckets and boundaries == sorted(set(boundaries))
        assert padding(histogram, boundaries) == brute_force_min_padding(
            histogram, num_buckets
        )


def test_batches_fill_token_budget_and_are_independent_of_partitioning(spark):
    rows = [
        *(
            (n, make_random_text(n, 7 if n % 3 == 0 else 1 + n % 45))
            for n in range(300)
        ),
        *(
            (-1, make_random_text("long", 20_001)),
            (-2, "a b"),
            (-2, "a b"),
            (None, "c"),
        ),
        *((-3, None), (-4, "")),
    ]
    docs = make_df(spark, rows).withColumns({"bucket": lit("old"), "slice": lit("old")})
    settings = {"max_length": 20, "batch_tokens": 100, "buckets": 3}
    packed = pack_batches(docs, **settings).collect()
    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        repartitioned = pack_batches(docs.repartition(5), **settings).collect()
    assert sorted(map(str, packed)) == sorted(map(str, repartitioned))

    assert {row.doc_id for row in packed if row.batch_id is None} == {-3, -4}
    assert sum(row.n_tokens for row in packed) == sum(
        len(words(text)) for _, text in rows
    )
    sequences = [row for row in packed if row.n_tokens]
    histogram = Counter(row.n_tokens for row in sequences)
    assert sum(row.padding for row in sequences) == brute_force_min_padding(
        histogram, 3
    )
    batches = defaultdict(list)
    for row in sequences:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    unused_slots = []
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        unused_slots.append(100 // length - len(batch))
    assert min(unused_slots) == 0 and sum(map(bool, unused_slots)) <= 3


def test_token_ids_can_be_packed_instead_of_words(spark):
    docs = spark.createDataFrame(
        [(1, [5, 6, 7]), (2, None)], "doc_id long, ids array<int>"
    )
    packed_df = pack_batches(docs, max_length=2, tokens=col("ids")).orderBy(
        "doc_id", "piece"
    )
    assert [(row.tokens, row.n_tokens) for row in packed_df.collect()] == [
        ([5, 6], 2),
        ([7], 1),
        (None, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_batches(make_df(spark, [])).collect() == []


def test_query_chunks_reconstruct_original_documents(spark, data_dir, stored_rows):
    reconstructed = defaultdict(str)
    for row in sorted(
        queries.training_batches(spark, data_dir).collect(), key=lambda r: r.piece
    ):
        reconstructed[row.doc_id] += row.text
    source_rows = stored_rows("documents", "doc_id", "text")
    assert reconstructed == {doc_id: text.lstrip() for doc_id, text in source_rows}
