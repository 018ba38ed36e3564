"""Synthetic document generators and pure-Python reference implementations of the text operators."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def make_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def make_random_text(seed, length, vocabulary=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def apply_random_edits(text, num_edits, seed, vocabulary=100_000):
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        replacement = [f"e{rng.randrange(vocabulary)}"] * rng.randrange(2)
        tokens[pos : pos + rng.randrange(2)] = replacement
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(tokens, width):
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def shingles(text, width):
    tokens = words((text or "").encode().lower().decode())
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def components(num_nodes, edges):
    """Return the connected component of each node as a set of node indices."""
    groups = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for node in groups[b]:
                groups[node] = groups[a]
    return groups


def brute_force_jaccard_groups(rows, width, threshold_pct):
    """Cluster rows by all-pairs Jaccard similarity.

    Return a Counter of each row's ``(doc_id, shingle count, min doc_id in cluster, cluster size)``.
    """
    shingle_sets = [shingles(row[1], width) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    expected = []
    for row, shingle_set, cluster in zip(
        rows, shingle_sets, components(len(rows), edges)
    ):
        ids = [rows[member][0] for member in cluster if rows[member][0] is not None]
        expected.append(
            (row[0], len(shingle_set), min(ids, default=None), len(cluster))
        )
    return Counter(expected)


def find_repeated_positions(token_lists, width):
    """Return, per token list, the positions covered by a window that repeats within or across lists."""
    counts = Counter(
        window for tokens in token_lists for window in windows(tokens, width)
    )
    return [
        {
            start + offset
            for start, window in enumerate(windows(tokens, width))
            if counts[window] > 1
            for offset in range(width)
        }
        for tokens in token_lists
    ]


def uses_python_workers(df):
    return bool(
        re.search("Python|Pandas|Arrow", df._jdf.queryExecution().simpleString())
    )
