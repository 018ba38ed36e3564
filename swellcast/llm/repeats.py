"""Find duplicate keys across a corpus that has roughly one key per word.

One Spark row per key would be several times the size of the text. Instead, each task
hash-partitions its keys into buckets and shuffles one compressed payload (``parcel``) per bucket.
A second stage finds the duplicates in each bucket and shuffles the hits by document in the same
way. The number of buckets scales with the corpus, which keeps the bucket size constant.

A key that repeats within an input chunk is already a known duplicate. Only one occurrence is sent
to its hash bucket, and the rest are partitioned by document. This limits skew: even a passage that
makes up a third of the corpus sends its bucket only one record per chunk.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from swellcast.llm.hashing import iter_utf8_texts

CHUNK_KEYS = 500_000
KEYS_PER_BUCKET = 1_500_000

_HIT_DTYPE = np.dtype([("id", "<i8"), ("checksum", "<i4"), ("tag", "<i4")])
_PAYLOAD_SCHEMA = "bucket int, parcel binary"


class TextKeys(NamedTuple):
    """The keys extracted from one text. Keys match if they have the same bucket and ``check``."""

    hash: np.ndarray
    """64-bit hash whose high 32 bits determine the bucket."""
    check: np.ndarray
    """Fingerprint that is shuffled and compared, truncated to its low ``check_bytes`` bytes."""
    tag: np.ndarray | int
    """Value reported if the key is a duplicate, such as its position."""
    indexed: np.ndarray | bool = True
    """True if other keys are matched against this one; False if it is probe-only."""


KeyExtractor = Callable[..., TextKeys]


def find_repeated_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_count: float, check_bytes: int
) -> DataFrame:
    """Return the ``key`` of each text that has repeated keys, with their unordered ``tags``.

    ``texts`` has a ``row_key`` as ``key``, then ``text``, then any extra columns, which are passed
    to ``extract_keys`` as keyword arguments after the UTF-8 text. ``key_count`` is the estimated
    number of keys. Row order must be deterministic across task retries, as it is for a stored
    table.

    There are no false negatives for keys that occur at least twice and are indexed at least once.
    A repeated key that is never indexed may also be reported. With 4 ``check_bytes``, the false
    positive rate for unique keys is up to 4 in 10,000, which is suitable for a prefilter; with 8,
    it is below one in 10**13.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(parallelism, math.ceil(key_count / KEYS_PER_BUCKET))
    flag_fields = [("indexed", "?"), ("settled", "?")]
    record_dtype = np.dtype(
        [*_HIT_DTYPE.descr, ("check", f"<u{check_bytes}"), *flag_fields]
    )

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, records in _iter_key_chunks(batches, extract_keys, record_dtype):
            yield _serialize_buckets(records, _assign_buckets(hashes, records, buckets))

    def match_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if record_arrays := _deserialize_batches(batches, record_dtype):
            hits = _find_repeated_records(_concatenate(record_arrays))
            yield _serialize_buckets(hits, _bucket_by_text(hits, buckets))

    def collect_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if hit_arrays := _deserialize_batches(batches, _HIT_DTYPE):
            yield _tags_by_text(_concatenate(hit_arrays))

    return (
        texts.mapInArrow(partition_keys, _PAYLOAD_SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(match_keys, _PAYLOAD_SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            collect_tags, "key struct<id: long, checksum: int>, tags array<int>"
        )
    )


def _iter_key_chunks(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor, record: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and records of consecutive texts in chunks of about ``CHUNK_KEYS``."""
    hashes = []
    records = []
    chunk_size = 0
    row_counts = Counter()
    for batch in batches:
        for text, row in zip(
            iter_utf8_texts(batch["text"]), batch.drop_columns("text").to_pylist()
        ):
            doc_key = tuple(row.pop("key").values())
            row_counts[doc_key] += 1
            # Duplicate rows share one result, and copies beyond the second cannot change it.
            if row_counts[doc_key] > 2:
                continue
            keys = extract_keys(text, **row)
            doc_records = np.zeros(len(keys.hash), record)
            doc_records["id"], doc_records["checksum"] = doc_key
            doc_records["check"], doc_records["tag"], doc_records["indexed"] = (
                keys.check,
                keys.tag,
                keys.indexed,
            )
            hashes.append(keys.hash)
            records.append(doc_records)
            chunk_size += len(doc_records) + 1
            if chunk_size >= CHUNK_KEYS:
                yield np.concatenate(hashes), _concatenate(records)
                hashes = []
                records = []
                chunk_size = 0
                row_counts = Counter()
    if chunk_size:
        yield np.concatenate(hashes), _concatenate(records)


def _assign_buckets(
    hashes: np.ndarray, records: np.ndarray, buckets: int
) -> np.ndarray:
    """Return each record's bucket, and flag within-chunk duplicates in ``records`` in place."""
    bucket = (hashes >> 32) % buckets
    _, first_indices, group_ids, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    indexed = np.zeros(len(records), bool)
    indexed[first_indices[group_ids[records["indexed"]]]] = True
    records["indexed"] = indexed
    records["settled"] = counts[group_ids] > 1
    is_duplicate = first_indices[group_ids] != np.arange(len(records))
    records["check"][is_duplicate] = 0
    bucket[is_duplicate] = _bucket_by_text(records[is_duplicate], buckets)
    return bucket


def _bucket_by_text(records: np.ndarray, buckets: int) -> np.ndarray:
    """Return bucket ids that co-locate all records of the same text."""
    return (records["id"] ^ records["checksum"]) % buckets


def _serialize_buckets(records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket_ids, starts = np.unique(bucket[order], return_index=True)
    payloads = pa.array(
        map(_serialize_records, np.split(records.take(order), starts)[1:]), pa.binary()
    )
    return pa.record_batch({"bucket": bucket_ids.astype(np.int32), "parcel": payloads})


def _deserialize_batches(
    batches: Iterator[pa.RecordBatch], record: np.dtype
) -> list[np.ndarray]:
    return [
        _deserialize_records(payload.as_py(), record)
        for batch in batches
        for payload in batch["parcel"]
    ]


def _serialize_records(records: np.ndarray) -> bytes:
    """Transpose records into byte planes, where ids and tags compress very well, and compress."""
    return zstandard.compress(
        records.view(np.uint8).reshape(len(records), -1).T.tobytes(), 1
    )


def _deserialize_records(parcel: bytes, record: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(parcel), np.uint8).reshape(
        record.itemsize, -1
    )
    return byte_planes.T.ravel().view(record)


def _concatenate(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _find_repeated_records(records: np.ndarray) -> np.ndarray:
    _, group_ids, counts = np.unique(
        records["check"], return_inverse=True, return_counts=True
    )
    indexed = np.zeros(len(counts), bool)
    indexed[group_ids[records["indexed"]]] = True
    hits = records.compress(records["settled"] | (indexed & (counts > 1))[group_ids])
    return hits[list(_HIT_DTYPE.names)].astype(_HIT_DTYPE)


def _tags_by_text(records: np.ndarray) -> pa.RecordBatch:
    records = records.take(np.lexsort((records["checksum"], records["id"])))
    ids = records["id"]
    checksums = records["checksum"]
    is_first = np.ones(len(records), bool)
    is_first[1:] = (ids[1:] != ids[:-1]) | (checksums[1:] != checksums[:-1])
    offsets = np.append(np.flatnonzero(is_first), len(records)).astype(np.int32)
    key = pa.StructArray.from_arrays(
        [ids[is_first], checksums[is_first]], ["id", "checksum"]
    )
    tags = pa.ListArray.from_arrays(offsets, np.ascontiguousarray(records["tag"]))
    return pa.record_batch({"key": key, "tags": tags})


def estimate_word_count(texts: DataFrame) -> float:
    """Estimate the word count of ``text``, assuming six bytes per word including the space."""
    return (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / 6
