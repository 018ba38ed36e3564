"""A text classifier based on supervised subword embeddings (after Joulin et al., 2016).

A text is represented by the mean of its token embeddings, which a softmax layer maps to class
probabilities. The embeddings and the layer are trained jointly by stochastic gradient descent: in
each round the executors train on separate shards of the examples, and their weights are averaged.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from swellcast.llm.hashing import iter_utf8_texts
from swellcast.llm.subwords import SubwordHasher
from swellcast.runtime import materialize
from swellcast.sources.outputs import write_parquet

_NUM_CLASSES = 2
_WEIGHTS_SCHEMA = "vectors binary, output binary"


@dataclass(frozen=True)
class TrainingParams:
    """Training hyperparameters, all independent of the corpus size."""

    max_examples: int = 20_000
    """Maximum number of labelled documents to train on, sampled by a seeded hash."""
    dimensions: int = 8
    shards: int = 6
    rounds: int = 4
    steps: int = 1_500
    """Gradient steps per shard and round."""
    learning_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, followed by mean pooling and a softmax layer."""

    subwords: SubwordHasher
    vectors: np.ndarray
    output: np.ndarray

    def score(
        self, docs: DataFrame, cutoff: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= cutoff``).

        The score depends only on the text, which is not truncated, so identical texts score the
        same. Null text is treated as empty. Empty input gives empty output. Existing columns with
        the same names as the added ones are overwritten.
        """
        subwords = self.subwords
        # Mean pooling is linear, so the logits can be precomputed per bucket.
        bucket_logits = docs.sparkSession.sparkContext.broadcast(
            self.output.T @ self.vectors.T
        )

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            logits = (
                bucket_logits.value.take(subwords.buckets(text), axis=1).mean(
                    1, np.float64
                )
                for text in iter_utf8_texts(texts)
            )
            return pa.array(
                [_softmax(text_logits)[1] for text_logits in logits], pa.float64()
            )

        scored = docs.withColumn("score", predict_probability(text_column))
        return scored.withColumn("predicted", (col("score") >= cutoff).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        row = (asdict(self.subwords), self.vectors.tobytes(), self.output.tobytes())
        schema = f"subwords struct<bits: int, shortest: int, longest: int>, {_WEIGHTS_SCHEMA}"
        write_parquet(spark.createDataFrame([row], schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        return cls(SubwordHasher(*row.subwords), *_deserialize_weights(row))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    training: TrainingParams = TrainingParams(),
    subwords: SubwordHasher = SubwordHasher(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a model on at most ``training.max_examples`` labelled documents.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. Rows are
    deduplicated, and an id with both labels yields one example for each. Null text is treated as
    empty. If there are no examples, the model scores every text 0.5.
    """
    examples = _build_training_examples(
        docs, labels, training, id_column, text_column, label_column
    )
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << subwords.bits, training.dimensions), np.float32)
    output_weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, _NUM_CLASSES)
    )
    weights = embeddings, output_weights.astype(np.float32)
    for round_index in range(training.rounds):
        weights = _train_round(examples, weights, round_index, training, subwords)
    return QualityModel(subwords, *weights)


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingParams,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    sample_hash = xxhash64(lit(training.seed), "id")
    sampled_labels = (
        labels.select(col(id_column).alias("id"), col(label_column).alias("label"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .orderBy(sample_hash, "id", "label")
        .limit(training.max_examples)
    )
    examples = (
        docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", col("label").cast("int").alias("label"))
        .agg(F.min("text").alias("text"))
        .withColumn("shard", pmod(sample_hash, lit(training.shards)).cast("int"))
    )
    return materialize(examples, "examples")


Weights = tuple[np.ndarray, np.ndarray]


def _train_round(
    examples: DataFrame,
    weights: Weights,
    round_index: int,
    training: TrainingParams,
    subwords: SubwordHasher,
) -> Weights:
    """Train a copy of the model on each shard and average the resulting weights."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)
    progress = (
        round_index + np.arange(training.steps) / training.steps
    ) / training.rounds
    learning_rates = training.learning_rate * (1 - progress)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = [
            example
            for batch in batches
            for example in zip(
                iter_utf8_texts(batch["text"]), batch["label"].to_pylist()
            )
        ]
        if not shard:
            return
        shard.sort()
        order = np.random.default_rng([training.seed, round_index]).permutation(
            len(shard)
        )
        embeddings, output_weights = (array.copy() for array in broadcast_weights.value)
        for index, learning_rate in zip(
            np.resize(order, training.steps), learning_rates.tolist()
        ):
            text, label = shard[index]
            _sgd_step(
                embeddings, output_weights, subwords.buckets(text), label, learning_rate
            )
        yield pa.record_batch(
            {"vectors": [embeddings.tobytes()], "output": [output_weights.tobytes()]}
        )

    trained = examples.repartitionById(training.shards, "shard").mapInArrow(
        train_shard, _WEIGHTS_SCHEMA
    )
    shard_weights = [_deserialize_weights(row) for row in trained.collect()] or [
        weights
    ]
    broadcast_weights.unpersist()
    shard_embeddings, shard_output_weights = zip(*shard_weights)
    return np.mean(shard_embeddings, axis=0), np.mean(shard_output_weights, axis=0)


def _sgd_step(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    buckets: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Take one in-place gradient step on the cross-entropy loss of a single example.

    The embedding update is divided by the squared norm of the relative token frequencies, so the
    mean embedding moves the same distance regardless of the text's length.
    """
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    freqs = (counts / len(buckets)).astype(np.float32)
    token_embeddings = embeddings.take(bucket_ids, axis=0)
    pooled = freqs @ token_embeddings
    error = _softmax(pooled @ output_weights)
    error[label] -= 1
    embeddings[bucket_ids] = token_embeddings - np.outer(
        freqs * (learning_rate / (freqs @ freqs)), output_weights @ error
    )
    output_weights -= np.outer(pooled, error) * (learning_rate / (1 + pooled @ pooled))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _deserialize_weights(row: Row) -> Weights:
    output_weights = np.frombuffer(row.output, np.float32).reshape(-1, _NUM_CLASSES)
    return (
        np.frombuffer(row.vectors, np.float32).reshape(-1, len(output_weights)),
        output_weights,
    )
