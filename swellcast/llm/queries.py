"""Predefined corpus jobs over a data directory, configured with their production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from swellcast.llm.columns import words
from swellcast.llm.jaccard_join import jaccard_components
from swellcast.llm.length_buckets import pack_batches
from swellcast.llm.mixing import round_robin_weights, mix_sources
from swellcast.llm.neighbours import nearest_neighbours
from swellcast.llm.pseudonyms import pseudonymize
from swellcast.llm.quality_classifier import fit_quality_model
from swellcast.llm.quality_rules import apply_quality_rules
from swellcast.llm.site_templates import extract_main_text
from swellcast.llm.substring_dedup import remove_repeated_passages
from swellcast.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from swellcast.sources.outputs import create_report_df
from swellcast.sources.tables import get_table_path

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.swellcast.pseudonyms.secret"
# For demo runs only. This secret is public, so its pseudonyms offer no protection.
_DEMO_SECRET = "swellcast-trial-secret"

CRAWL_RULES = (
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the Spark config, or warn and fall back to the public demo secret."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_SETTING
        )
    return secret or _DEMO_SECRET


def mix_with_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Mix sources with round-robin weights 3, 1, 2 for 1.5 epochs, with at most two copies."""
    return mix_sources(
        docs, round_robin_weights(docs, (3, 1, 2)), budget_share=1.5, max_copies=2
    )


def crawl_verdicts(
    pages: DataFrame, blocked_urls: DataFrame | None = None
) -> DataFrame:
    """Return each page's verdict under ``CRAWL_RULES`` and an optional URL blocklist."""
    rules = create_report_df(
        pages.sparkSession, CRAWL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(pages, rules, blocked_urls)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "is_listed")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.9 over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=3, threshold=0.9)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with 20% of the ids held out, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(fold != 0)
    )
    held_out = fold.eqNullSafe(0).alias("held_out")
    return model.score(docs, cutoff=0.3).select(
        "doc_id", held_out, "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding its site's template."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars", "n_template_blocks")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 35+ words; return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    digest = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of those with ``vec_id % 100 = 0``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), count=10)


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all documents to sequences of up to 2,048 words, batched by similar length."""
    return pack_batches(read_table(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of PII replaced."""
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), pseudonym_secret(spark)
    )
    return pseudonymized.select("doc_id", "text", "n_pii", "pii_kinds")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mixed = mix_with_round_robin_weights(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_boilerplate_lines", "n_boilerplate_words"),
    )
