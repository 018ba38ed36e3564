"""From raw documents to training batches: filter, deduplicate, pseudonymize, mix and pack."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from swellcast.llm import queries
from swellcast.llm.columns import temp_column_name
from swellcast.llm.jaccard_join import drop_near_duplicates
from swellcast.llm.length_buckets import pack_batches
from swellcast.llm.mixing import explode_copies
from swellcast.llm.pseudonyms import pseudonymize
from swellcast.llm.quality_rules import apply_quality_rules
from swellcast.runtime import build_session, materialize
from swellcast.sources.outputs import write_parquet

_ORIGINAL_ROW_COLUMN = temp_column_name()


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, short, repetitive and boilerplate-heavy texts."""
    return _restore_original_rows(
        apply_quality_rules(_pack_original_row(docs)).filter("kept")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null texts stay null."""
    return _restore_original_rows(
        pseudonymize(_pack_original_row(docs), queries.pseudonym_secret(spark))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by the mixture weights, emitting zero, one or two copies of each."""
    mixed_df = explode_copies(
        queries.mix_with_round_robin_weights(_pack_original_row(docs))
    )
    return mixed_df.select(f"{_ORIGINAL_ROW_COLUMN}.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split texts into sequences and batch them by length. Empty texts are not batched."""
    return pack_batches(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("pseudonyms", hide_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, materializing each stage's output.

    Every stage accepts an empty table, and all but the last pass extra columns through unchanged.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and save the full row in a struct that outputs cannot replace."""
    return docs.select(
        "doc_id", "text", "source", struct("*").alias(_ORIGINAL_ROW_COLUMN)
    )


def _restore_original_rows(df: DataFrame) -> DataFrame:
    """Unpack the original rows with updated ``text`` and ``n_chars`` values."""
    text_length = length("text").cast("long")
    updated_row = (
        col(_ORIGINAL_ROW_COLUMN)
        .withField("text", col("text"))
        .withField("n_chars", text_length)
    )
    return df.select(updated_row.alias(_ORIGINAL_ROW_COLUMN)).select(
        f"{_ORIGINAL_ROW_COLUMN}.*"
    )


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with the Parquet table documents.parquet"
    )
    parser.add_argument(
        "output", help="where to write the Parquet table of batched sequences"
    )
    options = parser.parse_args()
    write_parquet(
        run(build_session("corpus-pipeline"), options.data_dir), options.output
    )


if __name__ == "__main__":
    main()
