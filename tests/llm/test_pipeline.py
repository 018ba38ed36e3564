"""End-to-end tests that run the corpus pipeline stages in order."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from swellcast.runtime import materialize
from tests.llm.texts import DOCUMENT_SCHEMA, make_random_text

SCHEMA = DOCUMENT_SCHEMA.append(pa.field("n_chars", pa.int64()))
CONFLICTING_COLUMNS = ("kept", "size", "copies", "n_pii", "key", "bucket")
# Synthetic test value, not a real card number.
CARD_NUMBER = "4111 1111 1111 1111"


def write_documents(directory, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    pq.write_table(table, directory / "documents.parquet")
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: make_random_text(n, 200 + n) for n in range(8)}
    rows = [
        *((n, f"{text}\nAll rights reserved", "a") for n, text in clean_texts.items()),
        *((10, clean_texts[0], "b"), (11, f"{clean_texts[1]} and more", "b")),
        *[(12, f"{make_random_text(12, 5_000)} {CARD_NUMBER}", None)] * 2,
        *(
            (13, "too short", "b"),
            (14, "again and " * 60, "b"),
            (15, None, None),
            (16, "", "b"),
        ),
        (None, make_random_text(17, 60), "b"),
    ]
    input_dir = write_documents(tmp_path, rows)
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, input_dir), name)
        stage_outputs.append(docs.collect())
    filtered, deduplicated, pseudonymized, mixed, packed = stage_outputs

    for row in filtered + deduplicated + pseudonymized + mixed:
        assert list(row.asDict()) == columns and row.n_chars == len(row.text)
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean_texts, 10, 11, 12, 12, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*clean_texts, 12, None]
    )
    texts = {row.doc_id: row.text for row in pseudonymized}
    assert (
        all(texts[n] == text for n, text in clean_texts.items())
        and CARD_NUMBER not in texts[12]
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert copy_counts == Counter([*clean_texts, None] * 2 + [12])
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts
    assert sum(row.n_tokens for row in packed) == sum(
        len(row.text.split()) for row in mixed
    )


def test_cli_writes_no_batches_for_empty_corpus(spark, tmp_path, monkeypatch):
    output_path = f"{tmp_path}/batches"
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", write_documents(tmp_path, []), output_path]
    )
    corpus_pipeline.main()
    assert spark.read.parquet(output_path).select("batch_id", "text").collect() == []
