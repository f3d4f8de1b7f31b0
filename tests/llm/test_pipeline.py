"""End-to-end tests that the packed sequences reflect the output of each pipeline stage."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.brute_force import edited, generate_text
from tests.llm.conftest import SCHEMA


def test_pipeline_filters_deduplicates_mixes_and_packs_documents(
    spark, table, tmp_path
):
    rng = random.Random(14)
    clean_rows = [(generate_text(rng, 100), source) for source in "a" * 20 + "b" * 10]
    rejected_texts = [
        "too short",
        None,
        generate_text(rng, 100).replace(" ", " ### "),
        clean_rows[0][0].replace(" ", "  "),
    ]
    rejected_texts.append(edited(rng, clean_rows[1][0], 1))
    rows = clean_rows + [(text, "b") for text in rejected_texts]
    docs = table(
        SCHEMA,
        *((doc_id, text, "en", source) for doc_id, (text, source) in enumerate(rows))
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({(row.sequence_id, row.doc_id, row.start) for row in pieces}) == len(
        pieces
    )
    copy_counts = Counter(row.doc_id for row in pieces if row.start == 0)
    # The 3,000-word mix is 1/3 source a and 2/3 source b, so a is downsampled by half and b is upsampled 2x.
    assert {
        doc_id: count for doc_id, count in copy_counts.items() if doc_id >= 20
    } == dict.fromkeys(range(20, 30), 2)
    assert [count for doc_id, count in copy_counts.items() if doc_id < 20] == [1] * 10


def test_pipeline_handles_empty_input(spark, table, tmp_path):
    table(SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
