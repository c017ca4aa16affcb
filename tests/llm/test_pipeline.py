"""Tests for the corpus pipeline stages, run in order. The injected insults and email addresses are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from shelfwise.llm.pieces import Tokenizer
from shelfwise.storage import materialize
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.llm import made_up


def test_each_stage_filters_or_transforms_expected_documents(spark, sample_dir):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("the of and to in is that it for as".split(), k=300))
        for _ in range(4)
    ]
    benchmark_text = brute_force.table(sample_dir, "benchmark")[0]["text"]
    retained_texts = {1: texts[0], 2: None, 3: "", 4: f"{texts[1]} jo@mail.example.com"}
    dropped_by_stage = {
        "toxicity": {10: f"{texts[2]} stupid idiot, worthless moron"},
        "near_duplicates": {11: texts[0], 12: f"{texts[0]} more"},
        "decontamination": {13: f"{texts[3]} {benchmark_text}"},
    }
    rows = [
        *retained_texts.items(),
        (1, texts[0]),
        *(row for dropped in dropped_by_stage.values() for row in dropped.items()),
    ]
    docs = made_up.documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_docs.dtypes
        assert {row[0] for row in collect_rows(input_docs)} - {
            row[0] for row in collect_rows(docs)
        } == set(dropped_by_stage.get(name, ()))

    retained_texts[4] = f"{texts[1]} [EMAIL]"
    lengths = [
        (doc_id, None if text is None else len(text))
        for doc_id, text in retained_texts.items()
    ]
    assert_same_rows(docs.select("doc_id", "n_chars"), lengths)
    decoded = Tokenizer(spark).decode(
        corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    )
    assert_same_rows(
        decoded, [(doc_id, text or "") for doc_id, text in retained_texts.items()]
    )


def test_empty_tables_produce_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pa.Table.from_pylist([], pq.read_schema(os.path.join(sample_dir, name))),
            tmp_path / name,
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
