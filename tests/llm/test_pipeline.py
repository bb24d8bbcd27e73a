"""Tests for each pipeline stage, using synthetic documents with injected defects, and for the end-to-end pipeline."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.compare import rows
from tests.llm.corpus import (
    edge_case_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.queries import read_table
from tillhouse.storage.scratch import materialize

*FILTERS, (_, MIX) = corpus_pipeline.STAGES


def test_each_stage_removes_only_its_target_documents(spark, corpus_dirs):
    sf_dir = corpus_dirs["ordinary"]
    benchmark_text = read_table(spark, sf_dir, "benchmark").first().text
    injected_rows = [
        (101, generate_text(1, 100).replace(" ", " | "), "web"),
        (102, f"{generate_text(2, 50)} 1d10t LOSER ѕcum {generate_text(3, 50)}", "web"),
        (
            103,
            generate_text("repeated", 80).replace(" ", "\n").title().replace("Ñ", "ñ"),
            "web",
        ),
        (104, f"{generate_text(4, 80)} {benchmark_text} {generate_text(5, 80)}", "web"),
        *((110 + i, generate_text(110 + i, 120), "web") for i in range(10)),
    ]
    conflicting_columns = (
        "kept",
        "failed",
        "is_toxic",
        "fingerprint",
        "n_hit",
        "size",
        "position",
        "positions",
    )
    docs, removed_ids = (
        materialize(
            with_conflicting_columns(
                documents(spark, edge_case_documents() + injected_rows),
                *conflicting_columns,
            )
        ),
        {},
    )
    for name, stage in FILTERS:
        filtered_df = materialize(stage(spark, docs, sf_dir))
        assert filtered_df.dtypes == docs.dtypes and rows(filtered_df) <= rows(docs)
        removed_ids[name], docs = (
            sorted(
                (row[0] for row in (rows(docs) - rows(filtered_df)).elements()), key=str
            ),
            filtered_df,
        )
    assert removed_ids == {
        "quality_rules": sorted([*range(10), 101, None], key=str),
        "toxicity": [102],
        "simhash_near_dedup": [103, 30],
        "benchmark_decontamination": [104],
    }
    ordered_rows = MIX(spark, docs, sf_dir).collect()
    assert {(row.doc_id, row.text) for row in ordered_rows} == set(
        rows(docs, "doc_id", "text")
    )
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )


@pytest.mark.parametrize(
    ("tables", "least_documents"), [("ordinary", 500), ("empty", 0)]
)
def test_pipeline_samples_each_text_at_most_twice_and_keeps_one_copy_on_disk(
    spark, corpus_dirs, tables, least_documents
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    ordered_rows = corpus_pipeline.run(spark, corpus_dirs[tables]).collect()
    remaining_schemas = (
        spark.read.parquet(str(path)).schema.simpleString()
        for path in set(checkpoint_dir.glob("*/*")) - existing_paths
    )
    assert sum("doc_id" in schema for schema in remaining_schemas) == 1
    assert len({(row.text, row.epoch) for row in ordered_rows}) == len(
        ordered_rows
    ) and all(row.epoch < 2 for row in ordered_rows)
    assert len({row.doc_id for row in ordered_rows}) >= least_documents
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
