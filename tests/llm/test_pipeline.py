"""Tests that each pipeline stage drops exactly the expected rows and the rest are packed."""

from collections import Counter

import pytest

import corpus_pipeline
from plugtrace.llm.queries import TRAINING_TOKENIZER
from plugtrace.llm.tables import materialize_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_near_duplicate,
    junk,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("vocabulary")

BENCHMARK_ITEM = prose(5000, words=40)
CLEAN_ROWS = [
    (n, prose(n, 80 + n, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(["aa", "oo"] * 40)
]
CLEAN_ROWS += [(None, prose(90), None, None), (91, prose(91, words=20_000), "aa", "s0")]
REMOVED_ROWS_BY_STAGE = {
    "language_id": [
        (100, None, "aa", "s0"),
        (101, "", None, None),
        (102, prose(1, language="el"), None, "s0"),
    ],
    "quality": [(200 + n, junk(n), "aa", "s1") for n in range(45) if n % 3 < 2],
    "near_dedup": [
        CLEAN_ROWS[0],
        (300, CLEAN_ROWS[1][1], "oo", "s0"),
        (301, f"{CLEAN_ROWS[2][1]} Ba.", "aa", "s0"),
    ],
    "decontamination": [
        (400, f"{prose(400)}\n{BENCHMARK_ITEM}", "aa", "s2"),
        (
            401,
            f"{prose(401, words=960)}\n{make_near_duplicate(BENCHMARK_ITEM, every=9)}",
            "aa",
            "s2",
        ),
    ],
}


def write_snapshot(spark, data_dir, rows):
    labels = [(row[0], 1) for row in CLEAN_ROWS] + [
        (row[0], 0) for row in REMOVED_ROWS_BY_STAGE["quality"]
    ]
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [
        *CLEAN_ROWS,
        *(
            row
            for removed_rows in REMOVED_ROWS_BY_STAGE.values()
            for row in removed_rows
        ),
    ]
    documents_df = write_snapshot(spark, tmp_path, rows)
    expected = Counter(rows)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize_parquet(
            stage(spark, documents_df, str(tmp_path)), name
        )
        expected -= Counter(REMOVED_ROWS_BY_STAGE[name])
        assert filtered_df.dtypes == documents_df.dtypes
        assert Counter(row[:4] for row in filtered_df.collect()) == expected, name
        documents_df = filtered_df

    packed_lengths_df = (
        pack(spark, documents_df, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(packed_lengths_df.collect()) == {
        doc_id: len(reference_token_ids(TRAINING_TOKENIZER, text)) + 1
        for doc_id, text, *_ in CLEAN_ROWS
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_snapshot(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:2]])
def test_classifier_without_training_data_drops_all_rows(spark, tmp_path, stage):
    documents_df = write_snapshot(spark, tmp_path, [(7000, prose(1), None, None)])
    assert stage(spark, documents_df, str(tmp_path)).collect() == []
