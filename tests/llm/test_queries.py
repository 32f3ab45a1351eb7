"""Tests for the built-in jobs on the sample corpus."""

import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from plugtrace.llm import queries
from tests.llm.corpus import reference_token_ids, plain_words


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def documents(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def ids(documents):
    return {
        doc["doc_id"]: reference_token_ids(queries.TRAINING_TOKENIZER, doc["text"])
        for doc in documents
    }


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_token_records(spark, folder, ids):
    expected, start = [], 0
    for doc_id, token_ids in ids.items():
        expected.append((doc_id, start, len(token_ids) + 1, checksum([*token_ids, 1])))
        start += len(token_ids) + 1
    assert sorted(queries.token_records(spark, folder).collect()) == expected


def test_token_counts(spark, folder, documents):
    counts = [
        len(reference_token_ids(queries.COUNTING_TOKENIZER, doc["text"]))
        for doc in documents
    ]
    assert sorted(queries.token_counts(spark, folder).collect()) == [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 512)
        for doc, count in zip(documents, counts)
    ]


def test_packed_pieces(spark, folder, ids):
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = [*ids[piece.doc_id], 2][piece.start : piece.start + piece.length]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == checksum(token_ids)
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids.items()
    }
    assert set(list(sequence_lengths.values())[:-1]) == {4096}


def test_rendezvous_shards(spark, folder, documents):
    actual = sorted(queries.rendezvous_shards(spark, folder).collect())
    encoded_texts = [doc["text"].encode() for doc in documents]
    assert [row[1:4] for row in actual] == [
        (len(raw) + 1, zlib.crc32(raw), "key") for raw in encoded_texts
    ]
    assert {row.shard for row in actual} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in actual)


def test_benchmark_contamination(spark, folder, documents):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(plain_words(item)) for item in items]
    texts = [" ".join(plain_words(doc["text"])) for doc in documents]
    actual = sorted(queries.benchmark_contamination(spark, folder).collect())
    assert [row.contaminated for row in actual] == [
        any(item in text for item in items) for text in texts
    ]


def test_language_predictions(spark, folder, documents):
    predictions = sorted(queries.language_predictions(spark, folder).collect())
    assert [row.held_out for row in predictions] == [
        assign_fold(row.doc_id, 3) == 1 for row in predictions
    ]
    is_correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(predictions, documents)
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98


def test_quality_scores(spark, folder):
    predictions_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, folder).collect()
    }
    assert all(
        row.held_out == (assign_fold(doc_id, 4) == 2)
        for doc_id, row in predictions_by_id.items()
    )
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    pairs = [(predictions_by_id[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean([row.predicted == quality for row, quality in pairs if row.held_out])
        >= 0.95
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_neighbours, queries.BENCHMARK_NEIGHBOURS_SQL),
        (queries.repeat_free_texts, queries.PASSAGE_DEDUP_SQL),
    ],
    ids=["benchmark_neighbours", "repeat_free_texts"],
)
def test_job_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = conn.sql(statement).to_arrow_table()
    actual = query(spark, folder).toArrow()
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.column_names]
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )
