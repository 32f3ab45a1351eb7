"""Tests for token record round trips and corruption detection."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from plugtrace.llm import records
from plugtrace.llm.queries import TRAINING_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)

TEXTS = [*EDGE_CASE_TEXTS, prose(0, words=30_000), *map(prose, range(1, 40))]
ROWS = [(7 * (20 - index), text) for index, text in enumerate(TEXTS)]


def token_ids_with_eos(text):
    return [*reference_token_ids(TRAINING_TOKENIZER, text), 1]


@pytest.fixture
def write(spark, vocabulary, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def write_dataset(rows, end_id=1):
        documents_df = spark.createDataFrame(rows, "doc_id long, text string")
        output_dir = str(tmp_path / "token set")
        records.write_records(
            with_conflicting_columns(documents_df), output_dir, vocabulary, end_id
        )
        return output_dir

    return write_dataset


def test_record_binary_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -5, 1, 2, 300, 1)
    expected = length + masked_crc(length) + payload + masked_crc(payload)
    assert records.frame(-5, np.array([300, 1], "<u2")) == expected


def test_detects_bit_flip_and_truncation_at_every_offset():
    record = records.frame(3, np.array([5, 6, 1], "<u2"))
    for offset in range(len(record)):
        flipped = (
            record[:offset] + bytes([record[offset] ^ 0x10]) + record[offset + 1 :]
        )
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(records.CorruptRecord):
                records.read_record(pa.BufferReader(corrupted))


def test_round_trip_in_id_order_across_files(spark, write, tmp_path):
    actual = sorted(records.scan_records(spark, write(ROWS)).collect())
    expected = [(doc_id, token_ids_with_eos(text)) for doc_id, text in sorted(ROWS)]
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == expected
    start_offsets = accumulate(
        (len(token_ids) for _, token_ids in expected[:-1]), initial=0
    )
    assert [row.start for row in actual] == list(start_offsets)

    files = sorted((tmp_path / "token set" / "records").iterdir())
    stream = pa.BufferReader(b"".join(file.read_bytes() for file in files))
    assert len(files) > 1
    assert [records.read_record(stream)[0] for _ in ROWS] == [
        row.doc_id for row in actual
    ]
    assert stream.read() == b""


def test_shuffled_reads_are_complete_and_deterministic_per_seed(spark, write):
    output_dir = write(ROWS)
    first_read, same_seed_read, other_seed_read = (
        records.read_shuffled(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert first_read == same_seed_read != other_seed_read
    assert {row.doc_id: unpack_token_ids(row.ids) for row in other_seed_read} == {
        doc_id: token_ids_with_eos(text) for doc_id, text in ROWS
    }


def test_preserves_records_with_null_and_duplicate_ids(spark, write):
    rows = [(2, "b"), (None, "nameless"), (2, "a"), (2, "b"), (0, None)]
    actual = records.scan_records(spark, write(rows)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [None, 0, 2, 2, 2]
    assert sorted(unpack_token_ids(row.ids) for row in actual) == sorted(
        token_ids_with_eos(text) for _, text in rows
    )


def test_supports_token_ids_wider_than_16_bits(spark, write):
    (row,) = records.scan_records(spark, write([(1, "a")], end_id=70_000)).collect()
    assert unpack_token_ids(row.ids) == [*token_ids_with_eos("a")[:-1], 70_000]


def test_scan_fails_on_truncated_file(spark, write, tmp_path):
    output_dir = write([(1, "one two")])
    (file,) = (tmp_path / "token set" / "records").iterdir()
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        records.scan_records(spark, output_dir).collect()


def test_empty_dataset_reads_as_empty_and_is_not_overwritten(spark, write):
    assert records.scan_records(spark, write([])).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write([(1, "a")])


def test_supports_custom_column_names(spark, vocabulary, tmp_path):
    df = table(spark, ["a b"]).toDF("number", "body")
    records.write_records(df, str(tmp_path), vocabulary, 1, "number", "body")
    assert records.read_index(spark, str(tmp_path)).first().n_tokens == 3
