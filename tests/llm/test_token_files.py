"""Tests for lossless round trips and random access in token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.token_files import (
    TokenFileLayout,
    SequenceReader,
    read_documents,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import settings

SMALL_LAYOUT = TokenFileLayout(sequence_length=32, batch_rows=4, tokens_per_file=500)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ends with the end id's own token!",
    *(generate_text(40, seed) for seed in range(60)),
    generate_text(20_000, 1),
]
ROWS = [*enumerate(TEXTS, -3), (1_000, "twice"), (1_000, "twice"), (None, "without id")]


@pytest.fixture(scope="module")
def folder(spark, tokenizer_file, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    doc_ids, texts = zip(*reversed(ROWS))
    small_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with settings(spark, small_task_conf):
        write_token_files(
            with_colliding_columns(documents(spark, texts, doc_ids), "tie"),
            str(output_dir),
            tokenizer_file,
            SMALL_LAYOUT,
        )
    return output_dir


def test_documents_round_trip_in_doc_id_order(spark, folder, plain_ids):
    expected = [[*plain_ids(text), 0] for _, text in ROWS]
    actual = read_documents(spark, str(folder)).orderBy("start").collect()
    assert len(list(folder.glob("*.arrows"))) > 8
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in ROWS]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )


def test_sequences_are_fixed_length_zero_copy_views_with_padding_masks(
    folder, plain_ids
):
    reader = SequenceReader(str(folder))
    allocated_before = pa.total_allocated_bytes()
    sequences = [reader[index] for index in reversed(range(len(reader)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.flags.owndata) for ids, mask in sequences} == {
        (32, 32, False)
    }
    unpadded_ids = np.concatenate(
        [ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in sequences]
    )
    assert unpadded_ids.tolist() == [
        token for _, text in ROWS for token in (*plain_ids(text), 0)
    ]
    with pytest.raises(IndexError):
        reader[len(reader)]


def test_ignores_files_from_uncommitted_attempts(spark, folder):
    # Simulate a partial file left by a task that failed mid-write.
    (folder / "tokens-leftover.arrows").write_bytes(b"cut off")
    assert read_documents(spark, str(folder)).count() == len(ROWS)


def test_write_fails_if_output_already_exists(spark, folder, tokenizer_file):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["more"]), str(folder), tokenizer_file)


def test_directory_with_special_characters_resolves_by_uri_and_relative_path(
    spark, tokenizer_file, plain_ids, tmp_path, monkeypatch
):
    output_dir = tmp_path / "run #1"
    write_token_files(
        documents(spark, ["some words"]),
        f"file:{output_dir}",
        tokenizer_file,
        SMALL_LAYOUT,
    )
    assert read_documents(spark, str(output_dir)).first().n_tokens == 3
    monkeypatch.chdir(tmp_path)
    for path in (output_dir.name, output_dir.as_uri()):
        assert SequenceReader(path)[0][0][:2].tolist() == plain_ids("some words")


def test_empty_input_writes_no_token_files(spark, tokenizer_file, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_file).count()
        == 0
    )
    assert (
        read_documents(spark, str(tmp_path)).count()
        == len(SequenceReader(str(tmp_path)))
        == 0
    )
