"""Tests for winnowing against a brute-force sliding window search, and for its match guarantee."""

import tracemalloc

import numpy as np
from hypothesis import given, settings, strategies as st

from ebbwatch.llm.texts import rolling_hashes, mix_hashes
from ebbwatch.llm.winnowing import (
    WinnowingConfig,
    digest,
    fingerprint,
    jaccard_similarity,
    find_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)

TEXT_STRATEGY = st.text("ab🙂", max_size=80)
SIZE_STRATEGY = st.integers(1, 9)


@settings(deadline=None)
@given(TEXT_STRATEGY, SIZE_STRATEGY, SIZE_STRATEGY)
def test_selects_rightmost_minimum_hash_in_each_window(text, ngram_size, window_size):
    ngrams = [
        text[i : i + ngram_size]
        for i in range(max(len(text) - ngram_size + 1, min(len(text), 1)))
    ]
    hashes = [
        mix_hashes(
            rolling_hashes(np.array([ord(c) + 1 for c in ngram], np.uint64), len(ngram))
        )[0]
        for ngram in ngrams
    ]
    windows = [
        range(len(ngrams))[i : i + window_size]
        for i in range(max(len(ngrams) - window_size + 1, min(len(ngrams), 1)))
    ]
    expected_positions = sorted(
        {min(window, key=lambda i: (hashes[i], -i)) for window in windows}
    )
    selected_hashes, positions = WinnowingConfig(ngram_size, window_size).select(text)
    assert positions.tolist() == expected_positions
    assert selected_hashes.tolist() == [hashes[i] for i in expected_positions]


@settings(deadline=None)
@given(
    st.text("abc", min_size=12, max_size=12),
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    TEXT_STRATEGY,
)
def test_shared_passage_at_guarantee_threshold_matches_at_same_offset(
    passage, first_prefix, second_prefix, first_suffix
):
    def get_passage_fingerprints(prefix, suffix):
        hashes, positions = WinnowingConfig(5, 8).select(prefix + passage + suffix)
        return {
            (hash_value, offset)
            for hash_value, offset in zip(hashes, positions - len(prefix))
            if 0 <= offset < 8
        }

    assert get_passage_fingerprints(
        first_prefix, first_suffix
    ) & get_passage_fingerprints(second_prefix, "")


def test_passage_covering_half_of_longer_text_matches_at_every_length():
    config = WinnowingConfig(share=0.5)
    for length in range(1, 140):
        # The synthetic text has no repeated code points, so only the passage can match.
        text = "".join(chr(0x4E00 + i) for i in range(length))
        half_length = max(1, length // 2)
        hashes = set(config.select(text)[0])
        for start in range(length - half_length + 1):
            passage = text[start : start + half_length]
            assert hashes & set(config.select(passage)[0])
            assert hashes & set(config.select(passage.center(length))[0])


@settings(deadline=None)
@given(TEXT_STRATEGY, SIZE_STRATEGY, SIZE_STRATEGY)
def test_share_option_keeps_base_hashes_and_only_affects_short_texts(
    text, ngram_size, window_size
):
    without_share, with_share = (
        set(zip(*WinnowingConfig(ngram_size, window_size, share).select(text)))
        for share in (None, 0.5)
    )
    assert without_share <= with_share
    assert without_share == with_share or len(text) < 2 * (ngram_size + window_size - 1)


def test_memory_does_not_scale_with_window_size_when_all_hashes_tie():
    text = "a" * 200_000
    tracemalloc.start()
    _, positions = WinnowingConfig(16, 100).select(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert positions.tolist() == list(range(99, len(text) - 15))
    assert peak_bytes < 100 * len(text)


def test_fingerprints_and_jaccard_similarity_on_edge_case_texts(spark):
    long_text = generate_text(50_000, 1)
    texts = [
        long_text,
        long_text,
        long_text[: len(long_text) // 2],
        generate_text(50_000, 2),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).withColumn(
        "first", documents(spark, [long_text]).select("text").scalar()
    )
    fingerprints_df = docs.select(
        fingerprint("text").alias("own"), fingerprint("first").alias("first")
    )
    result_df = fingerprints_df.select(
        "own.hashes",
        digest(fingerprints_df.own),
        jaccard_similarity(fingerprints_df.own, fingerprints_df.own),
        jaccard_similarity(fingerprints_df.own, fingerprints_df["first"]),
    )
    hashes, digests, self_similarity, similarity_to_first = zip(*result_df.collect())
    assert [len(doc_hashes) for doc_hashes in hashes[4:8]] == [0, 0, 1, 1]
    assert len(set(digests)) == len(texts) - 2
    assert set(self_similarity) == {1}
    assert (
        similarity_to_first[1] == 1
        and 0.48 < similarity_to_first[2] < 0.52
        and max(similarity_to_first[3:]) < 0.01
    )


def test_repeated_passages_reference_first_occurrence(spark):
    passage = generate_text(30, 0)
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(5, -n)}" for n in (3, 10, 20)
    ] + [generate_text(40, 9), None, passage]
    docs = with_colliding_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, None]), "hash"
    )
    matches = find_repeated_passages(docs.union(docs)).collect()
    assert len(set(matches)) == len(matches)
    assert {(row.doc_id, row.source_id) for row in matches} == {(1, 0), (2, 0)}
    assert all(
        texts[row.doc_id][row.position :][:16] == texts[0][row.source_position :][:16]
        for row in matches
    )
    assert find_repeated_passages(documents(spark, [])).collect() == []
