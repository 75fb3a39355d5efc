"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.components import connected_components
from ebbwatch.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from ebbwatch.operators.joins import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    brute_force_components,
    with_colliding_columns,
    words,
)


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def test_groups_match_brute_force_when_buckets_span_many_blocks(spark):
    base_text = generate_text(200, 1)
    passage = generate_text(150, 2)
    word_stream = words(700, 3)
    exactly_at_threshold = [" ".join(f"w{i}" for i in range(n)) for n in (13, 11)]
    just_below_threshold = [" ".join(f"v{i}" for i in range(n)) for n in (103, 82)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_near_duplicate(base_text, 1 + seed % 7, seed) for seed in range(120)),
        *(f"{passage} {generate_text(30, seed)}" for seed in range(10, 50)),
        *(" ".join(word_stream[start : start + 200]) for start in range(0, 500, 15)),
        *exactly_at_threshold,
        *just_below_threshold,
        "ONE",
        "É",
        "é",
        generate_text(30_000, 4),
        make_near_duplicate(generate_text(30_000, 4), 100, 5),
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text, 4) for text in texts]
    expected = brute_force_components(
        len(shingle_sets),
        lambda a, b: shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b]),
    )
    docs = with_colliding_columns(documents(spark, texts), "kept", "component_id")
    actual = near_duplicate_groups(
        docs, MinHash(shingle_words=4, block_rows=16)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, len(shingle_sets[i]), expected[i], expected[i] == i)
        for i in range(len(shingle_sets))
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(100, 1)
    text_b = generate_text(100, 2)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, make_near_duplicate(text_a, 1, 0)),
        (None, text_a),
        (7, text_b),
        (8, text_b),
        (9, None),
        (10, None),
        (11, ""),
    ]
    docs = with_colliding_columns(
        local_table(spark, rows, "doc_id long, text string"), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        [(5, text_a), (None, text_a), (7, text_b), (9, None), (10, None), (11, "")],
        key=str,
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_b_bit_jaccard_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(shingle_words=1, hashes=8_192, bits=bits)
    texts = [
        " ".join(f"w{i}" for i in range(shift, shift + 300))
        for shift in (0, 0, 33, 100, 300)
    ]
    signatures = minhash.signatures(
        minhash.minima(minhash.shingle_sets(pa.array(texts)))
    )
    assert signatures.shape == (5, 8_192 * bits // 64)
    np.testing.assert_allclose(
        minhash.estimate(signatures[1:], signatures[0]),
        [1, 267 / 333, 0.5, 0],
        atol=0.04,
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
    ]
    component_by_node = dict(
        connected_components(
            local_table(spark, edges, "node long, other long")
        ).collect()
    )
    assert component_by_node == dict.fromkeys(path, 0) | dict.fromkeys(
        [500, *range(200, 300)], 200
    )
