"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import functions as F

from ebbwatch.operators.joins import local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's  two\n\n spaces\u00a0 \u2003 and  \u3000 WE'RE <|endoftext|> done  <|endoftext|>",
    "日本語のテキスト、空白なし。" * 40 + "🙂🙃",
    "\x00\x1f control \x85 bytes",
    "a" * 3_000,
]

# Internal and output column names used by operators, plus one name that requires quoting.
COLLIDING_COLUMN_NAMES = (
    "row",
    "key",
    "node",
    "size",
    "group",
    "holder",
    "page",
    "piece",
    "found",
    "content",
    "_range",
    "a.b",
)


def words(n, seed, vocab_size=5_000):
    """Generate ``n`` random words of a few syllables each."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=n)
    return [
        "".join(
            ("ba", "ke", "li", "mo", "nu", "ré", "so", "ti", "vu", "za")[int(d)]
            for d in str(i)
        )
        for i in word_ids
    ]


def generate_text(n, seed):
    return " ".join(words(n, seed))


def make_near_duplicate(text, n_edits, seed):
    """Return a near-duplicate of ``text`` with ``n_edits`` words replaced."""
    tokens, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def documents(spark, texts, ids=None):
    return local_table(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )


def with_colliding_columns(df, *extra_names):
    return df.withColumns(
        {name: F.lit("extra") for name in (*COLLIDING_COLUMN_NAMES, *extra_names)}
    )


def brute_force_components(n, has_edge):
    """Label the connected components of ``range(n)`` by checking every pair of nodes."""
    labels = list(range(n))
    for a in range(n):
        for b in range(a):
            if labels[a] != labels[b] and has_edge(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels
