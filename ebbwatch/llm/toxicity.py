"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, :func:`infer_spans`
first derives weak token labels from them. A document's score aggregates the CRF marginals and is
calibrated so that a single toxic word does not flag a long document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm import texts
from ebbwatch.llm.crf import (
    STEM_LENGTHS,
    SpanTagger,
    Tokens,
    get_feature_indices,
    fit_tagger,
    minimise_lbfgs,
)
from ebbwatch.llm.frames import scratch_tables, materialise
from ebbwatch.llm.minhash import MinHash, sketches
from ebbwatch.operators.ordering import ensure_min_partitions

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_CHAIN_TOKENS = 16
_MAX_TRAINING_WORD_LENGTH = 64
_DEDUP_MINHASH = MinHash(shingle_words=3, hashes=32, bands=8, band_rows=4)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training. The limits do not apply to scoring.

    Training reads a uniform sample of at most ``documents`` labelled documents and splits them
    into short token chains. The CRF is fitted on at most ``chains_per_class`` chains with a span
    and as many without, weighted by inverse sampling rate. Both samples are seeded.

    A word or stem is a toxic cue if at least ``precision`` of its occurrences are in toxic documents and its
    log-likelihood ratio against the base rate is at least ``evidence``. The top ``most_cues`` are used to label tokens.
    """

    documents: int = 200_000
    chains_per_class: int = 15_000
    precision: float = 0.75
    evidence: float = 10.0
    most_cues: int = 100_000
    penalty: float = 0.1
    iterations: int = 100
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and logistic ``calibration`` coefficients: intercept, log toxic mass and log word count."""

    tagger: SpanTagger
    calibration: tuple[float, ...]


def train_on_document_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Other labels and null ids are ignored, and conflicting labels resolve to toxic. If there are no
    toxic documents or no toxic cues, the model scores everything 0.
    """
    valid_labels_df = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id")
    sampled_labels_df = (
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(config.documents)
    )
    sample_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .distinct()
    )
    with scratch_tables(docs.sparkSession):
        labelled_df = ensure_min_partitions(materialise(sample_df, "labelled"))
        return train_on_spans(
            infer_spans(_deduplicate_sample(labelled_df), config), config
        )


def infer_spans(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Given ``text`` and ``toxic``, add ``spans`` covering words that rarely occur outside toxic documents."""
    count_aggs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    occurrences_df = labelled_df.select("text", "toxic").mapInArrow(
        _count_word_occurrences, "word string, toxic long, clean long"
    )
    word_counts_df = materialise(
        occurrences_df.groupBy("word").agg(*count_aggs), "words"
    )
    n_toxic, n_clean = (n or 0 for n in word_counts_df.agg(*count_aggs).first())
    stems = (
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in STEM_LENGTHS
    )
    cues_df = (
        word_counts_df.select(
            "*", F.explode(F.array_compact(F.array("word", *stems))).alias("cue")
        )
        .groupBy("cue")
        .agg(*count_aggs)
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    llr = _log_likelihood_ratio(toxic, clean, (n_toxic + 0.5) / (n_toxic + n_clean + 1))
    cues_df = cues_df.filter(F.length("cue") <= _MAX_TRAINING_WORD_LENGTH)
    toxic_cues_df = cues_df.filter(
        (toxic >= config.precision * (toxic + clean)) & (llr >= config.evidence)
    )
    top_cues = (
        toxic_cues_df.orderBy(llr.desc(), "cue")
        .limit(config.most_cues)
        .toArrow()["cue"]
        .combine_chunks()
    )

    def find_cue_spans(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_spans(
                    tokens,
                    (
                        get_feature_indices(tokens.vocabulary, top_cues) < len(top_cues)
                    ).any(axis=0)[tokens.codes],
                )
                for tokens in _tokenise_in_batches(column)
            ]
        )

    return labelled_df.withColumn(
        "spans",
        F.arrow_udf(find_cue_spans, _SPANS_SCHEMA)(
            F.when(F.col("toxic") == 1, F.col("text"))
        ),
    )


def train_on_spans(
    annotated_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``text``, its 0/1 label ``toxic`` and its ``spans`` (``start`` and ``end`` in code points)."""
    annotated_df = materialise(
        annotated_df.select("text", "toxic", F.col("spans").cast(_SPANS_SCHEMA)),
        "annotated",
    )
    chains_df = annotated_df.mapInArrow(
        _split_into_chains, "words array<string>, tags array<boolean>"
    )
    sample_key = F.xxhash64(F.lit(config.seed), "words", "tags")
    chains_df = materialise(
        chains_df.select(
            "*", F.array_max("tags").cast("int").alias("toxic"), sample_key.alias("lot")
        ),
        "chains",
    )
    class_counts = dict(chains_df.groupBy("toxic").count().collect())
    clean_weight, toxic_weight = (
        max(1.0, class_counts.get(label, 0) / config.chains_per_class)
        for label in (0, 1)
    )
    weighted_df = chains_df.withColumn(
        "weight", F.when(F.col("toxic") == 1, toxic_weight).otherwise(clean_weight)
    )
    sample_df = weighted_df.filter(
        (F.col("lot") / 2.0**64 + 0.5) * F.col("weight") <= 1
    )
    clean_df, toxic_df = (
        sample_df.filter(F.col("toxic") == label)
        .orderBy("lot")
        .limit(config.chains_per_class)
        for label in (0, 1)
    )
    tagger = fit_tagger(
        clean_df.union(toxic_df).toArrow(), config.penalty, config.iterations
    )
    return ToxicityModel(tagger, _fit_calibration(annotated_df, tagger, config))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a document-level ``score`` for ``text``, ``predicted`` (1 if score >= ``threshold``) and the toxic ``spans``.

    Spans are runs of words whose marginal probability is at least ``threshold``. Text that is null
    or has no words scores 0, and identical texts and duplicate rows get the same score. Existing
    columns are preserved, except that output columns overwrite any with the same name.
    """
    tagged_df = docs.select(
        F.struct("*").alias("row"),
        _tag_text(docs.sparkSession, model.tagger, threshold),
    )
    margin = sum(
        weight * term for weight, term in zip(model.calibration, _score_terms())
    )
    score = F.when(F.col("found.mass") > 0, 1 / (1 + F.exp(-margin))).otherwise(0.0)
    row = (
        F.col("row")
        .withField("score", score)
        .withField("predicted", (score >= threshold).cast("int"))
    )
    return tagged_df.select(
        row.withField("spans", F.col("found.spans")).alias("row")
    ).select("row.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter out rows that :func:`with_toxicity` predicts to be toxic, leaving the columns unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("original"), "text")
    return (
        with_toxicity(wrapped_df, model, threshold)
        .filter("predicted = 0")
        .select("original.*")
    )


def _tag_text(spark: SparkSession, tagger: SpanTagger, threshold: float) -> Column:
    """Tag ``text``, returning a struct of ``words`` (word count), toxic ``mass`` (sum of squared marginals) and ``spans``."""
    broadcast_params = spark.sparkContext.broadcast(vars(tagger))

    def tag_batch(tokens: Tokens) -> pa.Array:
        marginals = SpanTagger(**broadcast_params.value).marginals(tokens)
        word_counts = np.diff(tokens.bounds)
        mass = np.bincount(tokens.holders(), marginals**2, len(word_counts)).astype(
            float
        )
        spans = _extract_spans(tokens, marginals >= threshold)
        return pa.StructArray.from_arrays(
            [word_counts, mass, spans], ["words", "mass", "spans"]
        )

    def tag_column(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [tag_batch(tokens) for tokens in _tokenise_in_batches(column)]
        )

    # Marked non-deterministic only so that a downstream filter on the score does not evaluate the UDF twice.
    tag_udf = F.arrow_udf(
        tag_column, f"struct<words: long, mass: double, spans: {_SPANS_SCHEMA}>"
    ).asNondeterministic()
    return tag_udf("text").alias("found")


def _score_terms() -> tuple[Column, ...]:
    return F.lit(1.0), F.log1p("found.mass"), F.log1p("found.words")


def _fit_calibration(
    annotated_df: DataFrame, tagger: SpanTagger, config: TrainingConfig
) -> tuple[float, ...]:
    sample_key = F.xxhash64(F.lit(config.seed), "text").alias("lot")
    tagged_df = annotated_df.select(
        "toxic", sample_key, _tag_text(annotated_df.sparkSession, tagger, 1.0)
    )
    features_df = materialise(
        tagged_df.select("toxic", "lot", F.array(*_score_terms()).alias("terms")),
        "masses",
    )
    sample = features_df.orderBy("lot").limit(config.documents).toArrow()
    features = (
        sample["terms"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_score_terms()))
    )
    labels = sample["toxic"].to_numpy()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ weights
        log_partition = np.logaddexp(0, margins)
        loss = (
            log_partition - labels * margins
        ).sum() + config.penalty / 2 * weights @ weights
        return (
            loss,
            (np.exp(margins - log_partition) - labels) @ features
            + config.penalty * weights,
        )

    return tuple(
        minimise_lbfgs(
            loss_and_gradient, np.zeros(features.shape[1]), config.iterations
        ).tolist()
    )


def _deduplicate_sample(labelled_df: DataFrame) -> DataFrame:
    """Drop near-duplicates from the bounded sample so that rare words in a heavily duplicated toxic text do not become cues."""
    bands_df = sketches(labelled_df, _DEDUP_MINHASH).select(
        "doc_id", F.explode("bands").alias("band")
    )
    min_id_counts_df = (
        bands_df.groupBy("band")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    canonical_ids_df = materialise(
        min_id_counts_df.filter(F.col("count") >= _DEDUP_MINHASH.bands).select(
            "doc_id"
        ),
        "originals",
    )
    return labelled_df.join(F.broadcast(canonical_ids_df), "doc_id", "semi")


def _log_likelihood_ratio(toxic: Column, clean: Column, base_rate: float) -> Column:
    def term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / ((toxic + clean) * rate))
        ).otherwise(0.0)

    return term(toxic, base_rate) + term(clean, 1 - base_rate)


def _tokenise_in_batches(column: pa.Array) -> Iterator[Tokens]:
    return (
        Tokens.of(column[batch_slice])
        for batch_slice in texts.iter_batch_slices(texts.sizes(column))
    )


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each word once per (document, next word) pair so that repeated lines do not inflate the counts."""
    for batch in texts.split_batches(batches, "text"):
        tokens = Tokens.of(batch["text"])
        vocab_size = max(len(tokens.vocabulary), 1)
        bigram_keys = np.sort(
            (tokens.holders() * vocab_size + np.roll(tokens.codes, -1)) * vocab_size
            + tokens.codes
        )
        bigram_keys = bigram_keys[np.diff(bigram_keys, prepend=-1) > 0]
        is_toxic = (
            batch["toxic"].to_numpy(zero_copy_only=False)[
                bigram_keys // (vocab_size * vocab_size)
            ]
            == 1
        )
        toxic, clean = (
            np.bincount(
                bigram_keys[mask] % vocab_size, minlength=len(tokens.vocabulary)
            )
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"word": tokens.vocabulary, "toxic": toxic, "clean": clean}
        )


def _split_into_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.split_batches(batches, "text"):
        tokens = Tokens.of(batch["text"])
        doc_indices, span_doc_indices = (
            tokens.holders(),
            pc.list_parent_indices(batch["spans"]).to_numpy(),
        )
        starts, ends = (
            np.sort(span_doc_indices << 32 | field.to_numpy())
            for field in batch["spans"].flatten().flatten()
        )
        n_spans_started = np.searchsorted(starts, doc_indices << 32 | tokens.ends)
        tags = n_spans_started > np.searchsorted(
            ends, doc_indices << 32 | tokens.starts, "right"
        )
        positions = np.arange(len(doc_indices)) - tokens.bounds[doc_indices]
        chain_offsets = np.append(
            np.flatnonzero(positions % _CHAIN_TOKENS == 0), len(positions)
        )
        words = pc.utf8_slice_codeunits(
            tokens.vocabulary, 0, _MAX_TRAINING_WORD_LENGTH
        ).take(tokens.codes)
        yield pa.record_batch(
            {
                "words": texts.to_list_array(words, chain_offsets),
                "tags": texts.to_list_array(tags, chain_offsets),
            }
        )


def _extract_spans(tokens: Tokens, span_mask: np.ndarray) -> pa.Array:
    run_starts, run_ends, offsets = texts.find_runs(span_mask, tokens.bounds)
    span_bounds = [
        tokens.starts[run_starts].astype(np.int32),
        tokens.ends[run_ends - 1].astype(np.int32),
    ]
    return texts.to_list_array(
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]), offsets
    )
