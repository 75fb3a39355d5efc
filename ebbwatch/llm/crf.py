"""A linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

With two tags, the log-probability of a tag sequence is, up to a constant, the sum of the feature
weights of the in-span tokens plus one transition weight for each adjacent pair of them. The
forward and backward messages then reduce to one scalar per token: the odds of being inside a span.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm import texts

STEM_LENGTHS = range(4, 9)

_MESSAGE_TOLERANCE = 1e-12
_MAX_LOG_ODDS = 100
_MIN_WEIGHT = 0.01
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class Tokens:
    """Tokenised texts: ``codes`` index a lower-cased ``vocabulary``, and ``bounds`` holds each text's token offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Tokens:
        """Tokenise on whitespace and common punctuation; starts and ends are code point offsets within each text."""
        data, offsets = texts.to_utf8_buffers(column)
        is_word_byte = (
            (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
        )
        # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
        symbol_idx = np.flatnonzero(data == 0xC2)
        punct_idx = np.flatnonzero((data | 1) == 0xE3)
        punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
        is_word_byte[
            np.concatenate(
                [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = False
        starts, ends, token_offsets = texts.find_runs(is_word_byte, offsets)
        encoded = texts.extract_byte_ranges(data, starts, ends).dictionary_encode()
        char_offsets = texts.lengths_to_offsets(data & 0xC0 != 0x80)
        text_starts = np.repeat(char_offsets[offsets[:-1]], np.diff(token_offsets))
        vocabulary = pc.utf8_lower(
            encoded.dictionary.cast(pa.large_string()).cast(pa.string())
        )
        starts = char_offsets[starts] - text_starts
        ends = char_offsets[ends] - text_starts
        return cls(vocabulary, encoded.indices.to_numpy(), token_offsets, starts, ends)

    def holders(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def features(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, suffixed with ``*``; null where a word is too short."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(pc.less(lengths, n), None, pc.utf8_slice_codeunits(words, 0, n))
        for n in STEM_LENGTHS
    )
    return pa.concat_arrays(
        [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]
    )


def get_feature_indices(words: pa.Array, feature_names: pa.Array) -> np.ndarray:
    """Return indices into ``feature_names``, one column per word; missing features map to ``len(feature_names)``."""
    indices = pc.index_in(features(words), feature_names).fill_null(len(feature_names))
    return indices.to_numpy().reshape(1 + len(STEM_LENGTHS), len(words))


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF. Features are stored by name, so an unknown word never collides with another's weight."""

    names: pa.Array
    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's probability of being inside a span, using the forward-backward algorithm."""
        word_scores = (
            np.append(self.weights, 0.0)[
                get_feature_indices(tokens.vocabulary, self.names)
            ].sum(axis=0)
            + self.bias
        )
        odds = _odds(word_scores)[tokens.codes]
        odds = (
            odds
            * _forward_messages(odds, tokens.bounds, self.transition)
            * _backward_messages(odds, tokens.bounds, self.transition)
        )
        return odds / (1 + odds)


def fit_tagger(sequences: pa.Table, penalty: float, iterations: int) -> SpanTagger:
    """Maximise the L2-penalised likelihood of sequences of ``words`` and boolean ``tags``, each with a ``weight``."""
    words = sequences["words"].combine_chunks()
    lengths = words.value_lengths().to_numpy()
    offsets = texts.lengths_to_offsets(lengths)
    encoded = words.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    feature_names = features(encoded.dictionary).drop_null().unique()
    feature_ids = get_feature_indices(encoded.dictionary, feature_names)
    tags = sequences["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    token_weights = np.repeat(sequences["weight"].to_numpy(), lengths)
    pair_weights = np.where(np.isin(np.arange(len(tags)), offsets), 0.0, token_weights)[
        1:
    ]
    observed_pairs = pair_weights[tags[1:] & tags[:-1]].sum()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias = params[0]
        transition = params[1]
        weights = params[2:]
        word_scores = np.append(weights, 0.0)[feature_ids].sum(axis=0) + bias
        odds = _odds(word_scores)[codes]
        filtered_odds = odds * _forward_messages(odds, offsets, transition)
        smoothed_odds = filtered_odds * _backward_messages(odds, offsets, transition)
        marginals = smoothed_odds / (1 + smoothed_odds)
        previous_odds = _odds(transition) * filtered_odds[:-1]
        expected_pairs = pair_weights @ (
            marginals[1:] * previous_odds / (1 + previous_odds)
        )
        word_grad = np.bincount(
            codes, token_weights * (marginals - tags), len(word_scores)
        )
        feature_grad = np.bincount(
            feature_ids.ravel(), np.tile(word_grad, len(feature_ids)), len(weights) + 1
        )[:-1]
        loss = (
            token_weights @ (np.log1p(filtered_odds) - tags * word_scores[codes])
            - transition * observed_pairs
        )
        gradient = np.concatenate(
            [[word_grad.sum(), expected_pairs - observed_pairs], feature_grad]
        )
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    if not tags.any():
        return SpanTagger(feature_names[:0], np.empty(0), -np.inf, 0.0)
    initial_params = np.zeros(len(feature_names) + 2)
    initial_params[0] = np.log(token_weights[tags].sum() / token_weights.sum())
    fitted = minimise_lbfgs(loss_and_gradient, initial_params, iterations)
    feature_mask = np.abs(fitted[2:]) >= _MIN_WEIGHT
    return SpanTagger(
        feature_names.filter(feature_mask),
        fitted[2:][feature_mask],
        float(fitted[0]),
        float(fitted[1]),
    )


def _odds(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(np.minimum(log_odds, _MAX_LOG_ODDS))


def _forward_messages(
    odds: np.ndarray, offsets: np.ndarray, transition: float
) -> np.ndarray:
    """Return the factor by which the preceding tokens in a sequence scale each token's odds.

    The recursion is vectorised over all tokens, then repeated wherever its input has changed.
    A token's influence decays geometrically, so this converges in a few steps for any sequence length.
    """
    has_previous = np.ones(len(odds) + 1, bool)
    has_previous[offsets] = False
    messages = np.ones(len(odds))
    stale = np.flatnonzero(has_previous)
    transition_odds = _odds(transition)
    while len(stale):
        previous_odds = odds[stale - 1] * messages[stale - 1]
        updated = (1 + transition_odds * previous_odds) / (1 + previous_odds)
        invalidated = (
            stale[np.abs(updated - messages[stale]) > _MESSAGE_TOLERANCE * updated] + 1
        )
        messages[stale] = updated
        stale = invalidated[has_previous[invalidated]]
    return messages


def _backward_messages(
    odds: np.ndarray, offsets: np.ndarray, transition: float
) -> np.ndarray:
    return _forward_messages(odds[::-1], len(odds) - offsets, transition)[::-1]


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using limited-memory BFGS with a backtracking line search."""
    (loss, gradient), history = loss_fn(params), []
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.abs(gradient).max(), 1.0)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        if -gradient @ direction <= 1e-7 * loss:
            break
        while (trial := loss_fn(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (direction, trial[1] - gradient),
        ]
        params, (loss, gradient) = params + direction, trial
    return params
