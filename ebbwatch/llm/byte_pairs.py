"""A byte-level BPE tokenizer vectorised over Arrow columns."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ebbwatch.llm import texts

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_LINE = 64
# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the positions where a space or line feed follows a visible character.

    No token spans these boundaries, and the text on each side is tokenized independently.
    Characters with lead byte C2 or E1 to E3 might be whitespace, so they never count as visible.
    """
    space_positions = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (
        data[np.maximum(space_positions - lag, 0)] for lag in (1, 2, 3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class BytePairCodec:
    """BPE codec that exactly matches the ``tokenizers`` library while encoding each distinct word once.

    The vocabulary, whose size is independent of the corpus, is broadcast, so executors do not need
    the tokenizer file. Each worker keeps a bounded word cache across tasks.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        _validate_byte_level_bpe(json.loads(config_json))
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_bytes = pa.array(_token_bytes(tokenizer), pa.large_binary())
        self.id_type = np.min_scalar_type(len(token_bytes) - 1)
        self._tokenizer, self._spellings, self._known = map(
            spark.sparkContext.broadcast, (tokenizer, token_bytes, {})
        )

    def sizes(self, ids: pa.Array) -> np.ndarray:
        """Return the decoded length of each token in bytes."""
        return texts.sizes(self._spellings.value)[ids.to_numpy()]

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text to token ids without adding special tokens; nulls are treated as empty."""
        data, offsets = texts.to_utf8_buffers(column)
        word_offsets = find_word_boundaries(data, offsets)
        words = texts.split_at_offsets(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return texts.to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens.

        Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.value
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes))
        )
        data, token_offsets = texts.to_utf8_buffers(token_bytes.take(masked_ids))
        offsets = token_offsets[
            texts.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        byte_strings = texts.split_at_offsets(data, offsets).to_numpy(False)
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def pack(self, ids: pa.ListArray) -> pa.Array:
        """Serialise each list of ids to bytes, using the smallest integer type that fits the vocabulary."""
        downcast = ids.values.to_numpy().astype(self.id_type)
        return texts.split_at_offsets(
            downcast.view(np.uint8), ids.offsets.to_numpy() * downcast.itemsize
        ).cast(pa.binary())

    def unpack(self, packed: pa.Array) -> pa.ListArray:
        """Deserialise the output of :meth:`pack` into lists of ids; nulls are treated as empty."""
        data, offsets = texts.to_utf8_buffers(packed)
        return texts.to_list_array(
            data.view(self.id_type).astype(np.int32), offsets // self.id_type.itemsize
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        cache = self._known.value
        cached_ids = pa.array(
            list(map(cache.get, words.to_numpy(False).tolist())), pa.binary()
        )
        uncached_words = words.filter(cached_ids.is_null())
        new_ids = self.pack(self._ask_library(uncached_words))
        if len(cache) < _MAX_CACHED_WORDS:
            is_short = texts.sizes(uncached_words) <= _MAX_CACHED_WORD_LENGTH
            cache.update(
                zip(
                    uncached_words.filter(is_short).to_numpy(False),
                    new_ids.filter(is_short).to_numpy(False),
                )
            )
        return self.unpack(
            pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)
        )

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words, batching those that meet at a word boundary into lines because per-word calls are slow."""
        # Each task has one core; the library would otherwise start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = texts.to_utf8_buffers(words)
        is_line_break = ~np.isin(
            offsets, find_word_boundaries(data, offsets[:0]), kind="table"
        )
        is_line_break[::_WORDS_PER_LINE] = True
        lines = (
            texts.split_at_offsets(data, offsets[is_line_break])
            .view(pa.large_string())
            .to_pylist()
        )
        encodings = self._tokenizer.value.encode_batch_fast(
            lines, add_special_tokens=False
        )
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.int32())
        ).values
        return texts.to_list_array(
            ids, np.searchsorted(texts.lengths_to_offsets(self.sizes(ids)), offsets)
        )


def _validate_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    splits_at_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    alters_text = (
        config["normalizer"] or model.get("dropout") or model.get("end_of_word_suffix")
    )
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if not splits_at_words or alters_text or spans_words:
        raise ValueError(
            "Only byte-level BPE tokenizers that split at words and leave the text as it is are supported"
        )


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    added_tokens = {
        idx: token.content.encode()
        for idx, token in tokenizer.get_added_tokens_decoder().items()
    }
    bpe_tokens = {
        idx: token for token, idx in vocabulary.items() if idx not in added_tokens
    }
    id_to_bytes = added_tokens | {
        idx: token.translate(byte_decoder).encode("latin-1")
        for idx, token in bpe_tokens.items()
    }
    return [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)]
