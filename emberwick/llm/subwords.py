"""Batch tokenization with a ``tokenizers`` library tokenizer file, encoding each distinct word only once.

Common BPE tokenizers pre-tokenize by character class before applying merges, so a text can be split at certain
boundaries without changing its tokens. Texts are split into words at those boundaries and looked up in a
per-worker cache; the library only encodes cache misses. Other tokenizer types receive the texts unsplit.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from emberwick.functions.text import WHITE_SPACE
from emberwick.llm.texts import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    cache_per_worker,
    python_values,
)

# Pre-tokenizer for BPE with end-of-word markers: contractions, runs of letters, single digits and runs of symbols.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_MEMORY_BYTES = 64 * 2**20
_WORDS_PER_CALL = 2048
# End of the Latin, Greek and Cyrillic code point range. No two of these letters compose under normalization.
_ALPHABETS_END = 0x500


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in the environment variable TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def _get_pipeline_steps(part: dict | None, steps_key: str) -> list[dict]:
    return part.get(steps_key, [part]) if part else []


def _has_plain_added_tokens(config: dict) -> bool:
    """Return whether all added tokens are free of whitespace and match regardless of the surrounding text."""
    return not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(WHITE_SPACE)
        for token in config["added_tokens"]
    )


def is_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is lossless byte-level BPE with the standard split pattern."""
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        [
            (step["type"], step.get("use_regex"), step.get("add_prefix_space"))
            for step in pre_tokenizers
        ]
        == [("ByteLevel", True, False)]
        and config["normalizer"] is None
        and config["model"]["type"] == "BPE"
        and _has_plain_added_tokens(config)
    )


def _is_word_level(config: dict) -> bool:
    return (
        _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")[:1]
        == [_WORD_SPLIT]
        and all(
            step in _WORD_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and not any(token["normalized"] for token in config["added_tokens"])
        and _has_plain_added_tokens(config)
    )


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of byte pairs, flagging whether the tokenizer always splits before or between the bytes."""
    split_table = np.zeros((256, 256), np.uint8)
    added_tokens = [token["content"].encode() for token in config["added_tokens"]]
    start_bytes = np.setdiff1d(
        range(0x21, 0x100),
        [text[0] for text in [*map(str.encode, WHITE_SPACE), *added_tokens]],
    )
    split_table[ord(" "), start_bytes] = _CUT_BEFORE
    split_table[ord("\n"), start_bytes] = _CUT_BEFORE | _CUT_BETWEEN
    split_table[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = (
        _CUT_BETWEEN
    )
    for pair in chain.from_iterable(map(pairwise, added_tokens)):
        split_table[pair] = 0
    return split_table


@dataclass(frozen=True)
class TokenSpans:
    """Token spans for a batch of texts, as code point offsets into the concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray
    token_bounds: np.ndarray
    text_bounds: np.ndarray


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each common letter within a word, and a leading space, to its normalized and pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    by_code = {
        code: pre_tokenize(f"a{chr(code)}a")
        for code in range(_ALPHABETS_END)
        if chr(code).isalpha()
    }
    return {
        code: pieces[0][1:-1] for code, pieces in by_code.items() if len(pieces) == 1
    } | {0x20: pre_tokenize(" a")[0][:-1]}


class _EncodingCache:
    """Cache of words and the integer lists that ``encode`` returned for them, capped at 64 MB."""

    def __init__(self, encode: Callable[[pa.Array], list[list[int]]]):
        self._encode = encode
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], pa.list_(pa.int32()))

    def recall(self, words: pa.DictionaryArray) -> pa.ListArray:
        """Return the encoding of each word. Only cache misses are encoded, once per distinct word."""
        keys, results = self._words, self._results
        indices = np.full(len(words.dictionary) + 1, -1)
        indices[pc.index_in(keys, words.dictionary).fill_null(-1).to_numpy()] = (
            np.arange(len(keys))
        )
        if len(misses := np.flatnonzero(indices[:-1] < 0)):
            indices[misses], new_keys = len(keys) + np.arange(
                len(misses)
            ), words.dictionary.take(misses)
            batches = (
                self._encode(new_keys.slice(i, _WORDS_PER_CALL))
                for i in range(0, len(new_keys), _WORDS_PER_CALL)
            )
            new_results = [pa.array(batch, results.type) for batch in batches]
            keys, results = pa.concat_arrays([keys, new_keys]), pa.concat_arrays(
                [results, *new_results]
            )
        encodings = results.take(indices[:-1]).take(words.indices)
        # Frequent words tend to appear early, so evict the newest entries first.
        while keys.nbytes + results.nbytes > _MEMORY_BYTES:
            keys, results = keys[: len(keys) * 3 // 4], results[: len(keys) * 3 // 4]
        self._words, self._results = keys, results
        return encodings


class Encoder:
    """Caching encoder matching the library's output on whole texts, without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary = self.library.get_vocab()
        self.largest_id = max(vocabulary.values())

        is_splittable = is_byte_level(config) or _is_word_level(config)
        self._cuts = (
            _build_safe_split_table(config).T.ravel()
            if is_splittable
            else np.zeros(2**16, np.uint8)
        )
        self._spellings = _spellings(self.library) if is_splittable else {}
        letters = "".join(filter(str.isalpha, map(chr, self._spellings)))
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        self._token_sizes = None
        if is_byte_level(config):
            self._token_sizes = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            ).astype(np.int32)
            for token in config["added_tokens"]:
                self._token_sizes[token["id"]] = len(token["content"].encode())
        self._ids, self._offsets = _EncodingCache(self._ids_of), _EncodingCache(
            self._offsets_of
        )

    def _ids_of(self, words: pa.Array) -> list[list[int]]:
        """Encode words to token IDs. Plain-letter words are one pre-token, so they go directly to the model (5x faster)."""
        tokenize = self.library.model.tokenize
        translation_table = self._spellings
        encode = self.library.encode
        return [
            (
                [token.id for token in tokenize(word.translate(translation_table))]
                if self._is_plain(word)
                else encode(word, add_special_tokens=False).ids
            )
            for word in _decode_words(words)
        ]

    def _offsets_of(self, words: pa.Array) -> list[list[int]]:
        encodings = self.library.encode_batch(
            _decode_words(words), add_special_tokens=False
        )
        return [list(chain.from_iterable(encoding.offsets)) for encoding in encodings]

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split the texts at every safe boundary and return the words and the index of each text's first word."""
        data, offsets = flatten_to_bytes(texts)
        byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)
        split_flags = self._cuts[byte_pairs]
        # Ignore byte pairs that span two texts, since they do not indicate a split in either one.
        split_flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(byte_pairs)] = split_flags & _CUT_BEFORE
        is_boundary[1 : len(byte_pairs) + 1] |= split_flags >= _CUT_BETWEEN
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, or an empty list for a null text."""
        words, word_bounds = self._words(texts)
        token_ids = self._ids.recall(words)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_bounds), token_ids.values
        )

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Return each token's start and end offsets. A character split across tokens is included in each of their spans."""
        return (
            self._reported_spans(texts)
            if self._token_sizes is None
            else self._measured_spans(texts)
        )

    def _measured_spans(self, texts: pa.Array) -> TokenSpans:
        """Compute spans from token byte lengths, since byte-level tokens cover the text without gaps or overlaps."""
        (data, offsets), token_ids = flatten_to_bytes(texts), self.ids(texts)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
        byte_offsets = lengths_to_offsets(
            self._token_sizes[token_ids.values.to_numpy()]
        )
        starts = char_offsets[1:][byte_offsets[:-1]] - 1
        ends = char_offsets[byte_offsets[1:]]
        return TokenSpans(
            starts,
            ends,
            token_ids.offsets.to_numpy(),
            char_offsets[offsets].astype(np.int64),
        )

    def _reported_spans(self, texts: pa.Array) -> TokenSpans:
        words, word_bounds = self._words(texts)
        spans = self._offsets.recall(words)
        token_bounds = spans.offsets.to_numpy() // 2
        word_starts = lengths_to_offsets(
            pc.utf8_length(words.dictionary.view(pa.string()))
            .take(words.indices)
            .to_numpy()
        )
        starts, ends = spans.values.to_numpy().reshape(-1, 2).T + np.repeat(
            word_starts[:-1], np.diff(token_bounds)
        )
        return TokenSpans(
            starts, ends, token_bounds[word_bounds], word_starts[word_bounds]
        )


def _decode_words(words: pa.Array) -> list[str]:
    return python_values(words.view(pa.string()))


def broadcast_tokenizer[Tool](
    spark: SparkSession, tokenizer_path: str, build: type[Tool]
) -> Callable[[], Tool]:
    """Return a loader that tasks call to get ``build(tokenizer_json)``, constructed once per worker.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy. The broadcast
    size is independent of the data volume.
    """
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return cache_per_worker(build.__name__, lambda: build(tokenizer_json.value))
