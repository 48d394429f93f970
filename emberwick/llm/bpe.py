"""Byte-level BPE encoding and decoding, with long texts encoded in parallel and merged exactly.

A long text is recursively bisected into short leaves, regardless of token boundaries, and the leaves are encoded
across the cluster. Their tokens are then merged bottom-up in a binary tree. A split only affects nearby tokens, so a
window around each boundary is re-encoded, doubling in size until its ends match the existing tokens on both sides.

This match guarantees correctness: the pre-tokenizer regex inspects only a few characters around each position, and
within a pre-token, a token sequence is the BPE encoding if and only if each adjacent pair encodes its own bytes that way.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwick.functions.columns import named
from emberwick.llm.columns import valid_utf8_text
from emberwick.llm.subwords import Encoder, is_byte_level, broadcast_tokenizer
from emberwick.llm.texts import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    python_values,
    rebatch_by_text_size,
    with_arrow_columns,
)

LEAF_BYTES = 2**14

# Initial window size, in tokens on each side of a boundary. Half the window must be longer than any special token.
_INITIAL_WINDOW_SIZE = 32
_DECODE_BATCH_SIZE = 2**20


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes.

    Printable Latin-1 bytes represent themselves; the rest are assigned code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


class Decoder:
    """Decoder that maps the token ids of a byte-level tokenizer to their bytes."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in config["model"]["vocab"].items()
        }
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes |= special_tokens
        self.longest_special = max(map(len, special_tokens.values()), default=0)
        self.token_bytes = [
            id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)
        ]
        self._table = pa.array([*self.token_bytes, b""], pa.binary())

    def texts(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        data, offsets = flatten_to_bytes(
            self._table.take(np.minimum(ids, len(self.token_bytes)))
        )
        raw_texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        try:
            return raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in python_values(raw_texts)]
            )


class Joiner(Encoder):
    """An encoder that can also merge the encodings of adjacent text chunks."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.decoder = Decoder(tokenizer_json)
        self._bytes = self.decoder.token_bytes
        self._first_window = max(
            _INITIAL_WINDOW_SIZE, 2 * self.decoder.longest_special + 6
        )

    def _splits_character(self, token_id: int) -> bool:
        return self._bytes[token_id][0] & 0xC0 == 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two separately encoded texts into the encoding of their concatenation."""
        window_size = self._first_window
        while True:
            start, end, margin = (
                max(len(left) - window_size, 0),
                min(window_size, len(right)),
                window_size // 2,
            )
            while start > 0 and self._splits_character(left[start]):
                start -= 1
            while end < len(right) and self._splits_character(right[end]):
                end += 1
            text = b"".join(
                [
                    self._bytes[token]
                    for token in left[start:].tolist() + right[:end].tolist()
                ]
            ).decode()
            window = np.array(
                self.library.encode(text, add_special_tokens=False).ids, np.int32
            )
            left_matches = start == 0 or np.array_equal(
                window[:margin], left[start : start + margin]
            )
            right_matches = end == len(right) or np.array_equal(
                window[-margin:], right[end - margin : end]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[end:]])
            window_size *= 2

    def concatenate(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Recursively merge the token ids of consecutive chunks into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self.join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )


def bisect_text(text: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively bisect text at UTF-8 character boundaries until no chunk exceeds ``leaf_bytes``."""
    middle = len(text) // 2
    while middle and text[middle] & 0xC0 == 0x80:
        middle -= 1
    if len(text) <= leaf_bytes or not middle:
        return [text]
    return bisect_text(text[:middle], leaf_bytes) + bisect_text(
        text[middle:], leaf_bytes
    )


def _require_byte_level(tokenizer_path: str) -> None:
    if not is_byte_level(json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))):
        raise ValueError(
            f"{tokenizer_path} is not byte-level BPE without a normalizer or a prefix space"
        )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_bytes: int = LEAF_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, matching the ``tokenizers`` library's encoding of the full text.

    No special tokens are added, but any that appear in the text are recognized. Only texts longer than ``leaf_bytes``
    are shuffled. Null and empty texts produce no token ids, duplicate rows are preserved, and other columns are
    ignored. If ``decoded`` is true, the same tasks also add the output of :func:`decode`, which avoids a second Python
    worker per task. Empty input produces no rows.
    """
    _require_byte_level(tokenizer_path)
    get_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_path, Joiner)
    texts_df = docs.select("doc_id", valid_utf8_text().alias("text"))

    def build_schema(columns_ddl: str) -> StructType:
        return StructType(
            [texts_df.schema["doc_id"], *StructType.fromDDL(columns_ddl)]
        ).toNullable()

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield batch.drop_columns("text").append_column(
                "token_ids", get_encoder().ids(batch["text"])
            )

    def maybe_decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        return (
            batch.append_column(
                "decoded", get_encoder().decoder.texts(batch["token_ids"])
            )
            if decoded
            else batch
        )

    def split_into_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            doc_leaves = [
                bisect_text(text, leaf_bytes)
                for text in python_values(batch["text"].cast(pa.binary()))
            ]
            doc_keys = batch.drop_columns("text").take(
                np.repeat(np.arange(len(doc_leaves)), list(map(len, doc_leaves)))
            )
            leaf_indices = pa.array(
                [i for leaves in doc_leaves for i in range(len(leaves))], pa.int32()
            )
            leaves = pa.array(
                [leaf for leaves in doc_leaves for leaf in leaves], pa.binary()
            )
            yield doc_keys.append_column("leaf", leaf_indices).append_column(
                "text", leaves
            )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        _, unique_indices = np.unique(leaves["leaf"].to_numpy(), return_index=True)
        ids = get_encoder().concatenate(
            [leaves["token_ids"][i].values.to_numpy() for i in unique_indices.tolist()]
        )
        merged = {
            "doc_id": leaves["doc_id"].combine_chunks()[:1],
            "token_ids": pa.array([ids], pa.list_(pa.int32())),
        }
        return pa.Table.from_batches(
            [maybe_decode(pa.record_batch(merged))]
            * (len(leaves) // len(unique_indices))
        )

    is_long = F.octet_length("text") > leaf_bytes
    output_schema = build_schema(
        "token_ids array<int>, decoded string" if decoded else "token_ids array<int>"
    )
    long_df = (
        texts_df.filter(is_long)
        .withColumn("content", F.xxhash64("text"))
        .mapInArrow(
            split_into_leaves, build_schema("content bigint, leaf int, text binary")
        )
        .repartition("doc_id", "content", "leaf")
        .mapInArrow(
            encode_texts, build_schema("content bigint, leaf int, token_ids array<int>")
        )
        .groupBy("doc_id", "content")
        .applyInArrow(merge_leaves, output_schema)
    )
    short_df = texts_df.filter(~is_long).mapInArrow(
        lambda batches: map(maybe_decode, encode_texts(batches)), output_schema
    )
    return short_df.union(long_df)


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` column with the text of the token ids in ``ids_col``, including special tokens.

    Null and empty arrays decode to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD, as in the ``tokenizers`` library.
    """
    _require_byte_level(tokenizer_path)
    get_decoder = broadcast_tokenizer(df.sparkSession, tokenizer_path, Decoder)
    return with_arrow_columns(
        df,
        lambda token_ids: {"decoded": get_decoder().texts(token_ids)},
        "decoded string",
        named(ids_col).cast("array<int>"),
        limit=_DECODE_BATCH_SIZE,
    )


def encode_with_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    ``ids_sha256`` hashes the comma-separated decimal ids. ``decoded_sha256`` equals the SHA-256 of the original text,
    which shows that the round trip is lossless.
    """
    digests = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        encode(docs, tokenizer_path, decoded=True).withColumns(digests).drop("decoded")
    )
