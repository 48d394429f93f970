"""Corpus-wide lookups for every word or byte of every document, without exploding to one row each.

Documents are hash-partitioned into blocks. A block sends one request per distinct key, so even a hot key that makes
up a third of the corpus costs only one request per block. Keys are hash-partitioned across owners. All requests from
one block to one owner are batched into a single row of arrays, and responses return in the same order, without keys.
Each step is a deterministic function of a shuffled group, so Spark can recompute it after losing an executor.

With n blocks, direct routing would shuffle n^2 rows. For large n, requests are instead routed through relays: one per
pairing of a group of sqrt(n) blocks with a group of sqrt(n) owners. Each task then writes at most sqrt(n) rows, and
each relay holds about as much data as one block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwick.llm.columns import row_key, unique_column_name, text_or_empty
from emberwick.llm.texts import (
    ROW_BYTES,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    splitmix64,
)

BLOCK_BYTES = 8 * 2**20
# Maximum block count for which requests go directly to the owners, without relays.
DIRECT_BLOCKS = 256

# Spread the corpus across all cores, provided each block still gets about this many bytes.
_LEAST_BLOCK_BYTES = 2**16
# Maximum partition count. With more blocks than this, a task processes several sequentially.
_MOST_TASKS = 2**17
_REPLIES = "owner int, block int, answers binary"

Arrays = dict[str, np.ndarray]


def assign_key_owners(keys: np.ndarray, count: int) -> np.ndarray:
    """Hash-partition 64-bit keys across ``count`` owners and return each key's owner id."""
    return (splitmix64(keys) % np.uint64(count)).astype(np.min_scalar_type(count))


@dataclass(frozen=True)
class LookupRequests:
    """A block's lookup requests, each with an owner id and one value per column."""

    owners: np.ndarray
    columns: Arrays

    def parcels(self, block: int, span: int = 1) -> pa.Table:
        """Batch requests into one row per destination owner or, if ``span`` > 1, per relay serving ``span`` owners.

        In a relay batch, ``owner`` is the relay id and ``seat`` is the offset of each request's owner within the span.
        """
        order = np.argsort(self.owners, kind="stable")
        groups = self.owners[order] // span
        group_starts = np.flatnonzero(
            np.append(len(order) > 0, groups[1:] != groups[:-1])
        )
        targets, columns = groups[group_starts].astype(np.int32), self.columns
        if span > 1:
            targets, columns = (
                targets * span + block // span,
                {"seat": (self.owners % span).astype(np.int16)} | columns,
            )
        offsets = pa.array(np.append(group_starts, len(order)), pa.int32())
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values[order])
            for name, values in columns.items()
        }
        return pa.table(
            {
                "owner": targets,
                "block": np.full(len(targets), block, np.int32),
                **list_columns,
            }
        )

    def matched(self, answers: np.ndarray, dtype: type | str) -> np.ndarray:
        """Decode the owners' response bytes into one value per request, in the original request order."""
        values = np.empty(len(self.owners), dtype)
        values[np.argsort(self.owners, kind="stable")] = answers.view(dtype)
        return values


def _opened(batches: pa.Table) -> Arrays:
    payload_names = [
        name for name in batches.column_names if name not in ("owner", "block")
    ]
    return {
        name: batches[name].combine_chunks().flatten().to_numpy()
        for name in payload_names
    }


def _build_relay_requests(batches: pa.Table, span: int) -> LookupRequests:
    """Merge the batches that a relay received from its blocks into requests addressed to the final owners."""
    columns = _opened(batches)
    return LookupRequests(
        batches["owner"][0].as_py() // span * span
        + columns.pop("seat").astype(np.int32),
        columns,
    )


def _request_schema(columns: StructType) -> str:
    return ", ".join(
        [
            "owner int, block int",
            *[f"{c.name} array<{c.dataType.simpleString()}>" for c in columns],
        ]
    )


class DocumentBlocks:
    """Documents partitioned into ``count`` blocks of about ``block_bytes`` of text, with ``count`` key owners.

    The texts are shuffled only once per query, regardless of how many steps read them.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        cores = docs.sparkSession.sparkContext.defaultParallelism
        total_bytes = (
            docs.agg(F.sum(F.octet_length(text_or_empty()) + ROW_BYTES)).first()[0] or 1
        )
        self.count = max(
            math.ceil(total_bytes / block_bytes),
            min(cores, math.ceil(total_bytes / _LEAST_BLOCK_BYTES)),
        )
        self._span = (
            1 if self.count <= DIRECT_BLOCKS else math.isqrt(self.count - 1) + 1
        )
        self._partitions = min(self.count, _MOST_TASKS)
        self._key = unique_column_name(docs, "block")
        block = F.pmod(F.xxhash64(row_key()), F.lit(self.count)).cast("int")
        self._docs = docs.withColumn(self._key, block)

    def _grouped(self, df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(self._partitions, key).groupBy(key)

    def _each(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        answers: tuple[DataFrame, ...],
    ):
        key, num_rounds = self._key, len(answers)

        def sort_docs(docs: pa.Table) -> pa.Table:
            return docs.drop_columns(key).sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            )

        def process_group(block: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
            return func(block[0].as_py(), sort_docs(docs))

        def process_cogroup(
            block: tuple[pa.Scalar, ...], docs: pa.Table, responses: pa.Table
        ) -> pa.Table:
            responses = responses.sort_by("owner")
            payloads = [
                flatten_to_bytes(responses.filter(pc.field("round") == i)["answers"])[0]
                for i in range(num_rounds)
            ]
            return func(block[0].as_py(), sort_docs(docs), *payloads)

        blocks = self._grouped(self._docs, key)
        if not answers:
            return blocks.applyInArrow(process_group, schema)
        responses_df = reduce(
            DataFrame.union,
            [df.withColumn("round", F.lit(i)) for i, df in enumerate(answers)],
        )
        return blocks.cogroup(self._grouped(responses_df, "block")).applyInArrow(
            process_cogroup, schema
        )

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *answers: DataFrame,
    ) -> DataFrame:
        """Apply ``func(documents, *answers)`` to each block's documents and response bytes.

        Documents are always sorted by ``doc_id`` (nulls last) and then by text, so ``func`` can
        rebuild the block's requests and align the responses with them.
        """
        return self._each(lambda _, *args: func(*args), schema, answers)

    def ask(
        self,
        build_requests: Callable[..., LookupRequests],
        columns: str,
        *answers: DataFrame,
    ) -> DataFrame:
        """Return the batched requests of all blocks.

        ``build_requests`` is called like ``func`` in :meth:`map`; ``columns`` is the DDL schema of the request columns.
        """
        span = self._span
        schema = _request_schema(
            StructType.fromDDL(columns if span == 1 else f"seat smallint, {columns}")
        )
        return self._each(
            lambda block, *args: build_requests(*args).parcels(block, span),
            schema,
            answers,
        )

    def _served(
        self, questions: DataFrame, handler: Callable[[GroupedData], DataFrame]
    ) -> DataFrame:
        """Route requests to their owners, apply ``handler``, and route the responses back to the blocks."""
        span = self._span
        if span == 1:
            return handler(self._grouped(questions, "owner"))

        def relay_requests(batches: pa.Table) -> pa.Table:
            return _build_relay_requests(batches.sort_by("block"), span).parcels(
                batches["owner"][0].as_py()
            )

        def relay_responses(batches: pa.Table, responses: pa.Table) -> pa.Table:
            batches, (answers, _) = batches.sort_by("block"), flatten_to_bytes(
                responses.sort_by("owner")["answers"]
            )
            requests = _build_relay_requests(batches, span)
            return _build_responses(
                batches,
                requests.matched(answers, f"V{len(answers) // len(requests.owners)}"),
            )

        forwarded_df = self._grouped(questions, "owner").applyInArrow(
            relay_requests, questions.drop("seat").schema
        )
        responses_df = handler(self._grouped(forwarded_df, "owner"))
        return (
            self._grouped(questions, "owner")
            .cogroup(self._grouped(responses_df, "block"))
            .applyInArrow(relay_responses, _REPLIES)
        )

    def answer(
        self, questions: DataFrame, respond: Callable[[Arrays], np.ndarray]
    ) -> DataFrame:
        """Compute responses by calling ``respond`` once per owner on the combined requests from all blocks."""

        def handle_requests(requests: pa.Table) -> pa.Table:
            return _build_responses(requests, respond(_opened(requests)))

        return self._served(
            questions, lambda owners: owners.applyInArrow(handle_requests, _REPLIES)
        )

    def look_up(self, questions: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Look up the ``value`` of each requested ``key`` in a table of any size, defaulting to 0 for missing keys."""
        count = self.count

        def partition_by_owner(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = {name: batch[name].to_numpy() for name in ("key", "value")}
                yield from LookupRequests(
                    assign_key_owners(entries["key"], count), entries
                ).parcels(0).to_batches()

        def handle_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
            entries = _opened(shard)
            indices = (
                pc.index_in(_opened(requests)["key"], pa.array(entries["key"]))
                .fill_null(-1)
                .to_numpy()
            )
            return _build_responses(requests, np.append(entries["value"], 0)[indices])

        entries_df = lookup_df.select("key", "value")
        shards = self._grouped(
            entries_df.mapInArrow(
                partition_by_owner, _request_schema(entries_df.schema)
            ),
            "owner",
        )
        return self._served(
            questions,
            lambda owners: owners.cogroup(shards).applyInArrow(
                handle_requests, _REPLIES
            ),
        )


def _build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    batch_sizes = pc.list_value_length(requests.columns[-1]).to_numpy()
    answers = to_binary_array(
        values.view(np.uint8), lengths_to_offsets(batch_sizes) * values.itemsize
    )
    return pa.table(
        {"owner": requests["owner"], "block": requests["block"], "answers": answers}
    )
