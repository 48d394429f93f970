"""Tests for routing lookup requests from blocks to key owners through relays. All texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberwick.llm import blocks
from emberwick.llm.blocks import LookupRequests, assign_key_owners
from emberwick.llm.lm_scoring import score_documents
from emberwick.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows


def test_requests_are_batched_into_one_row_per_relay():
    keys = np.arange(200_000)
    batches = (
        LookupRequests(assign_key_owners(keys, 10**6), {"key": keys})
        .parcels(123_456, span=1000)
        .to_pydict()
    )
    assert batches["owner"] == list(range(123, 10**6, 1000))
    owners = [
        1000 * group + np.array(offsets)
        for group, offsets in enumerate(batches["seat"])
    ]
    np.testing.assert_array_equal(
        np.concatenate(owners), assign_key_owners(np.concatenate(batches["key"]), 10**6)
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: remove_repeated_passages(docs, block_bytes=4000),
        lambda docs: score_documents(docs, F.col("doc_id") % 2 == 0, block_bytes=4000),
    ],
    ids=["passages", "scores"],
)
def test_relayed_lookups_match_direct_lookups(spark, monkeypatch, operator):
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)} {generate_text(doc_id % 7, 30)}")
        for doc_id in range(70)
    ]
    docs = documents(spark, [*rows, (70, None), (71, "")])
    direct_rows = collect_sorted_rows(operator(docs))
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", 1)
    relayed_df = operator(docs)
    assert "seat" in get_physical_plan(relayed_df)
    assert_rows(relayed_df, direct_rows)
