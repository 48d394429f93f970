"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately produces different tokens from those the model sees. Instead, the full text's tokens
are matched to sections by character span, and an attribution rule assigns tokens that cross a section boundary.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwick.llm.columns import valid_utf8_text
from emberwick.llm.subwords import Encoder, TokenSpans, broadcast_tokenizer
from emberwick.llm.texts import lengths_to_offsets, segment_sums, with_arrow_columns

# Each rule maps the fraction of a token's characters left of a boundary to the weight attributed to that side.
ATTRIBUTION_RULES: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "first_character": np.ones_like,
    "last_character": np.zeros_like,
    "majority": lambda fraction: (fraction >= 0.5).astype(np.float64),
    "proportional": lambda fraction: fraction,
}

_COUNTS_SCHEMA = "n_tokens bigint, section_tokens array<double>, n_crossing bigint"


def sections_from_boundaries(*boundaries: Column) -> Column:
    """Build an array of (start, end) sections from consecutive code-point offsets."""
    pairs = zip(boundaries, boundaries[1:], strict=False)
    return F.array(
        *[F.struct(start.alias("start"), end.alias("end")) for start, end in pairs]
    )


def concat_fields_with_sections(
    *fields: Column, separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated fields and each field's section. Nulls are treated as empty; sections exclude separators."""
    fields = [F.coalesce(field, F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field in fields:
        sections.append(
            F.struct(start.alias("start"), (start + F.length(field)).alias("end"))
        )
        start = start + F.length(field) + len(separator)
    return F.concat_ws(separator, *fields), F.array(*sections)


def _count_tokens_before(
    tokens: TokenSpans, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count before each boundary under ``rule``, and the indices of tokens crossing any boundary.

    Tokens are sorted by both start and end, so two binary searches find the range that crosses a boundary.
    """
    full_token_counts = np.searchsorted(tokens.ends, boundaries, "right")
    crossing_counts = np.maximum(
        np.searchsorted(tokens.starts, boundaries) - full_token_counts, 0
    )
    offsets = lengths_to_offsets(crossing_counts)
    crossing_indices = np.repeat(
        full_token_counts - offsets[:-1], crossing_counts
    ) + np.arange(offsets[-1])
    left_fraction = (
        np.repeat(boundaries, crossing_counts) - tokens.starts[crossing_indices]
    ) / (tokens.ends[crossing_indices] - tokens.starts[crossing_indices])
    return full_token_counts + segment_sums(
        ATTRIBUTION_RULES[rule](left_fraction), offsets
    ), np.unique(crossing_indices)


def _attribute_tokens_to_sections(
    tokens: TokenSpans, sections: pa.ListArray, rule: str
) -> dict:
    sections_per_text = sections.value_lengths().fill_null(0).to_numpy()
    text_start = np.repeat(tokens.text_bounds[:-1], sections_per_text)
    text_end = np.repeat(tokens.text_bounds[1:], sections_per_text)
    relative_starts, relative_ends = sections.flatten().flatten()
    starts = np.clip(
        text_start + relative_starts.fill_null(0).to_numpy(), text_start, text_end
    )
    ends = np.clip(
        text_start + relative_ends.fill_null(2**31 - 1).to_numpy(), starts, text_end
    )
    tokens_before, crossing_indices = _count_tokens_before(
        tokens, np.concatenate([starts, ends]), rule
    )
    section_tokens = tokens_before[len(starts) :] - tokens_before[: len(starts)]
    return {
        "n_tokens": np.diff(tokens.token_bounds),
        "section_tokens": pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(sections_per_text), pa.int32()), section_tokens
        ),
        "n_crossing": np.diff(np.searchsorted(crossing_indices, tokens.token_bounds)),
    }


def count_section_tokens(
    docs: DataFrame, sections: Column, tokenizer_path: str, rule: str = "majority"
) -> DataFrame:
    """Add ``n_tokens``, ``section_tokens`` (a count per section) and ``n_crossing`` (tokens that cross a boundary).

    ``sections`` is an array of end-exclusive (start, end) code-point offsets into ``text``. Sections may nest, overlap
    or leave gaps; if they partition the text, their counts sum to ``n_tokens``. Depending on ``rule``, a token that
    crosses a boundary is assigned to the side with its ``first_character``, its ``last_character`` or the ``majority``
    of its characters (ties go to the earlier side), or is split by character count (``proportional``).

    Sections are clipped to the text. A null start or end defaults to the start or end of the text, and a null array
    means no sections. Null or empty texts have no tokens, and long texts are never truncated. Rows are processed
    independently, without a shuffle. Empty input returns no rows. Existing columns with the same name as an added
    column are replaced.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    get_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_path, Encoder)
    return with_arrow_columns(
        docs,
        lambda texts, section_spans: _attribute_tokens_to_sections(
            get_encoder().spans(texts), section_spans, rule
        ),
        _COUNTS_SCHEMA,
        valid_utf8_text(),
        sections.cast("array<struct<start:int, end:int>>"),
    )
