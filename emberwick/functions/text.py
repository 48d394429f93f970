"""Text expressions. All run in the JVM and process the full text."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def terms(text: Column) -> Column:
    """Tokenize text into lowercase terms, preserving order. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0
    )


def hash_terms(tokens: Column) -> Column:
    """Map each term to a 64-bit hash, so that tasks can identify terms without joining to the vocabulary."""
    return F.transform(tokens, lambda term: F.xxhash64(term))


def run_length_encode(sorted_terms: Column) -> Column:
    """Run-length encode a sorted array column as structs of ``term`` and ``occurrences``."""

    def run_boundaries(step: int) -> Column:
        indices = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + step)), i),
        )
        return F.array_compact(indices)

    return F.zip_with(
        run_boundaries(-1),
        run_boundaries(1),
        lambda first, last: F.struct(
            F.get(sorted_terms, first).alias("term"),
            (last - first + 1).alias("occurrences"),
        ),
    )


def chunks(text: Column, max_chars: int) -> Column:
    """Pack the stripped, non-empty lines, in order, into chunks of at most ``max_chars`` code points.

    A line over the limit becomes its own chunk and is not split. The regex greedily matches the longest span that
    fits and ends at a line boundary, so a document of any length is chunked in a single pass.
    """
    lines = F.array_remove(F.transform(F.split(text, "\n"), strip), "")
    chunk_pattern = rf"(?s)[^\n].{{0,{max_chars - 1}}}(?=\n|\z)|[^\n]+"
    return F.regexp_extract_all(F.array_join(lines, "\n"), F.lit(chunk_pattern), 0)


def before_stop(text: Column, stop_token: str) -> Column:
    """Return the stripped text before the first stop token. Text without the token is returned unchanged."""
    return F.when(
        text.contains(stop_token), strip(F.substring_index(text, stop_token, 1))
    ).otherwise(text)


def after_last_colon(text: Column) -> Column:
    """Return the stripped text after the last colon, or the entire stripped text if there is no colon."""
    return strip(F.substring_index(text, ":", -1))


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute values verbatim into a template's ``{name}`` placeholders. A null value makes the result null.

    Raises ValueError if a placeholder has no value, or has a format spec or conversion.
    """
    parts = []
    for literal, field_name, format_spec, conversion in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field_name is None:
            continue
        if field_name not in values:
            raise ValueError(f"the template's slot {{{field_name}}} has no value")
        if format_spec or conversion:
            raise ValueError(f"the slot {{{field_name}}} must be a plain name")
        parts.append(values[field_name].cast("string"))
    return F.concat(F.lit(""), *parts)
