"""General column expressions: name quoting, missing values, literals and deterministic random numbers."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain spaces and dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value.cast("double")) < float("inf")


def all_finite(column_names: Iterable[str]) -> Column:
    """Build a predicate matching rows in which all the given columns are finite."""
    return all_of(is_finite(named(name)) for name in column_names)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def is_missing(field: StructField) -> Column:
    """Return true where a column is null or, for floating-point types, NaN."""
    value = named(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def constant(values: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal that is sent to the JVM in one call and constant-folded by the optimizer."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def element_at_index(values: Sequence, index: Column) -> Column:
    """Return the element of a short list at a zero-based index, or null if out of bounds."""
    return F.get(F.lit(list(values)), index)


def map_lookup(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in ``mapping``, returning null if not found. Intended for small mappings."""
    return F.coalesce(
        *[F.when(value == key, mapped) for key, mapped in mapping.items()], F.lit(None)
    )


def keyed_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a 64-bit pseudo-random number that depends only on the seed and the key columns.

    Unlike ``rand``, it is stable across task retries, repartitioning and row reordering.
    """
    return F.xxhash64(F.lit(seed), *key_cols)


def keyed_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform sample from [0, 1) that depends only on the seed and the key columns."""
    return F.shiftrightunsigned(keyed_hash(seed, *key_cols), 11) / float(2**53)
