"""Predicates, conversions and hashes for scalar column values."""

from __future__ import annotations

from functools import reduce
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, FractionalType, StructType


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name that comes from the data and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return (as_column(value) > -inf) & (as_column(value) < inf)


def is_positive(value: Column | str) -> Column:
    """Return whether a value is finite and positive, as required of a valid rating or limit."""
    return (as_column(value) > 0) & (as_column(value) < inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null, which aggregates skip and comparisons ignore."""
    return F.when(is_finite(value), as_column(value))


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(
        lambda left, right: left & right, (F.col(name).isNotNull() for name in columns)
    )


def row_hash(schema: StructType) -> Column:
    """Hash rows for partitioning. Floats are excluded because their sums can vary on task retry."""
    hash_columns = [
        quoted(field.name)
        for field in schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FractionalType)
    ]
    return F.xxhash64(*hash_columns)


def uniform_hash(*values: Column | str) -> Column:
    """Hash `values` uniformly to [0, 1). Unlike `rand`, this is stable across retries and shuffles."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)
