"""Version keys and change tests for dimension history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """A reproducible id for a history version: a hash of its business key and valid_from.

    Random UUIDs would give a retried job different ids; the hash gives the same
    id on every retry, and (key, valid_from) is unique per version.
    """
    return F.sha2(F.concat_ws("\u0001", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]), 256)


def changed(old: list[Column], new: list[Column]) -> Column:
    """True when any tracked attribute differs, null counting as a value."""
    return reduce(lambda a, b: a | b, [~o.eqNullSafe(n) for o, n in zip(old, new)])
