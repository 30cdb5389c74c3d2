"""Helpers for evaluating expensive expressions only once and for dictionary lookups."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, crc32, explode, from_json, lit, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that a ``select`` evaluates it once per row, regardless of downstream operations.

    Predicate pushdown inlines a projected expression into the filter, which would parse or score each
    row again for every condition. Spark does not inline a generator's output.
    """
    return explode(array(value))


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once no matter how often ``fn`` references it."""
    return transform(array(value), fn)[0]


def json_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dictionary. It is serialized as JSON, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def build_lookup(
    entries: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a string column in ``entries``, returning null for missing keys.

    Spark map lookups are linear scans, so the entries are bucketed into small maps by the key's CRC32 hash.
    """
    buckets: list[dict[str, object]] = [
        {} for _ in range(1 << (len(entries) // 2).bit_length())
    ]
    mask = len(buckets) - 1
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) & mask][key] = value
    hash_table = json_literal(buckets, f"array<map<string, {value_type}>>")
    return lambda key: hash_table[crc32(key).bitwiseAND(mask)][key]
