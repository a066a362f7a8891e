"""Deterministic hash buckets for reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: str | Column, seed: int, buckets: int = 100) -> Column:
    """Bucket of a key: the first eight hex digits of SHA-256("<seed>:<key>") mod ``buckets``.

    The eight hex digits are read as an unsigned 32-bit integer, so the
    bucket depends only on the seed and the key's decimal text.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (value % F.lit(buckets)).cast("int")
