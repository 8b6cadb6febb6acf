"""Deterministic hash buckets for keyed splits and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column | str, seed: int | str, buckets: int) -> Column:
    """Bucket of ``key`` in ``0 .. buckets-1``, fixed by the key and the seed alone.

    The bucket is the first 8 hex digits of ``md5('<seed>:' || key)`` read as an integer,
    modulo ``buckets``. It does not depend on partitioning or row order, so a split or a
    fold built on it is the same on every run and every cluster, and all rows sharing a
    key land in the same bucket.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))
