"""Deterministic, row-local splits by a seeded hash of a key.

``randomSplit`` depends on partitioning; a hash of seed and key does not, so a
row lands on the same side on any cluster and on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_split_flag(key, seed: int, cut: str) -> Column:
    """True when the first four hex digits of md5('<seed>:<key>') sort below ``cut``.

    ``cut`` is four lower-case hex digits: 'b333' keeps about 70% of keys,
    '4ccc' about 30%.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.substring(digest, 1, 4) < F.lit(cut)


def cut_for_fraction(fraction: float) -> str:
    """The four-hex-digit cut that keeps about ``fraction`` of keys."""
    return format(min(int(fraction * 0x10000), 0xFFFF), "04x")
