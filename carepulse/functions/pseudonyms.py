"""Keyed pseudonyms as column expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block size of SHA-256 in bytes.
BLOCK = 64


def keyed_digest(value: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA256 of the text ``value`` under ``secret``, in lower-case hex; NULL stays NULL.

    Digests of one value for different purposes tell nothing about each other.
    The keys derived from the secret are literals of the query plan, so event
    logs and plans of such a job need the same protection as the secret.
    """
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, value.cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)
