"""Copies of the tables for outside analysts: the same rows, without names and real ids."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = ("account_name", "user_first_name", "user_last_name")
_BLOCK = 64  # bytes that SHA-256 takes at a time
_KEPT = 16  # bytes of a hash that make a pseudonym


def pseudonym(value: Column, secret: str) -> Column:
    """The first 128 bits of the keyed hash (HMAC-SHA-256) of an id, as 22 letters of Base64; NULL and empty ids stay as they are.

    Ids are easy to guess, so a plain hash would be no protection: anyone could hash them all and compare.
    Pseudonyms can't be compressed and fill most of a copy, so they are no longer than it takes to tell
    ids apart: among a billion ids, two share one with a chance below 1 in 10**20.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    hashed = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)
    short = F.base64(F.unhex(F.substring(hashed, 1, 2 * _KEPT)))
    return F.when(value != "", F.rtrim(short, F.lit("="))).otherwise(value)


def without_identity(staged: DataFrame, secret: str) -> DataFrame:
    """A staged table with pseudonyms for all ids and NULL for all names.

    Equal ids get equal pseudonyms in all tables, so they join as before.
    """

    def shared(name: str) -> Column:
        if name in NAMES:
            return F.lit(None).cast("string").alias(name)
        return pseudonym(F.col(name), secret).alias(name) if name.endswith("_id") else F.col(name)

    return staged.select(*[shared(name) for name in staged.columns])
