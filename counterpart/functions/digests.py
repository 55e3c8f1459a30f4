"""Row hashes and order-independent digests of row multisets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from counterpart.functions.names import quote_all

_SAMPLE_RESOLUTION = 1 << 30
# Hashes are summed in chunks of this many bits, so that two trillion rows cannot overflow a 64-bit sum.
_HASH_CHUNK_BITS = 22


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the given columns.

    ``xxhash64`` skips nulls, so each column is prefixed with a null flag; otherwise moving a value to an
    adjacent null column would not change the hash. All NaNs have the same hash, as do 0.0 and -0.0.
    """
    return F.xxhash64(
        *[part for name in quote_all(columns) for part in (F.isnull(name), name)]
    )


def row_hash_chunks(columns: Sequence[str]) -> list[Column]:
    """Split :func:`row_hash` into small integers whose sums form a checksum of a group's rows.

    Hashes are summed rather than XORed, because XOR would cancel out pairs of duplicate rows.
    """
    full_hash = row_hash(columns)
    mask = (1 << _HASH_CHUNK_BITS) - 1
    return [
        F.shiftrightunsigned(full_hash, offset).bitwiseAND(mask)
        for offset in range(0, 64, _HASH_CHUNK_BITS)
    ]


def multiset_digest(columns: Sequence[str]) -> Column:
    """Aggregate a group into a 64-character hex digest that is equal for equal multisets of rows.

    The collision probability is about 1 in 2**64. This detects accidental changes but is not secure
    against deliberately crafted collisions.
    """
    totals = [F.count("*"), *map(F.sum, row_hash_chunks(columns))]
    return F.sha2(F.concat_ws(":", *totals), 256)


def in_hash_sample(columns: Sequence[str], fraction: float, salt: str) -> Column:
    """Sample keys deterministically with probability ``fraction``; each salt gives an independent sample."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {fraction}")
    bucket = F.pmod(
        F.xxhash64(F.lit(salt), *quote_all(columns)), F.lit(_SAMPLE_RESOLUTION)
    )
    return bucket < round(fraction * _SAMPLE_RESOLUTION)
