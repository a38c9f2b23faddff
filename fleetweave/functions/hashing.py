"""Hashes for pseudorandom sampling and set fingerprints, deterministic across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    conv,
    sha2,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_MANTISSA_BITS = 53
_DIGEST_WORDS = 6


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(*columns), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def set_digest(column: Column | str) -> Column:
    """Aggregate a set of distinct strings into a fixed-size, order-independent fingerprint.

    Sums 192 bits of each element's SHA-256, split into 32-bit words to avoid overflow.
    """
    digest = sha2(column, 256)
    words = [substring(digest, 8 * index + 1, 8) for index in range(_DIGEST_WORDS)]
    return array(
        *[F.sum(conv(word, 16, 10).cast("bigint") - (1 << 31)) for word in words]
    )
