"""HMAC (RFC 2104) as native Spark expressions, with keys taken from a secrets table.

Spark has no HMAC function.  HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m))
where K' is the key (hashed first when longer than the 64-byte block of
SHA-1 and SHA-256) padded with zero bytes to 64 bytes.  The two padded keys
are computed once per secret row, so the per-request work is two hash calls
on the JVM.  Secrets stay in data, never as literals in a plan, so they do
not appear in ``explain`` output or event logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64
IPAD = 0x36  # inner pad byte of RFC 2104
OPAD = 0x5C  # outer pad byte of RFC 2104
DIGESTS = ("sha1", "sha256")


def _hash_hex(data: Column, digest: str) -> Column:
    if digest == "sha1":
        return F.sha1(data)
    if digest == "sha256":
        return F.sha2(data, 256)
    raise ValueError(f"digest must be one of {DIGESTS}")


def hash_bytes(data: Column, digest: str) -> Column:
    """The digest of binary data, as bytes."""
    return F.unhex(_hash_hex(data, digest))


def _xor_pad(key_hex: Column, pad: int) -> Column:
    positions = F.sequence(F.lit(0), F.lit(BLOCK - 1))
    xored = F.transform(
        positions,
        lambda i: F.lpad(
            F.hex(F.conv(F.substring(key_hex, i * 2 + 1, 2), 16, 10).cast("int").bitwiseXOR(F.lit(pad))), 2, "0"
        ),
    )
    return F.unhex(F.array_join(xored, ""))


def hmac_pads(secret: Column, digest: str) -> Column:
    """A struct of the inner and outer padded keys (``ipad``, ``opad``) for one secret."""
    key = F.when(F.length(secret) > BLOCK, hash_bytes(secret, digest)).otherwise(secret)
    key_hex = F.rpad(F.hex(key), BLOCK * 2, "0")
    return F.struct(_xor_pad(key_hex, IPAD).alias("ipad"), _xor_pad(key_hex, OPAD).alias("opad"))


def hmac(message: Column, pads: Column, digest: str) -> Column:
    """HMAC of binary ``message`` given the padded keys from ``hmac_pads``, as bytes."""
    inner = hash_bytes(F.concat(pads["ipad"], message), digest)
    return hash_bytes(F.concat(pads["opad"], inner), digest)
