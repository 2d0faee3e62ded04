"""Fernet tokens (version 0x80) as Spark column expressions.

A token is URL-safe base64 of: 0x80, an 8-byte big-endian issue time, a 16-byte IV, the
AES-128-CBC ciphertext (PKCS7 padding) and an HMAC-SHA256 of all of these. The first 16
key bytes sign, the last 16 encrypt. Everything runs in built-in functions
(`aes_encrypt`, `sha2`, `base64`), so tokens are made and checked inside the JVM without a
Python worker. HMAC is built from two SHA-256 passes with padded keys (RFC 2104).
"""

from __future__ import annotations

import base64
import os

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION = 0x80
BLOCK = 16
MAC_BYTES = 32
HEADER_BYTES = 9  # version and issue time


def decode_key(key: str | bytes) -> tuple[bytes, bytes]:
    """Split a URL-safe base64 32-byte key into (signing key, encryption key)."""
    raw = base64.urlsafe_b64decode(key) if isinstance(key, str) else base64.urlsafe_b64decode(key)
    if len(raw) != 32:
        raise ValueError("a Fernet key is 32 bytes, URL-safe base64 encoded")
    return raw[:16], raw[16:]


def new_key() -> str:
    """A fresh random key in the usual text form."""
    return base64.urlsafe_b64encode(os.urandom(32)).decode("ascii")


def hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a binary column under a fixed key."""
    block = key.ljust(64, b"\0")
    inner_pad = bytes(b ^ 0x36 for b in block)
    outer_pad = bytes(b ^ 0x5C for b in block)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(outer_pad), inner), 256))


def random_iv(salt: bytes) -> Column:
    """16 unpredictable bytes per row: a keyed SHA-256 of a per-row UUID.

    The expression is non-deterministic; keep it in its own projection so that every use
    of the IV sees the same value.
    """
    return F.substring(F.unhex(F.sha2(F.concat(F.lit(salt), F.encode(F.expr("uuid()"), "UTF-8")), 256)), 1, BLOCK)


def encrypt(text: Column, iv: Column, key: str | bytes, issued_at: int) -> Column:
    """Token of the UTF-8 bytes of `text` (null stays null) with the given IV column."""
    signing, encryption = decode_key(key)
    header = bytes([VERSION]) + int(issued_at).to_bytes(8, "big")
    sealed = F.aes_encrypt(F.encode(text, "UTF-8"), F.lit(encryption), F.lit("CBC"), F.lit("PKCS"), iv)
    message = F.concat(F.lit(header), sealed)
    token = F.concat(message, hmac_sha256(signing, message))
    return F.when(text.isNotNull(), F.translate(F.base64(token), "+/\r\n", "-_"))


def decrypt(token: Column, key: str | bytes) -> Column:
    """Plain text of a valid token under `key`; null for anything else (wrong key, altered or plain text)."""
    signing, encryption = decode_key(key)
    raw = F.try_to_binary(F.translate(token, "-_", "+/"), F.lit("base64"))
    n = F.octet_length(raw)
    min_len = HEADER_BYTES + BLOCK + BLOCK + MAC_BYTES
    shaped = (n >= min_len) & (F.pmod(n - (HEADER_BYTES + BLOCK + MAC_BYTES), F.lit(BLOCK)) == 0)
    body_len = F.when(shaped, n - MAC_BYTES).otherwise(F.lit(1))
    body = F.substring(raw, F.lit(1), body_len)
    mac = F.substring(raw, body_len + 1, F.lit(MAC_BYTES))
    version_ok = F.substring(raw, F.lit(1), F.lit(1)) == F.lit(bytes([VERSION]))
    signed = shaped & version_ok & (mac == hmac_sha256(signing, body))
    sealed = F.substring(raw, F.lit(HEADER_BYTES + 1), body_len - HEADER_BYTES)
    plain = F.try_aes_decrypt(sealed, F.lit(encryption), F.lit("CBC"), F.lit("PKCS"))
    return F.when(raw.isNotNull() & signed, F.decode(plain, "UTF-8"))
