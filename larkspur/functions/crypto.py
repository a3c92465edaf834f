"""Payload encryption and request signing as JVM-side column expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHA512_BLOCK = 128


def aes_cbc_hex(plain: Column, key_hex: str, iv_hex: str | None = None) -> Column:
    """Lower-case hex of AES-CBC with PKCS#7 padding over the UTF-8 text.

    With ``iv_hex`` every row uses that IV and the output holds the
    ciphertext only (equal texts give equal ciphertexts). Without it Spark
    draws a random IV per row and the output starts with that IV.
    """
    key = F.unhex(F.lit(key_hex))
    data = F.encode(plain, "UTF-8")
    if iv_hex is None:
        return F.lower(F.hex(F.aes_encrypt(data, key, F.lit("CBC"), F.lit("PKCS"))))
    sealed = F.aes_encrypt(data, key, F.lit("CBC"), F.lit("PKCS"), F.unhex(F.lit(iv_hex)))
    # Spark puts the 16-byte IV in front of the ciphertext; drop it.
    return F.lower(F.hex(F.substring(sealed, 17, 1 << 30)))


def aes_cbc_decrypt_hex(cipher_hex: Column, key_hex: str, iv_hex: str) -> Column:
    """Inverse of ``aes_cbc_hex`` with a fixed IV, back to UTF-8 text."""
    sealed = F.concat(F.unhex(F.lit(iv_hex)), F.unhex(cipher_hex))
    return F.decode(F.aes_decrypt(sealed, F.unhex(F.lit(key_hex)), F.lit("CBC"), F.lit("PKCS")),
                    "UTF-8")


def try_aes_cbc_decrypt_hex(cipher_hex: Column, key_hex: str, iv_hex: str) -> Column:
    """As ``aes_cbc_decrypt_hex``, but NULL for text that is not hex, doesn't decrypt or gives no UTF-8."""
    sealed = F.concat(F.unhex(F.lit(iv_hex)), F.unhex(F.when(cipher_hex.rlike("^([0-9A-Fa-f]{2})+$"), cipher_hex)))
    text = F.try_aes_decrypt(sealed, F.unhex(F.lit(key_hex)), F.lit("CBC"), F.lit("PKCS")).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def hmac_sha512_hex(message: Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA-512 of the UTF-8 text with the given secret.

    HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m)), with K' the key
    padded to the 128-byte block (hashed first when longer). The two padded
    keys are made once on the driver; both hashes run in the JVM.
    """
    key = secret.encode("utf-8")
    if len(key) > _SHA512_BLOCK:
        key = hashlib.sha512(key).digest()
    key = key.ljust(_SHA512_BLOCK, b"\x00")
    ipad = bytes(b ^ 0x36 for b in key)
    opad = bytes(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), F.encode(message, "UTF-8")), 512))
    return F.sha2(F.concat(F.lit(opad), inner), 512)
