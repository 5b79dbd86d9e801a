"""Known-answer vectors for AES-GCM and PBKDF2-HMAC-SHA256."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldseal.operators.columns import decrypt_columns, encrypt_columns
from fieldseal.operators.derive import derive_key_column

# AES-GCM, all-zero key and all-zero 12-byte nonce: ciphertext followed by tag.
GCM_VECTORS = [
    (16, bytes(16), "0388dace60b6a392f328c2b971b2fe78ab6e47d42cec13bdf53a67b21257bddf"),
    (24, bytes(16), "98e7247c07f0fe411c267e4384b0f6002ff58d80033927ab8ef4d4587514f0fb"),
    (32, b"", "530f8afbc74536b9a963b4f1c4cb738b"),
    (32, bytes(16), "cea7403d4d606b6e074ec5d3baf39d18d0d1c8a799996bf0265b98b5d48ab919"),
]

# PBKDF2-HMAC-SHA256 with 32 bytes of output.
PBKDF2_VECTORS = [
    ("passwd", "73616c74", 1, "55ac046e56e3089fec1691c22544b605f94185216dde0465e68b9d57c20dacbc"),
    ("Password", "4e61436c", 80000, "4ddcd8f60b98be21830cee5ef22701f9641a4418d04c0414aeff08876b34ab56"),
    (
        "fixture-passphrase",
        "000102030405060708090a0b0c0d0e0f",
        100000,
        "67422f8bdfc0a210088667087b51132cddc71ca089d6dba4d82c669fb9a85520",
    ),
]


@pytest.mark.parametrize("key_len,plain,hexed", GCM_VECTORS)
def test_gcm_vectors_decrypt(spark, key_len, plain, hexed):
    import base64

    cell = base64.b64encode(bytes(12) + bytes.fromhex(hexed)).decode()
    df = spark.createDataFrame([(cell,)], "c string")
    out = decrypt_columns(df, ["c"], bytes(key_len), types={"c": "binary"}).collect()[0].c
    assert bytes(out) == plain


@pytest.mark.parametrize("passphrase,salt,iterations,expected", PBKDF2_VECTORS)
def test_pbkdf2_vectors(spark, passphrase, salt, iterations, expected):
    df = spark.createDataFrame([(passphrase, bytes.fromhex(salt))], "p string, s binary")
    # The vectors' salts are shorter than the 16 bytes required of stored salts.
    key = derive_key_column(F.col("p"), F.col("s"), iterations=iterations, salt_bytes=len(bytes.fromhex(salt)))
    out = df.select(key["key"].alias("k")).collect()
    assert bytes(out[0].k).hex() == expected


def test_supplied_key_rejects_wrong_sizes(spark):
    df = spark.createDataFrame([("x",)], "c string")
    with pytest.raises(ValueError):
        encrypt_columns(df, ["c"], b"short")


def test_wrong_key_fails_the_job(spark):
    df = spark.createDataFrame([("secret",), (None,)], "c string")
    sealed = encrypt_columns(df, ["c"], bytes(32))
    assert sorted(decrypt_columns(sealed, ["c"], bytes(32)).collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        decrypt_columns(sealed, ["c"], bytes([1]) * 32).collect()
