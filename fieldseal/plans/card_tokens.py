"""Tokens that look like card numbers and that only the key holder can turn back.

The digits of a value pass through a Feistel network: they are split in two
halves, and each round adds to one half a keyed digest of the other.  Whatever
the digest is, a round can be undone, so different digits give different tokens
and no list of cards is needed.  After ten rounds each digit depends on all.
All other characters stay in place.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.functions.keyed import SEPARATOR
from fieldseal.operators.keyring import kept_secret
from fieldseal.operators.lookup import lookup_join
from fieldseal.plans.sealing import clear_and_keys
from fieldseal.session import fresh_path

ROUNDS = 10
MOST_DIGITS = 70


def only_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _token_maker(back: bool):
    """A function over batches that replaces the digits of texts, or with ``back``
    puts the earlier ones back.  A closure, so that the Python workers need no
    import of this package."""
    rounds, separator = range(ROUNDS), SEPARATOR.encode()
    begun: dict[tuple[bytes, int], list[bytes]] = {}

    def beginnings(key: bytes, size: int) -> list[bytes]:
        """What each round's message begins with; few keys and sizes occur."""
        if (key, size) not in begun:
            begun[key, size] = [separator.join((key, b"%d" % turn, b"%d" % size, b"")) for turn in rounds]
        return begun[key, size]

    def replaced(text: str, key: bytes) -> str:
        places = [at for at, character in enumerate(text) if "0" <= character <= "9"]
        size = len(places)
        left = size // 2
        digits = "".join([text[at] for at in places])
        a, b = int(digits[:left] or 0), int(digits[left:])
        beginning, moduli = beginnings(key, size), (10**left, 10 ** (size - left))
        for turn in reversed(rounds) if back else rounds:
            digest = sha256(beginning[turn] + b"%d" % (a if back else b)).digest()
            added, modulus = int.from_bytes(digest[:15], "big"), moduli[turn % 2]
            a, b = ((b - added) % modulus, a) if back else (b, (a + added) % modulus)
        written = (str(a).zfill(left) if left else "") + str(b).zfill(size - left)
        characters = list(text)
        for at, digit in zip(places, written):
            characters[at] = digit
        return "".join(characters)

    def make(texts: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series([None if text is None or key is None else replaced(text, bytes(key)) for text, key in zip(texts, keys)], dtype=object)

    return make


def card_token(text: Column, key: Column, back: bool = False) -> Column:
    """``text`` with its digits replaced, or with ``back`` the text that gave the
    token.  NULL stays NULL, and a text without digits stays as it is.  More than
    ``MOST_DIGITS`` digits are no card number and fail the job."""
    digits = only_digits(text)
    size = F.length(digits)
    # Only texts with a bearable number of digits reach the function.
    replaced = F.pandas_udf(_token_maker(back), "string")(F.when(size.between(1, MOST_DIGITS), text), key)
    failure = F.raise_error(F.lit(f"a card number has more than {MOST_DIGITS} digits")).cast("string")
    return F.when(size > MOST_DIGITS, failure).when(size > 0, replaced).otherwise(text)


def card_tokenize(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025", output: str | None = None, token_key: str | None = None) -> DataFrame:
    """Write the clear records with tokens for card numbers; from the stored table,
    turn each token back and count the records that hold the same card.

    ``token_key`` is where the wrapped key is kept, by default beside the table.
    Runs that use the same one give the same tokens.
    """
    clear, keys = clear_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "tokenized")
    key = kept_secret(spark, keys, key_id, token_key or f"{output}/token_key")
    keyed = clear.withColumn("__key", key)
    keyed.withColumn("credit_card_number", card_token(F.col("credit_card_number"), F.col("__key"))).drop("__key").write.parquet(f"{output}/records")

    stored = spark.read.parquet(f"{output}/records").select("record_id", F.col("credit_card_number").alias("token")).distinct()
    records = stored.withColumns({"__digits": F.nullif(only_digits(F.col("token")), F.lit("")), "__key": key})
    shared = records.filter("__digits IS NOT NULL").groupBy(F.col("__digits").alias("__shared")).agg(F.count("*").alias("__n")).filter("__n > 1")
    counted = lookup_join(records, shared, ["__digits"], ["__shared"])
    same = F.when(F.col("__digits").isNull(), 0).otherwise(F.coalesce("__n", F.lit(1))).cast("bigint")
    return counted.select("record_id", "token", card_token(F.col("token"), F.col("__key"), back=True).alias("restored"), same.alias("same_card"))
