"""Sealed names that can be found by any part of them.

Beside each sealed name lie keyed tags of its fragments of one to three
characters.  A name that holds a search term holds the term's fragments too, so
most names are ruled out by their tags.  Only the others are opened and compared
with the term itself.

The tags depend on a secret key, which is stored only wrapped.  They do show
which names share a fragment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.functions.keyed import SEPARATOR, keyed_tag
from fieldseal.operators.envelope import seal, unseal
from fieldseal.operators.keyring import generate_keyring, kept_secret
from fieldseal.plans.sealing import clear_and_keys
from fieldseal.session import fresh_path, reliable_checkpoint

NAME = "first_last_name"
LONGEST = 3
REMEMBERED = 1 << 18
TERMS = ("Quiza", "dor", "el K", "é")


def _fragments(text: Column, size: int | Column) -> Column:
    """Every run of ``size`` characters of ``text``; none if it is shorter."""
    starts = F.length(text) - size + 1
    return F.when(starts > 0, F.transform(F.sequence(F.lit(1), starts), lambda at: F.substring(text, at, F.lit(size) if isinstance(size, int) else size))).otherwise(F.array())


def _name_tagger():
    """The tags of every fragment of a batch of names, equal to those of ``_tags``.
    Names share most fragments, so a task remembers the tags that it has made.
    A closure, so that the Python workers need no import of this package."""
    middle, sizes = f"{SEPARATOR}{NAME}{SEPARATOR}".encode(), range(1, LONGEST + 1)

    def tags(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        @lru_cache(REMEMBERED)
        def tag(key: bytes, fragment: str) -> int:
            number = xxhash.xxh64_intdigest(sha256(key + middle + fragment.encode()).hexdigest(), 42)
            return number - (1 << 64) if number >> 63 else number

        def of_name(name: str | None, key: bytes) -> list[int]:
            fragments = dict.fromkeys(name[at : at + size] for size in sizes for at in range(len(name) - size + 1)) if name else ()
            return [tag(key, fragment) for fragment in fragments]

        for names, keys in batches:
            yield pd.Series([of_name(name, bytes(key)) for name, key in zip(names, keys)], dtype=object)

    return tags


def _tags(fragments: Column) -> Column:
    return F.array_distinct(F.transform(fragments, lambda fragment: keyed_tag(F.col("__key"), NAME, fragment)))


def seal_with_name_index(clear: DataFrame, master_keys: DataFrame, key_id: str, output: str) -> None:
    """Write ``clear`` to ``output/sealed`` with the name sealed and the tags of
    its fragments in ``name_index``.  The index key is kept in ``output/index_key``."""
    keyed = clear.withColumn("__key", kept_secret(clear.sparkSession, master_keys, key_id, f"{output}/index_key"))
    tags = F.pandas_udf(_name_tagger(), "array<bigint>")(NAME, "__key")
    indexed = keyed.withColumn("name_index", F.when(F.col(NAME).isNotNull(), tags)).drop("__key")
    seal(indexed, [NAME], generate_keyring(clear.sparkSession, master_keys, key_id, [NAME])).write.parquet(f"{output}/sealed")


def possible_matches(spark: SparkSession, output: str, master_keys: DataFrame, key_id: str, terms: Sequence[str]) -> DataFrame:
    """term, record_id and the sealed name wherever the index can't rule the term out."""
    if not terms or "" in terms:
        raise ValueError("search terms must not be empty")
    wanted = spark.createDataFrame([(term,) for term in dict.fromkeys(terms)], "term string").withColumn("__key", kept_secret(spark, master_keys, key_id, f"{output}/index_key"))
    tagged = wanted.select("term", _tags(_fragments(F.col("term"), F.least(F.length("term"), F.lit(LONGEST)))).alias("tags"))
    searched = tagged.agg(F.collect_list(F.struct("term", "tags"))).scalar()
    stored = spark.read.parquet(f"{output}/sealed").select("record_id", NAME, "name_index").withColumn("searched", searched)
    possible = F.filter("searched", lambda s: F.size(F.array_except(s["tags"], F.col("name_index"))) == 0)
    return stored.select(F.explode(possible).alias("s"), "record_id", NAME).select("s.term", "record_id", NAME)


def find_names(spark: SparkSession, output: str, master_keys: DataFrame, key_id: str, terms: Sequence[str]) -> DataFrame:
    """term, record_id and the name for each record whose name contains the term,
    compared exactly: case, spaces and Unicode form matter."""
    possible = reliable_checkpoint(possible_matches(spark, output, master_keys, key_id, terms))
    return unseal(possible, [NAME], master_keys, on_error="raise").filter(F.contains(NAME, "term")).distinct()


def substring_index_seal(
    spark: SparkSession, tables_dir: str, terms: Sequence[str] = TERMS, key_id: str = "mk-pci-2025", output: str | None = None
) -> DataFrame:
    """Seal card holders' names with a search index and find those that contain
    one of ``terms`` in the stored table."""
    clear, keys = clear_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "name_indexed")
    seal_with_name_index(clear, keys, key_id, output)
    return find_names(spark, output, keys, key_id, terms)
