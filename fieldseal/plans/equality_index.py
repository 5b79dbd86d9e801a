"""Sealed columns that can be searched for equal values without opening a cell.

Beside each cell lies a keyed digest of its value.  Whoever lacks the index key
cannot compute digests of guessed values, which matters because all possible
SSNs are quickly tried.  The key is stored wrapped under a master key, and runs
that use the same stored key give the same digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.operators.envelope import seal
from fieldseal.operators.keyring import generate_keyring, kept_keyring
from fieldseal.operators.lookup import with_copies
from fieldseal.plans.common import PROTECTED, SHORT
from fieldseal.plans.sealing import clear_and_keys
from fieldseal.session import fresh_path


def equality_index(value: Column, key: Column, column_name: str) -> Column:
    """Digest of ``value`` without spaces and dashes; NULL when nothing is left.

    The value is hashed under the key and the result hashed under it again, so
    a digest cannot be extended to that of a longer value.  The column's name
    is part of the message: equal values of two columns have unequal indexes.
    """
    text = F.translate(value, " -", "")
    message = F.concat(F.lit(column_name + "\u001f"), text).cast("binary")
    inner = F.unhex(F.sha2(F.concat(key, message), 256))
    return F.when(text != "", F.sha2(F.concat(key, inner), 256))


def equality_index_seal(
    spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025", output: str | None = None, index_key: str | None = None
) -> DataFrame:
    """Seal ssn and credit_card_number with an equality index beside each cell,
    and count from the stored table how many records share each index.

    ``index_key`` is where the wrapped index key is kept: made there by the
    first run, used again by later ones.  By default it lies beside the table.
    """
    clear, keys = clear_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "indexed")
    kept = kept_keyring(spark, keys, key_id, ["index"], index_key or f"{output}/index_key")
    key = F.coalesce(kept.frame.select("data_key").scalar(), F.raise_error(F.lit(f"master key {key_id} does not open the index key")).cast("binary"))
    indexed = clear.withColumns({f"{SHORT[c]}_index": equality_index(F.col(c), key, c) for c in PROTECTED})
    seal(indexed, PROTECTED, generate_keyring(spark, keys, key_id, list(PROTECTED))).write.parquet(f"{output}/sealed")

    # Digests travel as bytes, half as long as their text, and the records are
    # made distinct once, for both counts and the result.
    indexes = [f"{short}_index" for short in SHORT.values()]
    distinct = spark.read.parquet(f"{output}/sealed").select("record_id", *[F.unhex(index).alias(index) for index in indexes]).distinct()
    distinct.write.parquet(f"{output}/indexes")
    counted = spark.read.parquet(f"{output}/indexes")
    for short in SHORT.values():
        counted = with_copies(counted, f"{short}_index", f"{short}_records")
    return counted.withColumns({index: F.lower(F.hex(index)) for index in indexes})
