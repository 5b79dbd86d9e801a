"""Find the people that two companies share without showing clear names.

Both sides hold one secret key.  Each encodes a person as keyed tags of the
birth date with the name, and with the name less one character, for each
character.  Two names that differ by one character inserted, deleted or
replaced have such a form in common, and so have no names more than two
changes apart.  Pairs are thus found by equal tags alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.functions.keyed import keyed_tag
from fieldseal.operators.columns import random_key
from fieldseal.plans.common import spread, table
from fieldseal.session import fresh_path


def encoded_people(people: DataFrame, key: bytes) -> DataFrame:
    """``people`` (id, name, birth_date) as id and tags, once each.  People
    without a birth date or with a NULL or empty name are left out."""
    name = F.col("name")
    less_one = lambda at: F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name)))
    forms: Column = F.array_distinct(F.concat(F.array(name), F.transform(F.sequence(F.lit(1), F.length(name)), less_one)))
    shared = people.sparkSession.createDataFrame([(key,)], "key binary").select("key").scalar()
    known = people.filter("birth_date IS NOT NULL AND name != ''").distinct().withColumn("__key", shared)
    return known.select("id", F.transform(forms, lambda form: keyed_tag(F.col("__key"), F.col("birth_date"), form)).alias("tags"))


def linked_people(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """(ours, theirs): ids of encoded people with a tag in common, once each."""
    a = ours.select(F.col("id").alias("ours"), F.explode("tags").alias("tag"))
    b = theirs.select(F.col("id").alias("theirs"), F.explode("tags").alias("tag"))
    return a.join(b, "tag").select("ours", "theirs").distinct()


def masked_person_linkage(spark: SparkSession, tables_dir: str, key: bytes | None = None, output: str | None = None) -> DataFrame:
    """Card holders that a partner company has too, typing slips included, found
    from the encoded lists that each side writes."""
    key, output = key or random_key(), output or fresh_path(spark, "linkage")
    sides = {
        "ours": table(spark, tables_dir, "cardholder_records").select(F.col("record_id").alias("id"), F.col("first_last_name").alias("name"), "birth_date"),
        "theirs": table(spark, tables_dir, "partner_holders").select(F.col("holder_id").alias("id"), F.col("full_name").alias("name"), "birth_date"),
    }
    for side, people in sides.items():
        encoded_people(spread(people), key).write.parquet(f"{output}/{side}")
    pairs = linked_people(*[spark.read.parquet(f"{output}/{side}") for side in sides])
    return pairs.select(F.col("ours").alias("record_id"), F.col("theirs").alias("holder_id"))
