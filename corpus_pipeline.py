"""Raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables.  ``run`` writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldseal.llm.benchmark_overlap import drop_contaminated
from fieldseal.llm.quality_classifier import keep_good_documents
from fieldseal.llm.secret_scan import redact_secrets
from fieldseal.llm.simhash_dedup import keep_one_per_group
from fieldseal.llm.source_mixing import write_out_copies
from fieldseal.llm.texts import corpus_table
from fieldseal.session import fresh_path

STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_per_group),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", write_out_copies),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed corpus made from the table ``documents``."""
    documents = corpus_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
