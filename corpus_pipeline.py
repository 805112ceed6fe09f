"""From raw documents to training sequences: filter, deduplicate, hide secrets, mix sources and pack.

Each stage takes the session, the documents that the stage before it kept and the folder of all tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capspark.llm.mixing import mixed_texts
from capspark.llm.near_duplicates import near_duplicates
from capspark.llm.packing import pack_documents
from capspark.llm.secrets import without_secrets
from capspark.llm.storage import saved
from capspark.llm.weak_labels import quality_scores


def _measured(docs: DataFrame) -> DataFrame:
    """With ``n_chars``, where there is such a column, as long as the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of low quality."""
    return quality_scores(docs).where("kept").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def hidden_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts the kind of each secret in its place."""
    return _measured(without_secrets(docs))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes from each source its share of the words, in blocks long enough to read."""
    return _measured(mixed_texts(docs, block=512))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 1024."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("secrets", hidden_secrets),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
