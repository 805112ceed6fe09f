"""Jobs of the text operators over a folder of tables, one row for each document, vector or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capspark.llm.alignment import align_tokenizers
from capspark.llm.chat import chat_examples, turns_of, unescaped
from capspark.llm.divergence import source_divergence
from capspark.llm.embeddings import near_vectors
from capspark.llm.language import languages_of
from capspark.llm.mixing import mix_sources
from capspark.llm.near_duplicates import near_duplicates
from capspark.llm.packing import pack_documents
from capspark.llm.quality_rules import quality_verdicts
from capspark.llm.repeated_passages import without_repeats
from capspark.llm.secrets import KINDS, find_secrets
from capspark.llm.toxicity import toxicity_scores
from capspark.llm.weak_labels import quality_scores


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A fixed part of the rows for each remainder, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150 % of all words takes from each document."""
    sizes, mix = mix_sources(_table(spark, folder, "documents"))
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    return without_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    held_out = _fold(5) == 0
    scores = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by heuristics that vote."""
    return quality_scores(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of words."""
    return near_duplicates(_table(spark, folder, "documents"), width=2)


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of 0.98 or more."""
    return near_vectors(_table(spark, folder, "embeddings"))


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *count, F.sha2(F.expr(listed.format(f"filter(secrets, s -> s.kind <> '{KINDS[3]}')")), 256).alias("base_sha256"),
                        F.expr(listed.format("secrets")).alias("spans"))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of those that have one."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(4) == 2
    return languages_of(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut each document, and how common the tokens are that they put in one place."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return align_tokenizers(_table(spark, folder, "documents"), digest).withColumnRenamed("groups", "groups_sha256")


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from one another, and the terms that each overuses."""
    return source_divergence(_table(spark, folder, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from the training examples of each conversation: its turns and the text to be learned."""
    said = F.transform(turns_of(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    whole = F.when(F.col("example") == F.col("examples") - 1, said)
    target = unescaped(F.expr("substr(text, target_start + 1, target_end - target_start)"))
    read = chat_examples(conversations).select("conv_id", F.struct("example", target.alias("target")).alias("learned"), whole.alias("turns"), F.length("text").alias("chars"))
    learned = F.array_join(F.transform(F.sort_array(F.collect_list("learned")), lambda x: x["target"]), "")
    found = read.groupBy("conv_id").agg(F.element_at(F.collect_list("turns"), 1).alias("turns"), learned.alias("learned"), F.sum("chars").alias("formatted_chars"))
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
