"""The operators applied to a folder of tables (``documents``, ``labels``, ``embeddings``, ``benchmark``).

Every function takes the session and the folder and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, importance, languages, lexical, matrices, mixing, neighbours, packing, simhash, toxicity
from .tables import read

SEQUENCE_TOKENS = 2048
MIX_WEIGHTS = [5.0, 2.0, 1.0]
# Sources of large weight fade and those of small weight grow over training.
MIX_SCHEDULES = {5.0: [1.25, 1.0, 0.75], 1.0: [0.5, 1.0, 1.5]}
CATEGORIES = ["low_quality", "toxic"]
TOXIC_FROM = 0.5
HELD_OUT = 2


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed matrices of token ids, with segment ends and position resets."""
    return matrices.matrices(read(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS)


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """The chain fitted to labelled documents: low quality first, then toxic."""
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.train(docs, marks, CATEGORIES)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability of each category, and whether it is rejected as toxic."""
    docs = read(spark, folder, "documents")
    found = toxicity.predict(docs, toxicity_chain(docs, read(spark, folder, "labels")))
    return found.select("doc.doc_id", F.col("low_quality").alias("p_low_quality"), F.col("toxic").alias("p_toxic"),
                        (F.col("toxic") >= TOXIC_FROM).alias("toxic"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that language models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def language_model(docs: DataFrame) -> languages.Model:
    return languages.train(docs.filter(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and score of every document; held_out tells which ones the model never saw."""
    docs = read(spark, folder, "documents")
    found = languages.classify(docs, language_model(docs))
    return found.select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    found = simhash.groups(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def mix_documents(docs: DataFrame, size: Column) -> DataFrame:
    return mixing.mix(docs, size, MIX_WEIGHTS, MIX_SCHEDULES)


def mixed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixture takes, and when it first comes up (0 to 1)."""
    sized = read(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    mixed = mix_documents(sized, F.col("words"))
    taken = F.sum(F.when(F.col("copy").isNull(), 0).otherwise(F.col("size"))).alias("taken")
    return (mixed.groupBy(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target")
                 .agg(taken, F.min("time").alias("first_time")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return neighbours.search(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words follow those of the benchmark; weight and score of all."""
    found = importance.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return lexical.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document come from benchmark items, and from which."""
    found = decontamination.scan(read(spark, folder, "documents"), read(spark, folder, "benchmark"), keep=["doc_id"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
