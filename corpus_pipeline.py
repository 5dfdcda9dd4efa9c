"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, which are written as
Parquet in between. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusfold.llm import languages, packing, queries, simhash, toxicity
from locusfold.llm.mixing import word_count
from locusfold.llm.tables import read, saved

LEAST_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    chain = queries.toxicity_chain(docs, read(spark, folder, "labels"))
    return toxicity.predict(docs, chain, keep=docs.columns).filter(F.col("toxic") < queries.TOXIC_FROM).select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised: with letters, and likelier than all others together."""
    found = languages.classify(docs, queries.language_model(docs), keep=docs.columns)
    known = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(known).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group: that with the smallest id, null ids last.

    Ids may be null or repeated: rows are told apart by id and text.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", digest.alias("digest")).alias("key")
    groups = simhash.groups(docs.select(key, "text"), id_col="key")
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key, F.struct("*").alias("doc"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn to their sources' targets, repeated where asked, in training order."""
    mixed = queries.mix_documents(docs, word_count(F.col("text")))
    return mixed.filter("copy is not null").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
