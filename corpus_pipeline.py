"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on, with the columns they came with; the last returns the packed pieces. Rows
that share a ``doc_id`` stay or go together. ``run`` writes every stage's
result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starlens.llm import exact_dedup, mixing, ngram_join, ngram_model, packing
from starlens.llm.texts import read_table, staged
from starlens.llm.tokens import vocabulary_path


def _only(docs: DataFrame, decisions: DataFrame, condition: str) -> DataFrame:
    chosen = decisions.where(condition).select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, docs["doc_id"] == chosen["_chosen"], "left_semi")


def readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that don't read like trusted text of their language."""
    labels = read_table(spark, folder, "labels")
    return _only(docs, ngram_model.classify(docs, ngram_model.trusted_ids(labels), ngram_model.poor_ids(labels)), "kept")


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents whose texts are equal up to white space."""
    return _only(docs, exact_dedup.exact_duplicates(docs), "kept")


def dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _only(docs, ngram_join.similar_documents(docs), "doc_id = component_id")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    copies = mixing.mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_mixed")).agg(
        F.max("copies").alias("_copies"))
    return (docs.join(copies, docs["doc_id"] == copies["_mixed"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of even cost."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality classifier", readable),
    ("exact duplicates", distinct),
    ("near duplicates", dissimilar),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
