"""Tells the language of texts with a recurrent network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starlens.llm.gated_network import ByteLabeller, train, windows
from starlens.llm.texts import as_bytes, identified_text, read_table, text_slices

UNKNOWN = "und"


def learning_sample(labelled: DataFrame, per_language: int = 500, characters: int = 256) -> tuple[list, list]:
    """Passages of about ``per_language`` texts of each language, drawn by a
    hash: all that the driver gets to see. ``characters`` bounds a passage."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30))
    start = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.greatest(F.length("text") - characters, F.lit(1)))
    passages = known.select("doc_id", "lang", draw.alias("draw"),
                            F.substring("text", (start + 1).cast("int"), F.lit(characters)).alias("passage"))
    rows = (passages.join(shares, "lang").where(F.col("draw") < F.col("share") * (1 << 30))
            .orderBy("doc_id", "lang").collect())
    return [row.passage.encode() for row in rows], [row.lang for row in rows]


def predict(docs: DataFrame, model: ByteLabeller | None, rows: int = 2048) -> DataFrame:
    """The language of each whole text and its share of the probability, the
    mean over all bytes.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything without a model. Repeated rows are labelled each; further
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = as_bytes(batch.column("text"))
            codes, owner = windows(texts)
            total = np.zeros((len(texts), len(model.labels)))
            for at in range(0, len(codes), rows):
                np.add.at(total, owner[at:at + rows], model.label(codes[at:at + rows]))
            best = total.argmax(axis=1)
            share = total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-9)
            yield pa.record_batch([batch.column("doc_id"), pa.array([model.labels[k] for k in best]),
                                   pa.array(np.minimum(share, 1.0)), batch.column("has_letter")],
                                  names=["doc_id", "lang_pred", "score", "has_letter"])

    marked = identified_text(docs).withColumn("has_letter", F.col("text").rlike(r"\p{L}"))
    if model is None:
        labelled = marked.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), "has_letter")
    else:
        labelled = marked.mapInArrow(run, "doc_id long, lang_pred string, score double, has_letter boolean")
    return labelled.select(
        "doc_id", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(key: Column) -> Column:
    """One document in four is kept from learning."""
    return F.crc32(key.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document. The network learns from the
    text and language of documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    texts, labels = learning_sample(docs.where(~held_out(F.col("doc_id"))))
    model = train(texts, labels) if texts else None
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
