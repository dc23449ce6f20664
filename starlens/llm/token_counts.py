"""Token counts of every prefix of a text, stored so that questions about
truncation and budgets need no second encoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starlens.llm.texts import as_bytes, identified_text, read_table, text_slices
from starlens.llm.tokens import vocabulary_path, word_encoder


def prefix_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document, the exact token count of each prefix that ends a word.

    ``prefix_tokens[k]`` is the count of the text up to its k-th word's end and
    follows from ``prefix_tokens[k - 1]`` and the tokens of that word alone, so
    one pass fills the table. ``n_tokens`` is its last entry, ``n_bytes`` the
    length in UTF-8. Null and empty texts have no words: an empty table and
    zero counts. Repeated rows are counted each; further columns are ignored.

    With a vocabulary that merges across white space the whole text is the
    only prefix.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("prefix_tokens", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in text_slices(batches):
            texts = as_bytes(batch.column("text"))
            words = encoder.word_ids(texts)
            sizes = np.fromiter((len(ids) for text in words for ids in text), np.int64) >> 2
            starts = np.concatenate([[0], np.cumsum([len(text) for text in words])])
            running = np.concatenate([[0], np.cumsum(sizes)])
            base = running[starts]
            table = running[1:] - np.repeat(base[:-1], np.diff(starts))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(table, pa.int32()))], schema=schema)

    return identified_text(docs).mapInArrow(count, "doc_id long, n_bytes long, prefix_tokens array<int>").select(
        "doc_id", "n_bytes", F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long").alias("n_tokens"),
        "prefix_tokens")


def words_within(budget: int | Column, table: str = "prefix_tokens") -> Column:
    """How many leading words fit in ``budget`` tokens, from the stored table."""
    limit = F.lit(budget) if isinstance(budget, int) else budget
    return F.size(F.filter(table, lambda tokens: tokens <= limit))


def tokens_of_words(words: int | Column, table: str = "prefix_tokens") -> Column:
    """Tokens of the first ``words`` words (of all, if there are fewer)."""
    wanted = F.least(F.lit(words) if isinstance(words, int) else words, F.size(table))
    return F.when(wanted <= 0, 0).otherwise(F.get(table, wanted - 1))


def document_token_counts(spark: SparkSession, folder: str, max_tokens: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a sequence."""
    counts = prefix_counts(read_table(spark, folder, "documents"), vocabulary_path())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
