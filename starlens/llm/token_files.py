"""Token ids of a corpus in compact binary files, and their reader.

A file holds blocks of whole documents, then an index, then its own length:

- a block: the ids of its documents as 64-bit words (see ``simple8b``)
- the index: little-endian 64-bit integers: documents d, blocks b, the d keys,
  the d lengths in ids, the b block lengths in documents, the b offsets in
  words, and the end of the last block
- the last 16 bytes: the index's offset in bytes and the signature

Since blocks start at known offsets and hold known counts, each is decoded on
its own in a few array operations.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starlens.llm import simple8b
from starlens.llm.texts import as_bytes, identified_text, read_table, staged, text_slices
from starlens.llm.tokens import vocabulary_path, word_encoder
from starlens.session import fresh_path

SIGNATURE = b"ids8bv01"
FILES = "path string, first_key long, documents long, tokens long"


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 1,
                      block_tokens: int = 1 << 20) -> DataFrame:
    """Write all documents in ascending order of ``doc_id``, one file a task,
    and return the list of files (path, first key, documents, tokens).

    Each document is its ids followed by ``end_id``; null and empty texts are
    that id alone. Rows with equal keys are all written, next to each other.
    Every attempt of a task writes a file of its own, and only finished tasks
    report theirs, so a lost executor leaves at most a file that no list names.
    An empty table gives no files. ``folder`` must be reachable by all
    executors and by pyarrow's file systems.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        ending = np.array([end_id], "<u4").tobytes()
        store, base = fs.FileSystem.from_uri(folder)
        out, name = None, f"ids-{uuid.uuid4().hex}.bin"
        keys, lengths, block_docs, offsets = [], [], [], [0]
        waiting: list[bytes] = []
        held = 0

        def flush() -> None:
            nonlocal waiting, held
            words = simple8b.encode(np.frombuffer(b"".join(waiting), "<u4"))
            out.write(words.astype("<u8").tobytes())
            block_docs.append(len(waiting))
            offsets.append(offsets[-1] + len(words))
            waiting, held = [], 0

        for batch in text_slices(batches):
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}")
            keys += batch.column("doc_id").to_pylist()
            for ids in encoder.ids(as_bytes(batch.column("text"))):
                waiting.append(ids + ending)
                lengths.append(len(ids) // 4 + 1)
                held += lengths[-1]
                if held >= block_tokens:
                    flush()
        if out is None:
            return
        if waiting:
            flush()
        index = np.array([len(keys), len(block_docs), *keys, *lengths, *block_docs, *offsets], "<i8")
        out.write(index.tobytes())
        out.write(np.array([offsets[-1] * 8], "<i8").tobytes() + SIGNATURE)
        out.close()
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array(keys[:1], pa.int64()),
                               pa.array([len(keys)], pa.int64()), pa.array([sum(lengths)], pa.int64())],
                              names=["path", "first_key", "documents", "tokens"])

    ordered = identified_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInArrow(run, FILES), "token-file-lists")


def read_index(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, lengths in ids, documents a block and block offsets of a file."""
    size = file.size()
    file.seek(size - 16)
    tail = file.read(16)
    if tail[8:] != SIGNATURE:
        raise ValueError("not a file of token ids, or an incomplete one")
    start = int(np.frombuffer(tail[:8], "<i8")[0])
    file.seek(start)
    index = np.frombuffer(file.read(size - 16 - start), "<i8")
    documents, blocks = int(index[0]), int(index[1])
    return tuple(np.split(index[2:], [documents, 2 * documents, 2 * documents + blocks]))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document: its key, the number of ids before it in the whole corpus,
    its own number of ids, and the ids as little-endian unsigned 32-bit
    integers. ``files`` is the list that the writer returned."""
    before = Window.orderBy("first_key", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    keys, lengths, block_docs, offsets = read_index(file)
                    done = 0
                    for block, count in enumerate(block_docs.tolist()):
                        file.seek(int(offsets[block]) * 8)
                        words = np.frombuffer(file.read(int(offsets[block + 1] - offsets[block]) * 8), "<u8")
                        own = lengths[done:done + count]
                        ends = np.cumsum(own)
                        ids = simple8b.decode(words, int(ends[-1])).astype("<u4").tobytes()
                        yield pa.record_batch(
                            [pa.array(keys[done:done + count]), pa.array(start + ends - own), pa.array(own),
                             pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), own.tolist())],
                                      pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"])
                        start += int(ends[-1])
                        done += count

    spread = placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents, read them back, and return each
    document's place and checksum as read."""
    files = write_token_files(read_table(spark, folder, "documents"), fresh_path(spark, "token-ids"),
                              vocabulary_path())
    return read_token_files(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
