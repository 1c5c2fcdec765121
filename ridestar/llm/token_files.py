"""Token ids of a corpus as flat binary files that can be memory-mapped.

A written corpus is a folder with, for each partition ``p`` of the ascending
document order:

- ``ids-p.bin``: the token ids of its documents, one after another, as
  little-endian unsigned integers of 2 or 4 bytes;
- ``offsets-p.bin``: little-endian 64-bit positions, one for each document's
  start and one for the end, counted in ids from the start of the corpus.

A partition's first position is the sum of all ids in the partitions before
it. The documents' own ids are in the table that ``write_tokens`` returns.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridestar.llm.bpe import default_tokenizer, read_vocabulary, worker_encoder
from ridestar.llm.tables import read_table, saved
from ridestar.session import fresh_dir

#: Documents that a reading task hands on at once.
ROWS = 1_000


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _write(folder: str, name: str, chunks: Iterator[bytes]) -> None:
    """Write a file under a name of this attempt, then give it its own name.

    A repeated or speculative task writes the same bytes, so whichever is
    renamed last leaves the same file.
    """
    store, path = _place(folder)
    store.create_dir(path, recursive=True)
    attempt = posixpath.join(path, f"_{name}.{TaskContext.get().taskAttemptId()}")
    with store.open_output_stream(attempt) as out:
        for chunk in chunks:
            out.write(chunk)
    store.move(attempt, posixpath.join(path, name))


def _mapped(folder: str, name: str, dtype: np.dtype) -> np.ndarray:
    """A file's numbers: mapped into memory where the folder is a local path, else read."""
    store, path = _place(folder)
    file = posixpath.join(path, name)
    if not store.get_file_info(file).size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(file, dtype, mode="r")
    with store.open_input_file(file) as source:
        return np.frombuffer(source.read_buffer(), dtype)


def short_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u2").tobytes()


def long_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def id_width(tokenizer_path: str) -> int:
    """Bytes that the largest id of a vocabulary needs: 2 or 4."""
    return 2 if Tokenizer.from_buffer(read_vocabulary(tokenizer_path)).get_vocab_size() <= 1 << 16 else 4


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", width: int = 4) -> DataFrame:
    """Encode all texts into ``folder`` in ascending document order.

    Every document's ids are those of the tokenizers library without added
    special tokens, then ``end_id``; a null text is empty. Null document ids
    come first, and rows that share an id are ordered by their texts' hashes.
    Returns ``(part, row, id)``: the partition and place in it of every
    document. Other columns are ignored. ``folder`` must be reachable from all
    executors and is not emptied first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    dtype = np.dtype(f"<u{width}")
    end = np.array([end_id], dtype).tobytes()

    def stored(batches):
        encoder = worker_encoder(shared.value, short_ids if width == 2 else long_ids)
        part, keys, lengths = TaskContext.get().partitionId(), [], []

        def chunks():
            for batch in batches:
                keys.append(batch.column(0))
                for text in batch.column(1).to_pylist():
                    ids = b"".join([*encoder.parts(text), end])
                    lengths.append(len(ids) // width)
                    yield ids

        _write(folder, f"ids-{part:05d}.bin", chunks())
        row = 0
        for key in keys:
            rows = range(row, row := row + len(key))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(key), pa.int32()), pa.array(rows, pa.int64()), key,
                 pa.array(lengths[rows.start:rows.stop], pa.int64())], names=["part", "row", "id", "length"])

    def positioned(batches):
        lengths = [(b.column(0)[0].as_py(), b.column(1).to_numpy()) for b in batches if len(b)]
        if lengths:
            part = lengths[0][0]
            ends = bases.value[part] + np.cumsum(np.concatenate([n for _, n in lengths]))
            _write(folder, f"offsets-{part:05d}.bin",
                   iter([np.array([bases.value[part], *ends], "<u8").tobytes()]))
        yield pa.RecordBatch.from_arrays([pa.array([len(lengths)], pa.int32())], names=["batches"])

    order = ["id", F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    index = saved(ordered.mapInArrow(stored, "part int, row long, id long, length long"))
    # One number for each partition reaches the driver.
    totals = sorted(index.groupBy("part").agg(F.sum("length")).collect())
    starts = accumulate((n for _, n in totals), initial=0)
    bases = spark.sparkContext.broadcast({part: start for (part, _), start in zip(totals, starts)})
    # A saved partition holds the documents of one part, in order.
    index.select("part", "length").mapInArrow(positioned, "batches int").count()
    return index.drop("length")


def read_tokens(index: DataFrame, folder: str, width: int = 4) -> DataFrame:
    """Documents of a written corpus, read from its files.

    ``index`` is the table that ``write_tokens`` returned, or some of its rows.
    Returns ``(doc_id, start, n_tokens, ids)``; ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def opened(batches):
        part = ids = offsets = None
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                found = []
                for p, row, doc in zip(*(c.to_pylist() for c in batch.slice(at, ROWS).columns)):
                    if p != part:
                        part = p
                        ids = _mapped(folder, f"ids-{p:05d}.bin", np.dtype(f"<u{width}"))
                        offsets = _mapped(folder, f"offsets-{p:05d}.bin", np.dtype("<u8"))
                    base, start, end = int(offsets[0]), int(offsets[row]), int(offsets[row + 1])
                    found.append((doc, start, end - start, ids[start - base:end - base].astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return index.select("part", "row", "id").mapInArrow(
        opened, "doc_id long, start long, n_tokens long, ids binary")


def token_file_table(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """Write the tokens of all documents to files and describe what the files hold.

    One row per document: its place in the corpus, its number of ids with the
    end id 0, and a checksum of them.
    """
    tokenizer_path = tokenizer_path or default_tokenizer("byte_bpe_50k.json")
    folder, width = folder or fresh_dir(spark, "tokens"), id_width(tokenizer_path)
    index = write_tokens(read_table(spark, source_dir, "documents"), folder, tokenizer_path, width=width)
    return read_tokens(index, folder, width).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
