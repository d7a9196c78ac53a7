"""Token ids in compact binary files, and back.

A file is a row of blocks, each complete in itself: a header of five 64-bit
numbers (mark, documents, ids, distinct ids, data bytes), the document ids, the
number of ids of each document, the distinct ids from the most to the least
frequent in the block, the control bytes, and the data bytes. An id is stored as
its frequency rank, in as few bytes as that takes, so the commonest 256 ids take
one byte. Four ids share a control byte, two bits each: the bytes taken less one.
All numbers are little-endian.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.tokens import encode_blocks, id_checksums, share_tokenizer
from daybook.sources.workspace import stage

MARK = int.from_bytes(b"TOKENID1", "little")

#: Written in place of a missing document id.
NO_ID = np.iinfo(np.int64).min

_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids by frequency, control bytes and data bytes."""
    counts = np.bincount(ids)
    table = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[table] = np.arange(len(table))
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    quads[: len(ids)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return table, control, ranks.view(np.uint8).reshape(-1, 4)[used]


def unpack_ids(table: np.ndarray, control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack_ids` stored."""
    sizes = _SIZES[control].ravel()[:n]
    starts = np.cumsum(sizes) - sizes
    ranks = data[starts].astype(np.uint32)
    for byte in range(1, int(sizes.max(initial=1))):
        longer = np.flatnonzero(sizes > byte)
        ranks[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return table[ranks]


def _write_block(file, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
    table, control, data = pack_ids(ids)
    header = np.array([MARK, len(doc_ids), len(ids), len(table), len(data)], "<i8")
    for part in (header, doc_ids.astype("<i8"), lengths.astype("<i8"), table, control, data):
        file.write(part.tobytes())


def read_blocks(path: str):
    """Document ids, the offsets of each document's ids, and the ids, block by block."""
    system, inner = fs.FileSystem.from_uri(path)
    with system.open_input_stream(inner) as file:
        while header := file.read(40):
            mark, documents, n, distinct, size = np.frombuffer(header, "<i8").tolist()
            if mark != MARK:
                raise ValueError(f"{path} is not a token file, or is damaged")
            take = lambda count, kind: np.frombuffer(file.read(count * np.dtype(kind).itemsize), kind)
            doc_ids, lengths = take(documents, "<i8"), take(documents, "<i8")
            table, control, data = take(distinct, "<u4"), take(-(-n // 4), "u1"), take(size, "u1")
            yield doc_ids, np.r_[0, np.cumsum(lengths)], unpack_ids(table, control, data, n)


def write_token_files(docs: DataFrame, folder: str, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Encodes ``docs`` (``doc_id, text``) into files under ``folder``, in ascending ``doc_id`` order.

    Returns the list of files, ``path, n_ids, before``, where ``before`` counts
    the ids in all earlier files. Only files on that list count: a task that is
    run again writes a new one. Every text, also an empty or null one, is
    followed by ``end_id``. A null ``doc_id`` comes first. Rows with equal
    ``doc_id`` are all kept, next to each other. No documents give no files.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def write(batches):
        path = f"{folder}/{uuid.uuid4().hex}.tokens"
        system, inner = fs.FileSystem.from_uri(folder)
        system.create_dir(inner, recursive=True)
        total = 0
        with system.open_output_stream(f"{inner}/{path.rpartition('/')[2]}") as file:
            for block, ids, offsets in encode_blocks(batches, shared.value, end_id):
                _write_block(file, block.column("doc_id").fill_null(NO_ID).to_numpy(), np.diff(offsets), ids)
                total += len(ids)
        if total:
            yield pa.record_batch(
                [pa.array([TaskContext.get().partitionId()]), pa.array([path]), pa.array([total])],
                names=["position", "path", "n_ids"],
            )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    written = ordered.sortWithinPartitions("doc_id").mapInArrow(write, "position long, path string, n_ids long")
    # One row per file.
    earlier = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return stage(written, "files").select("path", "n_ids", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))


def _read(files: DataFrame, columns, schema: str) -> DataFrame:
    def read(batches):
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                for doc_ids, offsets, ids in read_blocks(path):
                    yield pa.record_batch(
                        [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(before + offsets[:-1]), *columns(offsets, ids)],
                        names=schema.replace(",", "").split()[::2],
                    )
                    before += len(ids)

    return files.select("path", "before").repartition(max(1, files.count())).mapInArrow(read, schema)


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in ``files``; ``start`` counts the ids before it."""
    columns = lambda offsets, ids: [pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))]
    return _read(files, columns, "doc_id long, start long, ids array<int>")


def token_file_checksums(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, as read from ``files``."""
    columns = lambda offsets, ids: [pa.array(np.diff(offsets)), pa.array(id_checksums(ids, offsets[:-1], offsets[1:]))]
    return _read(files, columns, "doc_id long, start long, n_tokens long, ids_crc32 long")
