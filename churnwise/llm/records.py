"""Token ids in length-delimited binary record files with an offset index.

File format, all integers little-endian. One record per document:

    8 bytes  payload length
    4 bytes  masked checksum of those 8 bytes
    payload  8 bytes document id, then the token ids, 4 bytes each
             (2 bytes each where the file's ``id_bytes`` in the index says so)
    4 bytes  masked checksum of the payload

A checksum is CRC-32, rotated right by 15 bits plus a constant, so that a
checksum of data which itself holds checksums stays informative. The index is a
Parquet table beside the files (file, part, position, doc_id, offset, size,
n_tokens, start): a training job shuffles its rows and reads single records by
offset. Documents lie in ascending ``doc_id`` order over all parts; ``start`` is
the number of ids before the document in that order.

Writing is safe under retries: each attempt of a task writes a file of its own,
and only the files that the committed index names count.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.batches import slices, utf8_texts
from churnwise.llm.tokens import chunk_ids

_MASK_DELTA = 0xA282EAD8
_FRAME = struct.Struct("<QI")
_CHECK = struct.Struct("<I")
_DOC_ID = struct.Struct("<q")
_NO_ID = -(2 ** 63)  # stands for a null document id inside a payload

INDEX_SCHEMA = "file string, part int, position long, doc_id long, offset long, size long, n_tokens long, id_bytes int"
READ_SCHEMA = "part int, position long, doc_id long, n_tokens long, start_in_part long, ids_crc32 long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + _CHECK.pack(masked_checksum(length)) + payload + _CHECK.pack(masked_checksum(payload))


def read_frame(stream) -> bytes | None:
    """The next payload of an open binary stream, or None at its end; raises on damage."""
    head = stream.read(_FRAME.size)
    if not head:
        return None
    length, check = _FRAME.unpack(head)
    if masked_checksum(head[:8]) != check:
        raise ValueError("damaged record length")
    payload = stream.read(length)
    tail = stream.read(_CHECK.size)
    if len(payload) != length or len(tail) != _CHECK.size or masked_checksum(payload) != _CHECK.unpack(tail)[0]:
        raise ValueError("damaged record")
    return payload


def _open(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _write_part(batches: Iterable[pa.RecordBatch], folder: str, tokenizer_file: str,
                end_id: int) -> Iterator[pa.RecordBatch]:
    part, name, out, offset, position = TaskContext.get().partitionId(), "", None, 0, 0
    ids = chunk_ids(tokenizer_file)
    width = 2 if max(ids.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    end = end_id.to_bytes(4, "little")
    try:
        for batch in slices(batches):
            if out is None:
                name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
                filesystem, root = _open(folder)
                filesystem.create_dir(root, recursive=True)
                out = filesystem.open_output_stream(f"{root}/{name}", buffer_size=1 << 20)
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), strict=True):
                tokens = np.frombuffer(ids.of_text(text) + end, dtype="<u4")
                record = frame(_DOC_ID.pack(_NO_ID if doc is None else doc) + tokens.astype(f"<u{width}").tobytes())
                out.write(record)
                rows.append((name, part, position, doc, offset, len(record), len(tokens), width))
                offset, position = offset + len(record), position + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), _INDEX_TYPES, strict=True)],
                names=[field.split()[0] for field in INDEX_SCHEMA.split(", ")])
    finally:
        if out is not None:
            out.close()


_INDEX_TYPES = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every whole ``text``, append ``end_id`` and write record files below ``folder``.

    ``folder`` is a new folder on storage that all executors reach. Returns the
    index, which is stored in ``folder/index``. A null text counts as empty, a
    null ``doc_id`` sorts first, repeated ids and rows are kept, an empty table
    gives an empty index; other columns are ignored.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(
        partial(_write_part, folder=f"{folder}/data", tokenizer_file=tokenizer_file, end_id=end_id), INDEX_SCHEMA)
    written.write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index with each document's place in the whole id stream."""
    index = spark.read.parquet(f"{folder}/index")
    before = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select(
        "part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("position")
    return index.join(before, "part").withColumn(
        "start", F.col("part_start") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).drop("part_start")


def _read_files(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    filesystem, root = _open(folder)
    for batch in batches:
        for name, part, width in zip(*(batch[c].to_pylist() for c in ("file", "part", "id_bytes")), strict=True):
            rows, position, start = [], 0, 0
            with filesystem.open_input_stream(f"{root}/{name}", buffer_size=1 << 20) as stream:
                while (payload := read_frame(stream)) is not None:
                    tokens = np.frombuffer(payload, dtype=f"<u{width}", offset=_DOC_ID.size)
                    doc = _DOC_ID.unpack_from(payload)[0]
                    rows.append((part, position, None if doc == _NO_ID else doc, len(tokens), start,
                                 zlib.crc32(tokens.astype("<u4").tobytes())))
                    position, start = position + 1, start + len(tokens)
                    if len(rows) == 10_000:
                        yield _read_rows(rows)
                        rows = []
            if rows:
                yield _read_rows(rows)


def _read_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32()] + [pa.int64()] * 5
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds, strict=True)],
                                      names=[field.split()[0] for field in READ_SCHEMA.split(", ")])


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records back, checking every checksum.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    files = spark.read.parquet(f"{folder}/index").groupBy("file", "part", "id_bytes").agg(
        F.sum("n_tokens").alias("tokens"))
    starts = files.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("part_start"))
    parallel = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    records = files.select("file", "part", "id_bytes").repartition(parallel, "file") \
        .mapInArrow(partial(_read_files, folder=f"{folder}/data"), READ_SCHEMA)
    return records.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
