"""Token ids as framed binary records with an offset index.

A record file is a run of frames: the payload's length (8 bytes), a masked
checksum of these 8 bytes, the payload, and a masked checksum of the payload
(numbers are little-endian). A payload is one document's ids, 2 or 4 bytes
each, compressed. Documents lie in ascending order of id within a file and
from file to file. A separate Parquet index has each record's place, so a
trainer can read records in any order and a reader can tell a damaged frame.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.tokens import encoder, record_batch
from ordersmith.session import run_dir, text_batches

END_ID = 0
_HEAD = struct.Struct("<QI")
_TAIL = struct.Struct("<I")
#: Added to a rotated checksum, so that a checksum of data that itself holds
#: checksums stays meaningful; the value is that of the TFRecord format.
_MASK_DELTA = 0xA282EAD8

INDEX = "doc_id string, part int, file string, at long, size long, before long, n_tokens long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join(
        (size, _TAIL.pack(masked_checksum(size)), payload, _TAIL.pack(masked_checksum(payload)))
    )


def unframe(record: bytes) -> bytes:
    """The payload of a frame; raises ValueError if a checksum doesn't fit."""
    if len(record) < _HEAD.size + _TAIL.size:
        raise ValueError("record cut short")
    size, check = _HEAD.unpack_from(record)
    payload = record[_HEAD.size : -_TAIL.size]
    if check != masked_checksum(record[:8]) or size != len(payload):
        raise ValueError("damaged record length")
    if _TAIL.unpack(record[-_TAIL.size :])[0] != masked_checksum(payload):
        raise ValueError("damaged record")
    return payload


def pack_ids(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    wide = len(ids) > 0 and int(ids.max()) > 0xFFFF
    return (b"\4" if wide else b"\2") + compressor.compress(ids.astype("<u4" if wide else "<u2").tobytes())


def unpack_ids(payload: bytes) -> np.ndarray:
    raw = zstandard.ZstdDecompressor().decompress(payload[1:])
    return np.frombuffer(raw, f"<u{payload[0]}").astype("<u4")


def write_records(docs: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every text's ids, each followed by ``END_ID``, and return the index.

    Rows are sorted by id across files; rows without an id come first, and rows
    with equal ids are all written, next to each other. A null text is empty.
    ``folder`` must be reachable from every executor. Each task writes one file
    under a name of its own and lists it in its part of the index, so files of
    tasks that were lost or run twice are simply not in the index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(f"{folder}/records")
        store.create_dir(path)
        name = f"{part:06d}-{uuid.uuid4().hex}.records"
        encode, compressor, at, before = encoder(tokenizer).encode_all, zstandard.ZstdCompressor(1), 0, 0
        out = None
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}")
            rows = []
            for key, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True):
                ids = np.append(ids, np.uint32(END_ID))
                record = frame(pack_ids(ids, compressor))
                out.write(record)
                rows.append((key, part, name, at, len(record), before, len(ids)))
                at, before = at + len(record), before + len(ids)
            yield record_batch(rows, INDEX)
        if out:
            out.close()

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.withColumn("doc_id", F.col("doc_id").cast("string")).mapInArrow(write, INDEX)
    with text_batches(docs.sparkSession):
        written.withColumn("doc_id", F.col("doc_id").cast(kind)).write.parquet(f"{folder}/index")
    return read_index(docs, folder)


def read_index(like: DataFrame, folder: str) -> DataFrame:
    """The index, with ``start``: the ids of all documents before each one."""
    index = like.sparkSession.read.parquet(f"{folder}/index")
    # One row per file: the ids in the files before it.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("files_before"))
    return index.join(files, "part").select(
        "doc_id", "file", "at", "size", (F.col("files_before") + F.col("before")).alias("start"), "n_tokens"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) for the records that ``index``
    lists, in any order and number: each is read from its file at its place,
    checked and decoded. ``ids_crc32`` covers the ids as 4-byte numbers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(f"{folder}/records")
        for batch in batches:
            sizes, sums = [], []
            name, source = None, None
            for file, at, size in zip(batch["file"], batch["at"], batch["size"], strict=True):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, store.open_input_file(f"{path}/{file}")
                ids = unpack_ids(unframe(source.read_at(int(size), int(at))))
                sizes.append(len(ids))
                sums.append(zlib.crc32(ids.tobytes()))
            if source:
                source.close()
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": sizes, "ids_crc32": sums}
            )

    kind = index.schema["doc_id"].dataType.simpleString()
    rows = index.select(F.col("doc_id").cast("string").alias("doc_id"), "file", "at", "size", "start")
    found = rows.mapInPandas(read, "doc_id string, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))


def token_records(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the records of ``docs`` to a new shared folder and read them all back."""
    folder = run_dir(docs.sparkSession, "token-records")
    return read_records(write_records(docs, folder, tokenizer, doc_id, text), folder)
