"""Token ids in files of length-delimited records, with an offset index.

A record is::

    8 bytes   length of the payload
    4 bytes   masked checksum of these 8 bytes
    payload   1 byte whether there is a document id, 8 bytes document id (or 0),
              1 byte width of a token id, the token ids
    4 bytes   masked checksum of the payload
    1 byte    line end

with little-endian integers.  The mask rotates a CRC-32 by 15 bits and adds a
constant, so that a checksum of data that holds checksums stays sound.  Spark
writes the files as rows of text, so they can go to any store it can reach and
a repeated task leaves no half-written file.  The index names file and
position of every record, for reads in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxtwin.llm.tokenizers import word_encoder
from wxtwin.llm.words import in_chunks

FILE_BYTES = 16 << 20      # text per file
_HEAD = struct.Struct("<QI")
_START = struct.Struct("<?qB")


def masked_checksum(data) -> int:
    c = zlib.crc32(data)
    return ((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """A record without its line end."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = _START.pack(doc_id is not None, doc_id or 0, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return (length + struct.pack("<I", masked_checksum(length)) + payload
            + struct.pack("<I", masked_checksum(payload)))


def record_at(data, position: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Document id (None if it has none), token ids and end of the record at
    ``position`` of a buffer; raises ValueError when a checksum does not match."""
    length, check = _HEAD.unpack_from(data, position)
    begin = position + _HEAD.size
    if check != masked_checksum(data[position:position + 8]):
        raise ValueError(f"damaged length at {position}")
    payload = data[begin:begin + length]
    if struct.unpack_from("<I", data, begin + length)[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at {position}")
    has_id, doc_id, width = _START.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(payload, dtype=f"<u{width}", offset=_START.size), begin + length + 5


def write_records(docs: DataFrame, vocabulary: str, path: str, end_id: int = 2,
                  file_bytes: int = FILE_BYTES) -> None:
    """Write the ids of every document, each followed by ``end_id``, in order
    of ``doc_id`` to ``<path>/records`` and the index to ``<path>/index``.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty, and documents
    whose id is null come first.  ``path`` must not exist.  Files take about ``file_bytes`` of text each.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # A few megabytes of text at a time, so that little waits in memory.
            for i, t in in_chunks(b.column("text")):
                ids, at = word_encoder(vocabulary).encode(t)
                rows = zip(b.column("doc_id")[i:i + t.count].to_pylist(), at[:-1], at[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([frame(d, np.append(ids[s:e], np.uint32(end_id))) for d, s, e in rows],
                              pa.binary())], names=["record"])

    (docs.select("doc_id", "text").repartitionByRange(int(size // file_bytes) + 1, "doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(records, "record binary")
     .select(F.col("record").cast("string")).write.text(f"{path}/records"))
    read_records(spark, path).drop("ids").write.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records: ``file``, ``position`` and ``n_bytes`` in it, ``doc_id``,
    ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(b.column("path").to_pylist(), b.column("content")):
                data, at, rows = memoryview(content.as_buffer()), 0, []
                while at < len(data) or rows:
                    if at < len(data):
                        doc_id, ids, end = record_at(data, at)
                        rows.append((name, at, end - at, doc_id, len(ids), ids.astype("<u4").tobytes()))
                        at = end
                    if len(rows) == 2000 or at >= len(data):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), (
                                pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                            names=["file", "position", "n_bytes", "doc_id", "n_tokens", "ids"])
                        rows = []
    return (spark.read.format("binaryFile").load(f"{path}/records").select("path", "content")
            .mapInArrow(parse, "file string, position long, n_bytes long, doc_id long, n_tokens long, "
                               "ids binary"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index with ``start``, the number of ids in all records before."""
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    # One row a file, so this window without partitions stays small.
    files = files.select("file", (F.sum("n").over(Window.orderBy("first", "file")) - F.col("n")).alias("before"))
    w = Window.partitionBy("file").orderBy("position")
    return (index.withColumn("in_file", F.sum("n_tokens").over(w) - F.col("n_tokens")).join(files, "file")
            .select("file", "position", "n_bytes", "doc_id", "n_tokens",
                    (F.col("before") + F.col("in_file")).alias("start")))
