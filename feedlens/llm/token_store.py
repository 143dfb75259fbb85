"""A token store: the ids of a corpus in fixed-size blocks of compressed bit or byte planes.

The texts are encoded in ascending order of doc_id. Each task writes one shard, which cuts its ids into
blocks. A block is transposed, so that all lowest bytes (or bits) of its ids come first, then all second
ones, and so on; each plane is compressed by itself. High planes of small ids are nearly all zero, so they
take next to no room.

The store is a Parquet table, one row for each block: ``shard``, ``block``, ``first`` (position of its first
id in the shard), ``n_ids``, ``planes``, and ``docs``, the pieces of documents that the block holds. These
columns are the index: a reader that wants some documents or positions decodes only their blocks. Spark
commits a shard when its task ends, so lost executors leave no half-written files.

Rows with a null or repeated doc_id keep an entry of their own. A null text counts as empty and holds the end
id alone. An empty table gives an empty store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.text import encoded_batches, returning_memory, text_bytes, whole_text, word_encoder
from feedlens.session import ship_package

BLOCK_IDS = 1 << 16
SHARD_TEXT_BYTES = 16 << 20

STORE = ("shard int, block int, first long, n_ids int, planes array<binary>, "
         "docs array<struct<doc_no:int,doc_id:long,part:int,at:int,length:int,parts_follow:boolean>>")
_DOCS = pa.list_(pa.struct([("doc_no", pa.int32()), ("doc_id", pa.int64()), ("part", pa.int32()),
                            ("at", pa.int32()), ("length", pa.int32()), ("parts_follow", pa.bool_())]))
_STORE = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()),
                    ("planes", pa.list_(pa.binary())), ("docs", _DOCS)])


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of unsigned 32-bit ids, lowest first: 32 bit planes or 4 byte planes."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        planes = np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1)
    else:
        planes = octets.T
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(expand(p), np.uint8) for p in planes])
    if len(planes) == 32:
        octets = np.packbits(np.unpackbits(rows, axis=1, count=n_ids).T, axis=1, bitorder="little")
    else:
        octets = rows.T
    return np.ascontiguousarray(octets).view("<u4").ravel()


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                      block_ids: int = BLOCK_IDS, bits: bool = False) -> None:
    """Encode every text of ``docs`` and write the store to the new folder ``path``."""
    ship_package(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        held, pieces, first, block, doc_no = bytearray(), [], 0, 0, 0

        def row(n: int) -> pa.RecordBatch:
            ids = np.frombuffer(bytes(held[:4 * n]), "<u4")
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "first": first, "n_ids": n,
                "planes": to_planes(ids, bits), "docs": pieces}], schema=_STORE)

        for batch in batches:
            rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for (doc_id, _), ids in encoded_batches(rows, encoder, end_id):
                done, part, total = 0, 0, len(ids) // 4
                while done < total:
                    at = len(held) // 4
                    n = min(total - done, block_ids - at)
                    held += ids[4 * done:4 * (done + n)]
                    done += n
                    pieces.append({"doc_no": doc_no, "doc_id": doc_id, "part": part, "at": at, "length": n,
                                   "parts_follow": done < total})
                    part += 1
                    if at + n == block_ids:
                        yield row(block_ids)
                        held, pieces, first, block = bytearray(), [], first + block_ids, block + 1
                doc_no += 1
        if held:
            yield row(len(held) // 4)

    shards = 1 + text_bytes(docs) // SHARD_TEXT_BYTES
    ordered = (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
               .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(returning_memory(blocks), STORE).write.option("compression", "uncompressed").parquet(path)


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before), n_tokens, ids_crc32 and ids.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers. ``ids`` holds
    these bytes; without ``with_ids`` it is left out, and only documents that span blocks move their ids.
    """
    ship_package(spark)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, out = from_planes(row["planes"], row["n_ids"]).tobytes(), []
                for d in row["docs"]:
                    ids = data[4 * d["at"]:4 * (d["at"] + d["length"])]
                    whole = d["part"] == 0 and not d["parts_follow"]
                    out.append((row["shard"], d["doc_no"], d["doc_id"], row["first"] + d["at"], d["part"],
                                d["length"], zlib.crc32(ids) if whole else None,
                                None if whole and not with_ids else ids))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["shard", "doc_no", "doc_id", "at", "part", "length", "crc", "ids"]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    store = spark.read.schema(STORE).parquet(path)
    found = (store.mapInArrow(pieces, "shard int, doc_no int, doc_id long, at long, part int, length long, "
                                      "crc long, ids binary")
             .groupBy("shard", "doc_no")
             .agg(F.first("doc_id").alias("doc_id"), F.min("at").alias("at"), F.sum("length").alias("n_tokens"),
                  F.max("crc").alias("crc"),
                  F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts")))
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    # One row for each shard: how many ids all shards before it hold.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (store.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    out = found.join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens",
        F.coalesce("crc", F.crc32(joined)).alias("ids_crc32"), *([joined.alias("ids")] if with_ids else []))
    return out
