"""Token ids on disk: byte planes of fixed-size blocks, compressed plane by plane."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationframe.llm.storage import materialize
from stationframe.llm.tokens import text_encoder

ID_BYTES = 4
BLOCK_IDS = 1 << 16
COMPRESSION_LEVEL = 3
CHUNK_SCHEMA = (
    "shard int, chunk int, shard_start long, first_doc long, doc_ids array<long>, "
    "doc_lengths array<long>, n_ids long, planes array<binary>"
)

CHUNK_COLUMNS = [
    "shard", "chunk", "shard_start", "first_doc", "doc_ids", "doc_lengths", "n_ids", "planes",
]


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Compressed byte planes of little-endian 32-bit ids, four for each block.

    The first plane of a block holds the lowest byte of each of its ids, the next one the
    second byte, and so on. High planes are almost constant and take next to no room.
    """
    compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL)
    planes = []
    for at in range(0, len(ids), block_ids * ID_BYTES):
        block = np.frombuffer(ids[at : at + block_ids * ID_BYTES], np.uint8).reshape(-1, ID_BYTES)
        planes += [compressor.compress(plane.tobytes()) for plane in block.T]
    return planes


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    decompressor = zstandard.ZstdDecompressor()
    blocks = []
    for at in range(0, len(planes), ID_BYTES):
        rows = [np.frombuffer(decompressor.decompress(p), np.uint8) for p in planes[at : at + ID_BYTES]]
        blocks.append(np.stack(rows, axis=1).tobytes())
    return b"".join(blocks)


def write_token_chunks(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every document, append ``end_id`` and write the ids in ascending id order.

    The store at ``path`` is a Parquet folder of chunks. A chunk holds whole documents,
    at least ``BLOCK_IDS`` ids unless it is its shard's last: the byte planes of its ids
    and its part of the index (shard, chunk, place in the shard, ids and lengths of its
    documents). Reading only index columns skips the planes.

    Empty and NULL texts are the end id alone. Rows with a NULL id come first, repeated ids
    side by side. Other columns are ignored. An empty table gives an empty store.
    """
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_json)
        shard = TaskContext.get().partitionId()
        chunk, start, doc_ids, parts = 0, 0, [], []

        def finished() -> pd.DataFrame:
            ids = b"".join(parts)
            lengths = [len(p) // ID_BYTES for p in parts]
            n = len(ids) // ID_BYTES
            row = (shard, chunk, start, doc_ids[0], doc_ids, lengths, n, to_planes(ids))
            return pd.DataFrame([row], columns=CHUNK_COLUMNS).astype({"first_doc": "Int64"})

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                parts.append(encoder.encode(text) + end)
                size += len(parts[-1]) // ID_BYTES
                if size >= BLOCK_IDS:
                    yield finished()
                    chunk, start, size, doc_ids, parts = chunk + 1, start + size, 0, [], []
        if parts:
            yield finished()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(chunks, CHUNK_SCHEMA).write.parquet(path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per document.

    ``start`` counts the ids of all documents before it, in the order of the store;
    ``ids_crc32`` is the checksum of the decoded ids as little-endian 32-bit integers.
    """
    chunks = spark.read.parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    starts = materialize(shards.select("shard", before.alias("before")), "shard-starts")

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in batch.itertuples(index=False):
                ids = memoryview(from_planes(list(c.planes)))
                ends = np.cumsum(c.doc_lengths)
                begins = ends - c.doc_lengths
                sums = [crc32(ids[a * ID_BYTES : b * ID_BYTES]) for a, b in zip(begins, ends, strict=True)]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(c.doc_ids, "Int64"),
                        "start": c.before + c.shard_start + begins,
                        "n_tokens": c.doc_lengths,
                        "ids_crc32": sums,
                    }
                )

    return (
        chunks.join(starts, "shard")
        .select("before", "shard_start", "doc_ids", "doc_lengths", "planes")
        .mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )
