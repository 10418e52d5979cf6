"""Token ids in files that give any single token without decoding its neighbours.

Ids are split into chunks of eight bits.  Level 0 holds the lowest chunk of every id, and a
bit per id says whether more follows; level 1 holds the next chunk of those ids that have
one, again with a bit each; and so on.  Every 512 bits, a directory holds how many bits were
set before.  To read token i, take its chunk, look at its bit, and if it is set, count the
set bits before it: that is the token's place on the next level.

The files are Parquet tables with one segment per row: the documents of a range of keys, in
order, with the levels of all their ids.  They are not compressed, so nothing must be unpacked first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendakit.llm.store import saved
from agendakit.llm.token_ids import encoder
from agendakit.llm.words import text_slices

BLOCK_BITS = 512
SEGMENT_TOKENS = 1 << 20
READS = 1 << 14
SEGMENT = ("part int, segment int, before long, n_tokens long, keys array<long>, sizes array<int>, "
           "chunks array<binary>, more array<binary>, ranks array<binary>")


def split_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """The chunks, continuation bits and rank directory of each level, for unsigned 32-bit ids."""
    chunks, more, ranks = [], [], []
    while True:
        chunks.append((ids & 0xFF).astype(np.uint8).tobytes())
        rest = ids >> 8
        longer = rest > 0
        bits = np.packbits(longer, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (BLOCK_BITS // 8)))
        counts = np.bitwise_count(bits.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.int64)
        more.append(bits.tobytes())
        ranks.append(np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.uint32).tobytes() if len(counts) else b"")
        if not longer.any():
            return chunks, more, ranks
        ids = rest[longer]


def tokens_at(chunks: list[bytes], more: list[bytes], ranks: list[bytes], places: np.ndarray) -> np.ndarray:
    """The ids at any places of a segment.  Each id costs one block of bits per level it uses."""
    out = np.zeros(len(places), np.uint32)
    rows = np.arange(len(places))
    places = np.asarray(places, np.int64)
    for level, (chunk, bits, rank) in enumerate(zip(chunks, more, ranks)):
        if not len(rows):
            break
        out[rows] |= np.frombuffer(chunk, np.uint8)[places].astype(np.uint32) << np.uint32(8 * level)
        bits = np.frombuffer(bits, np.uint8)
        longer = (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
        rows, places = rows[longer], places[longer]
        block = places // BLOCK_BITS
        inside = np.unpackbits(bits.reshape(-1, BLOCK_BITS // 8)[block], axis=1, bitorder="little")
        before = np.arange(BLOCK_BITS) < (places % BLOCK_BITS)[:, None]
        places = np.frombuffer(rank, np.uint32)[block].astype(np.int64) + (inside & before).sum(axis=1, dtype=np.int64)
    return out


def all_tokens(chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """Every id of a segment, from the last level to the first."""
    above = np.zeros(0, np.uint32)
    for chunk, bits in zip(reversed(chunks), reversed(more)):
        low = np.frombuffer(chunk, np.uint8).astype(np.uint32)
        longer = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(low), bitorder="little").view(bool)
        low[longer] |= above << np.uint32(8)
        above = low
    return above


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode every text, add ``end_id``, and write the ids in ascending order of key.

    Returns the table of segments as read back from its files; ``start`` is how many ids stand
    before a segment in all files.  Null and empty texts hold ``end_id`` alone.  Null keys come
    first; equal keys follow each other in order of their text.  An empty table gives no segment.

    Texts, not ids, are shuffled into ranges of keys, because they are smaller.
    """
    ordered = (docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(vocabulary), np.uint32(end_id).tobytes()
        part = TaskContext.get().partitionId()
        keys: list[int | None] = []
        bodies: list[bytes] = []
        number = held = before = 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(bodies), np.uint32)
            levels = split_levels(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([before], pa.int64()),
                pa.array([len(ids)], pa.int64()),
                pa.array([keys], pa.list_(pa.int64())), pa.array([[len(b) // 4 for b in bodies]], pa.list_(pa.int32())),
                *[pa.array([x], pa.list_(pa.binary())) for x in levels]],
                names=["part", "segment", "before", "n_tokens", "keys", "sizes", "chunks", "more", "ranks"])

        for batch in batches:
            for piece in text_slices(batch, "text"):
                for k, body in zip(piece.column("key").to_pylist(), piece.column("text").to_pylist()):
                    keys.append(k)
                    bodies.append(words.encode(body or "") + end)
                    held += len(bodies[-1]) // 4
                    if held >= SEGMENT_TOKENS:
                        yield segment()
                        keys, bodies, held, number, before = [], [], 0, number + 1, before + held
        if keys:
            yield segment()

    files = saved(ordered.mapInArrow(encode, SEGMENT), "token-files", compression="none")
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    begins = dict(zip([r.part for r in parts], accumulate([0, *[r.n for r in parts]])))
    begins = files.sparkSession.createDataFrame(list(begins.items()) or [(0, 0)], "part int, _begin long")
    # One row per file partition is little, so the levels themselves are never shuffled.
    return files.join(F.broadcast(begins), "part").withColumn("start", F.col("_begin") + F.col("before")).drop("_begin", "before")


def read_documents(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document of the files: key, start (ids before it), n_tokens, ids_crc32 and first_id.

    ``first_id`` is read alone, through the rank directory.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                s = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                raw = all_tokens(s["chunks"], s["more"]).tobytes()
                ends = np.cumsum(s["sizes"], dtype=np.int64)
                begins = ends - s["sizes"]
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                first = np.concatenate([tokens_at(s["chunks"], s["more"], s["ranks"], begins[k:k + READS])
                                        for k in range(0, len(begins), READS)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(s["keys"], pa.int64()), pa.array(s["start"] + begins), pa.array(ends - begins),
                    pa.array(sums, pa.int64()), pa.array(first.astype(np.int64))],
                    names=["key", "start", "n_tokens", "ids_crc32", "first_id"])

    return (files.select("keys", "sizes", "chunks", "more", "ranks", "start")
            .mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long, first_id long").withColumnRenamed("key", key))
