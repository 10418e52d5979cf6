"""Corpus-wide counts of hashed items, delivered back to the documents that hold them.

A plain join of every n-gram with its count would shuffle one row per n-gram twice.  Here
documents are first gathered into chunks of a few megabytes, one row each.  A chunk asks for
the counts of its distinct items, as sorted hashes cut into ranges; each range adds up the
counts of all chunks and answers in the order asked.  So an item costs about six bytes on the
way out and next to nothing on the way back, hot items are added up within a chunk first, and
a chunk finds its answers by position.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendakit.llm.store import saved
from agendakit.llm.words import mix, text_slices, utf8

CHUNK_BYTES = 8 << 20
CHUNKS_PER_RANGE = 4
CHUNK = "chunk long, keys array<string>, sizes binary, bytes long, text binary"
FAN_OUT = 1024
ASK = "kind int, place long, asker long, range long, width int, hashes binary, counts binary"
ASKED = pa.schema({"kind": pa.int32(), "place": pa.int64(), "asker": pa.int64(), "range": pa.int64(),
                   "width": pa.int32(), "hashes": pa.binary(), "counts": pa.binary()})
ANSWER = "kind int, asker long, range long, width int, counts binary, distinct long, total long"


def gather_chunks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Write the documents as one row per chunk of about 8 MB of text, compressed.

    Keys are stored as text, since pandas would turn whole numbers beside a null into floats.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, number = pa.Codec("zstd", compression_level=3), TaskContext.get().partitionId() << 32
        keys: list[str | None] = []
        sizes: list[np.ndarray] = []
        bodies: list[bytes] = []
        held = 0

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([keys], pa.list_(pa.string())),
                pa.array([np.concatenate(sizes).astype(np.int32).tobytes()], pa.binary()), pa.array([held], pa.int64()),
                pa.array([codec.compress(b"".join(bodies), asbytes=True)], pa.binary())],
                names=["chunk", "keys", "sizes", "bytes", "text"])

        for batch in batches:
            for part in text_slices(batch, "text", CHUNK_BYTES // 4):
                data, at = utf8(part.column("text"))
                keys += part.column("key").cast(pa.string()).to_pylist()
                sizes.append(np.diff(at))
                bodies.append(data.tobytes())
                held += len(data)
                if held >= CHUNK_BYTES:
                    yield chunk()
                    keys, sizes, bodies, held, number = [], [], [], 0, number + 1
        if keys:
            yield chunk()

    slim = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    return saved(slim.mapInArrow(gather, CHUNK), "text-chunks")


def _with_keys(row: dict) -> dict:
    return row | {"keys": [None if k is None else int(k) for k in row["keys"]]}


def open_chunk(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a chunk's texts end to end, and where each begins (with the total)."""
    sizes = np.frombuffer(row["sizes"], np.int32)
    data = pa.Codec("zstd").decompress(row["text"], decompressed_size=row["bytes"], asbytes=True) if row["bytes"] else b""
    return np.frombuffer(data, np.uint8), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _shorten(hashes: np.ndarray, width: int) -> bytes:
    """The upper ``width`` bytes of ascending hashes, all lowest bytes first and all highest last.

    The highest bytes of neighbours are mostly equal, so side by side they compress to little.
    """
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:].T.tobytes()


def _lengthen(raw: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(raw) // width, 8), np.uint8)
    out[:, 8 - width:] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def _requests(asker: int, kind: int, hashes: np.ndarray, counts: np.ndarray, width: int, ranges: int, span: int) -> dict:
    """Cut an asker's ascending hashes into rows, one for each stretch of ``span`` ranges that holds any."""
    home = (((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)) // np.uint64(span)
    full, cuts = np.unique(home, return_index=True)
    group = int(mix(np.array([asker], np.uint64))[0]) % span
    edges = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(hashes)]))
    return {"kind": [kind] * len(full), "place": [r * span + group for r in full.tolist()], "asker": [asker] * len(full),
            "range": full.astype(np.int64), "width": [counts.itemsize] * len(full),
            "hashes": [_shorten(hashes[a:b], width) for a, b in edges], "counts": [counts[a:b].tobytes() for a, b in edges]}


def _numbers(rows: pd.DataFrame) -> np.ndarray:
    return np.concatenate([np.frombuffer(c, f"<u{w}") for c, w in zip(rows["counts"], rows["width"])])


def _narrow(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.uint32 if counts.max() < 2**32 else np.uint64)


def _added(asked: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of all rows in ascending order, their summed counts, and each asked hash's place there."""
    hashes = np.concatenate([_lengthen(x, width) for x in asked["hashes"]])
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    sums = np.add.reduceat(_numbers(asked)[order].astype(np.int64), np.flatnonzero(first))
    at = np.empty(len(order), np.int64)
    at[order] = np.cumsum(first) - 1
    return hashes[first], sums, at


def _answers(asked: pd.DataFrame, counts: np.ndarray, width: int, distinct: int, total: int) -> pd.DataFrame:
    """Deal ``counts``, in the order asked, out to the rows that asked."""
    counts = _narrow(counts)
    cuts = np.cumsum([len(x) // width for x in asked["hashes"]])[:-1]
    out = asked[["kind", "asker", "range"]].copy()
    out["width"] = counts.itemsize
    out["counts"] = [x.tobytes() for x in np.split(counts, cuts)]
    out["distinct"], out["total"] = pd.array([None] * len(out), "Int64"), pd.array([None] * len(out), "Int64")
    out.iloc[0, 5], out.iloc[0, 6] = distinct, total
    return out


def exchange_counts(chunks: DataFrame, items: Callable[[dict], list[tuple[np.ndarray, np.ndarray]]],
                    widths: list[int]) -> DataFrame:
    """Add up the counts of items over all chunks, and answer each chunk.

    ``items`` maps a chunk's row to, for each kind, its distinct hashes in ascending order and
    their counts there.  ``widths`` says how many bytes of each kind's hash are compared.
    Returns (chunk, kind, range, width, counts, distinct, total): counts are unsigned numbers of
    ``width`` bytes (4, or 8 where a sum needs them) in the order of the chunk's hashes within that range; distinct and total,
    the items with a count above 0 and their sum, stand on some rows, each item on one, and are null on the others.

    The number of ranges grows with the corpus.  A chunk never cuts its items into more than
    ``FAN_OUT`` rows: beyond that, groups of chunks first add up their counts for a stretch of
    ranges, and the groups ask on.  So rows grow in proportion to the text, and every task
    holds about ``CHUNKS_PER_RANGE`` chunks' worth of items.
    """
    ranges, hops = max(1, chunks.count() // CHUNKS_PER_RANGE), 1
    while FAN_OUT ** hops < ranges:
        hops += 1
    fan = math.ceil(ranges ** (1 / hops))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = _with_keys({c: batch.column(c)[i].as_py() for c in batch.schema.names})
                for kind, (hashes, counts) in enumerate(items(row)):
                    yield pa.RecordBatch.from_pydict(_requests(
                        row["chunk"], kind, hashes, counts.astype(np.uint32), widths[kind], ranges, fan ** (hops - 1)), ASKED)

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        width = widths[int(asked["kind"].iat[0])]
        _, sums, at = _added(asked, width)
        return _answers(asked, sums[at], width, int((sums > 0).sum()), int(sums.sum()))

    def hop(asked: DataFrame, left: int) -> DataFrame:
        if left == 0:
            return saved(asked.groupBy("kind", "place").applyInPandas(answer, ANSWER), "counts")

        def ask_on(asked: pd.DataFrame) -> pd.DataFrame:
            kind, place = int(asked["kind"].iat[0]), int(asked["place"].iat[0])
            hashes, sums, _ = _added(asked, widths[kind])
            return pd.DataFrame(_requests(place, kind, hashes, _narrow(sums), widths[kind], ranges, fan ** (left - 1)))

        def pass_back(asked: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            width = widths[int(asked["kind"].iat[0])]
            counts = _numbers(answers.sort_values("range"))[_added(asked, width)[2]]
            return _answers(asked, counts, width, int(answers["distinct"].sum()), int(answers["total"].sum()))

        asked = saved(asked, "asked")
        places = asked.groupBy("kind", "place")
        answers = hop(places.applyInPandas(ask_on, ASK), left - 1).withColumnRenamed("asker", "place")
        return saved(places.cogroup(answers.groupBy("kind", "place")).applyInPandas(pass_back, ANSWER), "counts")

    return hop(chunks.mapInArrow(ask, ASK), hops - 1).withColumnRenamed("asker", "chunk")


def with_counts(chunks: DataFrame, answers: DataFrame, use: Callable[[dict, list[np.ndarray]], Iterator[pd.DataFrame]],
                kinds: int, schema: str) -> DataFrame:
    """Run ``use(row, counts)`` on every chunk; counts holds each kind's answers in hash order."""
    def meet(_, chunk: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        answer = answer.sort_values("range")
        read = [np.frombuffer(c, f"<u{w}") for c, w in zip(answer["counts"], answer["width"])]
        counts = [np.concatenate([np.zeros(0, np.uint32), *(c for c, k in zip(read, answer["kind"]) if k == kind)])
                  for kind in range(kinds)]
        return use(_with_keys(chunk.iloc[0].to_dict()), counts)

    slim = answers.select("chunk", "kind", "range", "width", "counts")
    return chunks.groupBy("chunk").cogroup(slim.groupBy("chunk")).applyInPandas(meet, schema)
