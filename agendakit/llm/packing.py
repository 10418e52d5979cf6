"""Pack examples into training sequences under several limits at once.

Each sequence may hold so many tokens, so many segments and so many tokens that bear loss.
An example is a vector of those three demands.  While a sequence has room, it takes the
example whose demands have the largest dot product with the room left, both as shares of
the limits: large examples first, and those that use what is plentiful.  This suits
instruction data, where prompts take tokens but bear no loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendakit.llm.token_ids import encoder
from agendakit.llm.words import text_slices

MAX_TOKENS = 2048
POOL = 1024
POOL_SEQUENCES = 4
GOOD_FILL = 0.99

PIECES = ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


class SequencePacker:
    """Fills sequences from a pool of pieces; memory is bounded by the pool.

    A piece is (row, start, length, loss).  ``add`` takes a whole example and cuts full
    sequences off it while it exceeds a limit; the rest waits in the pool.  When the pool is
    full, sequences are filled and given out while they come out well filled; pieces of poor
    ones go back.  ``finish`` cuts what is left so that only the last sequence has a gap.
    """

    def __init__(self, limits: tuple[int, int, int], first_id: int):
        self.limits = np.array(limits, float)
        self.next_id = first_id
        self.pool: list[tuple[int, int, int, int]] = []
        self.waiting = 0  # tokens in the pool
        self.done: list[tuple[int, int, int, int, int]] = []

    def add(self, row: int, tokens: int, loss: int) -> None:
        """``loss`` tokens at the end of the example bear loss."""
        start, most = 0, int(min(self.limits[0], self.limits[2]))
        while tokens - start > most:
            self._close([(row, start, most)])
            start += most
        self.pool.append((row, start, tokens - start, min(loss, tokens - start)))
        self.waiting += tokens - start
        # Many tiny examples may not fill one sequence yet.
        if len(self.pool) >= POOL and self.waiting >= POOL_SEQUENCES * self.limits[0]:
            self._fill()
            self.waiting = sum(p[2] for p in self.pool)

    def _close(self, pieces: list[tuple[int, ...]]) -> None:
        offset = 0
        for row, start, length, *_ in pieces:
            self.done.append((row, start, length, self.next_id, offset))
            offset += length
        self.next_id += 1

    def _fill(self) -> None:
        pieces = self.pool
        need = np.array([(p[2], 1, p[3]) for p in pieces], float) / self.limits
        free = np.ones(len(pieces), bool)
        back: list[int] = []
        while free.any() and len(back) < POOL // 4:
            room, chosen = np.ones(3), []
            while True:
                fits = free & (need <= room + 1e-9).all(axis=1)
                if not fits.any():
                    break
                best = int(np.argmax(np.where(fits, need @ room, -1)))
                free[best] = False
                room -= need[best]
                chosen.append(best)
                if room[0] < 1 / self.limits[0]:
                    break
            if 1 - room.min() >= GOOD_FILL:
                self._close([pieces[i] for i in chosen])
            else:
                back += chosen
        left = [pieces[i] for i in [*back, *np.flatnonzero(free).tolist()]]
        self.pool = self._cut(left) if len(left) > POOL // 2 else left

    def _cut(self, pieces: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        """Fill sequences in order, cutting a piece where one ends; returns what doesn't fill another."""
        room, held = self.limits.copy(), []
        for row, start, length, loss in pieces:
            while length:
                take = int(min(length, room[0], room[2] + max(0, length - loss)))
                if take < 1 or room[1] < 1:
                    self._close(held)
                    room, held = self.limits.copy(), []
                    continue
                bears = max(0, take - max(0, length - loss))
                held.append((row, start, take, bears))
                room -= (take, 1, bears)
                start, length, loss = start + take, length - take, loss - bears
        return held

    def finish(self) -> None:
        while self.pool:
            before = len(self.pool)
            self._fill()
            if len(self.pool) == before:
                break
        rest = self._cut(self.pool)
        if rest:
            self._close(rest)
        self.pool = []

    def take(self) -> list[tuple[int, int, int, int, int]]:
        """The pieces of closed sequences since the last call: row, start, length, sequence, offset."""
        done, self.done = self.done, []
        return done


def pack_examples(docs: DataFrame, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text",
                  prompt: str | None = None, max_tokens: int = MAX_TOKENS, max_segments: int | None = None,
                  max_loss_tokens: int | None = None) -> DataFrame:
    """Encode each text, add ``end_id`` and pack all of it into sequences.

    By default a sequence may hold as many segments, and as many tokens that bear loss, as tokens.
    ``vocabulary`` is the path of a ``tokenizers`` file.  ``prompt`` names a text column whose
    tokens come first and bear no loss.  Returns one row per piece: the key, start (the
    example's ids before it), length, doc_tokens (all ids of the example), sequence_id, offset
    (its place in the sequence, gapless from 0) and ids (little-endian unsigned 32-bit).
    Null and empty texts are examples of ``end_id`` alone; null keys and repeated rows are
    packed like any other; an empty table gives an empty result.

    Each input partition is packed on its own, in its order, so a task that runs again after
    a lost executor gives the same sequences, and no row is shuffled.
    """
    limits = (max_tokens, max_segments or max_tokens, max_loss_tokens or max_tokens)
    columns = [F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text")]
    if prompt:
        columns.append(F.col(f"`{prompt}`").alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(vocabulary), np.uint32(end_id).tobytes()
        packer = SequencePacker(limits, TaskContext.get().partitionId() << 33)
        held: dict[int, tuple[int | None, bytes]] = {}

        def closed() -> Iterator[pa.RecordBatch]:
            done = packer.take()
            if done:
                row, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*done))
                whole = [held[i] for i in row.tolist()]
                cuts = zip(whole, (4 * start).tolist(), (4 * (start + length)).tolist())
                yield pa.RecordBatch.from_arrays([
                    pa.array([k for k, _ in whole], pa.int64()), pa.array(start), pa.array(length),
                    pa.array([len(ids) // 4 for _, ids in whole], pa.int64()), pa.array(sequence), pa.array(offset),
                    pa.array([ids[a:b] for (_, ids), a, b in cuts], pa.binary())], names=PIECES)
            waiting = {p[0] for p in packer.pool}
            for i in [i for i in held if i not in waiting]:
                del held[i]

        count = 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                prompts = part.column("prompt").to_pylist() if prompt else [None] * len(part)
                for k, asked, said in zip(part.column("key").to_pylist(), prompts, part.column("text").to_pylist()):
                    before, after = words.encode(asked or ""), words.encode(said or "") + end
                    held[count] = (k, before + after)
                    packer.add(count, len(before + after) // 4, len(after) // 4)
                    count += 1
                yield from closed()
        packer.finish()
        yield from closed()

    fields = ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in PIECES)
    return docs.select(*columns).mapInArrow(pack, fields).withColumnRenamed("key", key)
