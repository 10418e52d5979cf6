"""Encode texts with a SentencePiece merge model, skipping some merges by a keyed hash.

A model trained on one fixed segmentation never sees how a word could also be cut.  Here every
candidate merge of two neighbouring pieces is skipped with a given probability; whether it is
depends on a hash of the seed, the text's key, the word's position in the text and the place in
the word, so a run can be repeated exactly, and a word that repeats is cut anew each time.  Merges are otherwise taken in the model's order, best score first and
leftmost among equals.  With probability 0 the ids are the library's own.  Whatever is skipped,
decoding gives back the text.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from agendakit.llm.words import mix, text_slices

SPACE = "▁"
MOST_WORDS = 1_000_000
LONG_WORD = 1024
_RUNS = re.compile(r" *[^ ]+| +")
_NONE = np.int64(1) << 40
_ALL = 2**64 - 1
_K1, _K2, _K3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _place(begin, middle, end) -> np.ndarray:
    """A number for the merge of two pieces at this place in a word."""
    return mix((begin.astype(np.uint64) * _K1) ^ (middle.astype(np.uint64) * _K2) ^ (end.astype(np.uint64) * _K3))


def _place_of(begin: int, middle: int, end: int) -> int:
    """The number of :func:`_place` for a single merge."""
    return _mix_one((begin * int(_K1) ^ middle * int(_K2) ^ end * int(_K3)) & _ALL)


def _mix_one(x: int) -> int:
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & _ALL
    x = (x ^ x >> 27) * 0x94D049BB133111EB & _ALL
    return x ^ x >> 31


def _split(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The bytes of runs of these sizes."""
    data, ends = values.tobytes(), (np.cumsum(sizes) * values.itemsize).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


_encoders: dict[tuple, "DropoutEncoder"] = {}


def encoder(path: str, dropout: float, seed: int) -> "DropoutEncoder":
    """The encoder of this Python process for a model file and its settings."""
    name = (path, dropout, seed)
    if name not in _encoders:
        _encoders[name] = DropoutEncoder(*name)
    return _encoders[name]


class _Numbers(dict):
    """Numbers new words in the order in which they are asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class DropoutEncoder:
    """Encodes word by word: no piece of these models goes on after a word's end."""

    def __init__(self, path: str, dropout: float, seed: int):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
                 for i in range(size)]
        self.size = size
        self.seed = mix(np.array([seed % 2**64], np.uint64))
        self.skip = np.uint64(min(max(dropout, 0.0), 1.0) * (2**53))
        self.ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that go on after a word's end")
        self.letters = {p: i for p, i in self.ids.items() if len(p) == 1 and p != SPACE} | {" ": self.ids[SPACE]}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        self.spelled = [p.replace(SPACE, " ").encode() if plain[i] else b"" for i, p in enumerate(pieces)]
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        order = {i: k for k, i in enumerate(sorted(self.ids.values(), key=lambda i: -model.get_score(i)))}
        pairs = sorted((self.ids[p[:k]] * size + self.ids[p[k:]], order[i], i) for p, i in self.ids.items()
                       for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)
        self.pairs, self.order, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.table: dict[int, tuple[int, int]] = {}
        self._forget()

    def _forget(self) -> None:
        self.words, self.plain = _Numbers(), []
        self.places, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Keep the ids and merges that new words have without skips."""
        ids, merges = [b""] * len(words), [b""] * len(words)
        for some in self._alike(words):
            for k, i, m in zip(some, *self._merge([" " + words[k] for k in some])):
                ids[k], merges[k] = i, m
        self.plain += ids
        self.places = np.concatenate([self.places, np.frombuffer(b"".join(merges), np.uint64)])
        self.count = np.concatenate([self.count, np.array([len(m) // 8 for m in merges], np.int64)])

    def _rank(self, left, right, place, key) -> tuple[np.ndarray, np.ndarray]:
        """The order of merging two pieces (or none), and the piece they make."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        good = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        if key is not None:
            good &= ~self._skipped(key, place)
        return np.where(good, self.order[at], _NONE), self.merged[at]

    def _skipped(self, key: np.ndarray, place: np.ndarray) -> np.ndarray:
        return (mix(key ^ place) >> np.uint64(11)) < self.skip

    def _merge_long(self, piece: np.ndarray, rank: np.ndarray, made: np.ndarray, whole: np.ndarray, key: int | None) -> list[int]:
        """Merge one long word in place, with a heap of candidates; returns the places of its merges."""
        if not self.table:
            self.table = dict(zip(self.pairs.tolist(), zip(self.order.tolist(), self.merged.tolist())))
        length, ids, skip, places = len(piece), piece.tolist(), int(self.skip), []
        after, before, alive = list(range(1, length + 1)), list(range(-1, length - 1)), [True] * length
        heap = [(r, a, a + 1, a + 2, new) for a, (r, new) in enumerate(zip(rank.tolist(), made.tolist())) if r < _NONE]
        heapq.heapify(heap)
        while heap:
            _, at, right, end, new = heapq.heappop(heap)
            if not alive[at] or after[at] != right or after[right] != end:
                continue
            ids[at], after[at], alive[right] = new, end, False
            places.append(_place_of(at, right, end))
            if end < length:
                before[end] = at
            for a, m in ((before[at], at), (at, end)):
                if a >= 0 and m < length:
                    found = self.table.get(ids[a] * self.size + ids[m]) if ids[a] >= 0 and ids[m] >= 0 else None
                    if found and (key is None or _mix_one(key ^ _place_of(a, m, after[m])) >> 11 >= skip):
                        heapq.heappush(heap, (found[0], a, m, after[m], found[1]))
        piece[:], whole[:] = ids, alive
        return places

    def _merge(self, words: list[str], key: np.ndarray | None = None) -> tuple[list[bytes], list[bytes]]:
        """The ids of words of equal length, merged side by side, and the places of the merges made.

        A word's key decides which merges it skips; without keys, none is.
        """
        n, length = len(words), len(words[0])
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, length)
        found, which = np.unique(points, return_inverse=True)
        known = np.array([self.letters.get(chr(c), -1) for c in found.tolist()], np.int64)
        piece = known[which.reshape(n, length)]
        after, before = (np.tile(np.arange(length) + k, (n, 1)) for k in (1, -1))
        rank, made = np.full((n, length), _NONE), np.zeros((n, length), np.int64)
        if length > 1:
            b = np.arange(length - 1)
            rank[:, :-1], made[:, :-1] = self._rank(piece[:, :-1], piece[:, 1:], _place(b, b + 1, b + 2), None if key is None else key[:, None])
        whole = np.ones((n, length), bool)
        live, rows, places = np.arange(n), [], []
        if length > LONG_WORD:
            for k in range(n):
                done = self._merge_long(piece[k], rank[k], made[k], whole[k], None if key is None else int(key[k]))
                rows.append(np.full(len(done), k))
                places.append(np.array(done, np.uint64))
            live = live[:0]
        while len(live):
            at = rank[live].argmin(axis=1)
            go = rank[live, at] < _NONE
            live, at = live[go], at[go]
            right = after[live, at]
            end = after[live, right]
            if key is None:
                rows.append(live)
                places.append(_place(at, right, end))
            piece[live, at] = made[live, at]
            whole[live, right] = False
            rank[live, right] = rank[live, at] = _NONE
            after[live, at] = end
            inner = end < length
            before[live[inner], end[inner]] = at[inner]
            left = before[live, at]
            outer = left >= 0
            w, a = np.concatenate([live[outer], live[inner]]), np.concatenate([left[outer], at[inner]])
            m = after[w, a]
            rank[w, a], made[w, a] = self._rank(piece[w, a], piece[w, m], _place(a, m, after[w, m]), None if key is None else key[w])
        ids = _split(piece[whole].astype(np.int32), whole.sum(axis=1))
        for k in np.flatnonzero(((piece < 0) & whole).any(axis=1)).tolist():
            spelled = [[i] if i >= 0 else [self.bytes[b] for b in words[k][j].encode("utf-8", "surrogatepass")]
                       for j, i in enumerate(piece[k].tolist()) if whole[k, j]]
            ids[k] = np.array([i for part in spelled for i in part], np.int32).tobytes()
        if key is not None:
            return ids, []
        rows = np.concatenate([np.zeros(0, np.int64), *rows])
        order = np.argsort(rows, kind="stable")
        return ids, _split(np.concatenate([np.zeros(0, np.uint64), *places])[order], np.bincount(rows, minlength=n))

    def _alike(self, words: list[str]) -> Iterator[list[int]]:
        """Which words to merge side by side: some of equal length at a time."""
        by_length: dict[int, list[int]] = {}
        for k, w in enumerate(words):
            by_length.setdefault(len(w), []).append(k)
        for length, alike in by_length.items():
            step = max(1, (1 << 17) // (length + 1))
            yield from (alike[k:k + step] for k in range(0, len(alike), step))

    def encode(self, texts: list[str], keys: list[int]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers; its key decides what is skipped.

        A text's words stand with the spaces before them.  The model's own sign for a space is
        spelled in bytes where the text holds it, so that it is not read back as a space.
        Each word's ids and merges without skips are kept for later texts.  They hold wherever
        none of these merges is skipped; the other words are merged anew.
        """
        cut = []
        for text in texts:
            words = text.split(" ") if text else []
            cut.append(words if "" not in words else [w[1:] for w in _RUNS.findall(" " + text)])
        flat = [w for words in cut for w in words]
        if len(self.words) > MOST_WORDS:
            self._forget()
        known = len(self.words)
        which = list(map(self.words.__getitem__, flat))
        self._learn(list(islice(self.words, known, None)))
        ids = list(map(self.plain.__getitem__, which))
        sizes = np.array([len(words) for words in cut], np.int64)
        ends = np.cumsum(sizes)
        if self.skip and flat:
            position = np.arange(len(flat)) - np.repeat(ends - sizes, sizes)
            key = mix(np.repeat(mix(np.array(keys, np.uint64) ^ self.seed), sizes) + position.astype(np.uint64) * _K1)
            anew = self._changed(np.array(which), key)
            words = [" " + flat[k] for k in anew.tolist()]
            for some in self._alike(words):
                for k, i in zip(anew[some].tolist(), self._merge([words[k] for k in some], key[anew[some]])[0]):
                    ids[k] = i
        return [b"".join(ids[end - size:end]) for end, size in zip(ends.tolist(), sizes.tolist())]

    def _changed(self, which: np.ndarray, key: np.ndarray) -> np.ndarray:
        """The words for which a merge that they would otherwise make is skipped."""
        first, count = (np.cumsum(self.count) - self.count)[which], self.count[which]
        changed = np.zeros(len(which), bool)
        left = np.flatnonzero(count)
        step = 0
        while len(left):
            skipped = self._skipped(key[left], self.places[first[left] + step])
            changed[left[skipped]] = True
            step += 1
            left = left[~skipped & (count[left] > step)]
        return np.flatnonzero(changed)

    def decode(self, ids: bytes) -> str:
        """The text of these ids."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in np.frombuffer(ids, np.int32).tolist()])[1:].decode("utf-8", "surrogatepass")


def encode_with_dropout(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Add token_ids (little-endian 32-bit numbers) and restored (whether they decode to the text).

    ``model`` is the path of a SentencePiece model of the merge type.  Equal texts under different
    keys are cut independently of each other; under equal keys, or none, they are cut alike.
    Null texts count as empty and have no ids; an empty table gives an empty result.  Every row is
    encoded on its own; columns of ``docs`` named like a result are replaced.  Texts and words may
    have any length: long words are merged with a heap.
    """
    docs = docs.drop("token_ids", "restored")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(model, dropout, seed)
        for whole in batches:
            for batch in text_slices(whole, text):
                texts = [t or "" for t in batch.column(text).to_pylist()]
                keys = [int.from_bytes(hashlib.blake2b(str(k).encode(), digest_size=8).digest(), "little")
                        for k in batch.column(key).to_pylist()]
                ids = words.encode(texts, keys)
                same = [words.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary()), pa.array(same)],
                                                 names=[*batch.schema.names, "token_ids", "restored"])

    added = StructType.fromDDL("token_ids binary, restored boolean")
    return docs.mapInArrow(encode, StructType([*docs.schema.fields, *added.fields]))
