"""Find toxic spans with a linear-chain conditional random field, and score whole texts.

The field tags every word of a text as toxic or not.  Its emission weights are per word form
and stem, its transition weights say how readily toxic words follow each other.  Forward-backward
marginals give each word's probability; the text's score rises with the surest ones, and the
offsets of words above one half are the offending spans.

Labels come per text, not per word.  Words get theirs from them: a word is labelled toxic if it
stands in a toxic text and its form or stem is far commoner in toxic texts than in others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agendakit.llm.words import text_slices

TRAIN_TEXTS = 8000
TRAIN_BYTES = 8 << 20
MIN_TEXTS = 4
MIN_SHARE = 0.01
MIN_LIFT = 4.0
STEM = 5
HASHED = 1 << 16
EPOCHS = 30
MAX_FORMS = 500_000

_WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> tuple[int, int]:
    """Hashed features of a lower-case word: its form and its stem."""
    return _hash("w" + word), _hash("s" + word[:STEM])


def _hash(name: str) -> int:
    h = 2166136261
    for byte in name.encode():
        h = (h ^ byte) * 16777619 & 0xFFFFFFFF
    return (h ^ (h >> 15)) % HASHED


def marginals(logits: np.ndarray, begins: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """The probability that each word is toxic, for many texts end to end.

    ``logits`` is the emission score of toxic over not; ``begins`` marks each text's first word;
    ``trans[a, b]`` is the score of b after a.  The two-state recursions run over all words in
    blocks side by side: first the blocks' products, then the values at their borders, then the
    values inside.  The result is exact, and its cost is linear in the words.
    """
    n = len(logits)
    if not n:
        return np.zeros(0)
    emit = np.exp(np.clip(logits, -30, 30))
    move = np.exp(trans)

    def sweep(lead: np.ndarray, restart: np.ndarray, step: np.ndarray) -> np.ndarray:
        """Odds before each word: r -> lead * r, then through ``step``; 1 at a restart."""
        width = max(1, int(np.sqrt(n)))
        rows = -(-n // width)
        lead = np.pad(lead, (0, rows * width - n), constant_values=1.0).reshape(rows, width)
        restart = np.pad(restart, (0, rows * width - n), constant_values=True).reshape(rows, width)
        top, low = np.stack([np.ones(rows), np.zeros(rows)]), np.stack([np.zeros(rows), np.ones(rows)])
        for k in range(width):
            weighed = top * lead[:, k]
            new_top = weighed * step[1, 1] + low * step[0, 1]
            new_low = weighed * step[1, 0] + low * step[0, 0]
            size = new_top.sum(axis=0) + new_low.sum(axis=0)
            at = restart[:, k]
            top = np.where(at, 0.5, new_top / size)
            low = np.where(at, 0.5, new_low / size)
        odds, value = np.empty(rows), 1.0
        for r in range(rows):
            odds[r] = value
            value = (top[0, r] * value + top[1, r]) / (low[0, r] * value + low[1, r])
        out = np.empty((rows, width))
        for k in range(width):
            out[:, k] = odds
            weighed = odds * lead[:, k]
            odds = np.where(restart[:, k], 1.0, (weighed * step[1, 1] + step[0, 1]) / (weighed * step[1, 0] + step[0, 0]))
        return out.ravel()[:n]

    ends = np.append(begins[1:], True)
    before = sweep(emit, ends, move)
    after = sweep(emit[::-1], begins[::-1], move.T)[::-1]
    odds = before * emit * after
    return odds / (1 + odds)


@dataclass
class SpanTagger:
    """The fitted field: emission weights, transitions and the scale from words to texts."""

    weights: np.ndarray
    bias: float
    trans: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    forms: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"forms": {}}

    def _logit(self, word: str) -> float:
        a, b = _features(word.lower())
        self.forms[word] = value = float(self.weights[a] + self.weights[b] + self.bias)
        return value

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability for all texts end to end, and where each text begins (with the total)."""
        if len(self.forms) > MAX_FORMS:
            self.forms.clear()
        logits: list[float] = []
        at = [0]
        for text in texts:
            words = _WORD.findall(text)
            found = list(map(self.forms.get, words))
            if None in found:
                found = [self._logit(w) if v is None else v for w, v in zip(words, found)]
            logits += found
            at.append(len(logits))
        begins = np.zeros(len(logits) + 1, bool)
        begins[at] = True
        return marginals(np.array(logits), begins[:-1], self.trans), np.array(at)

    def evidence(self, p: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One number per text: the log-odds of its surest word."""
        top = np.full(len(at) - 1, 1e-6)
        full = np.flatnonzero(np.diff(at))
        if len(full):
            top[full] = np.clip(np.maximum.reduceat(p, at[full]), 1e-6, 1 - 1e-6)
        return np.log(top / (1 - top))

    def scores(self, p: np.ndarray, at: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.evidence(p, at) + self.scale[1], -30, 30)))


def distinct_texts(texts: list[str], toxic: list[int]) -> tuple[list[str], list[int]]:
    """Leave out near copies, so that a text copied often doesn't make its words look telling.

    A text goes if one of its four smallest hashes of word pairs, each under another
    permutation, was met before.
    """
    turns = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint64)
    met: list[set[int]] = [set() for _ in turns]
    kept = []
    for k, text in enumerate(texts):
        words = text.split()
        pairs = np.array([crc32(f"{a} {b}".encode()) for a, b in zip(words, [*words[1:], ""])] or [0], np.uint64)
        least = ((pairs[:, None] * turns) & np.uint64(0xFFFFFFFF)).min(axis=0).tolist()
        if not any(x in s for x, s in zip(least, met)):
            kept.append(k)
        for x, s in zip(least, met):
            s.add(x)
    return [texts[k] for k in kept], [toxic[k] for k in kept]


def word_labels(texts: list[str], toxic: list[int]) -> set[str]:
    """Lower-case words whose form or stem marks toxic texts.

    A mark stands in at least four toxic texts and 1 % of them, and its share of toxic texts,
    less two standard errors, is over four times its share of others, plus two.
    """
    held = [Counter(), Counter()]
    sizes, forms = [1, 1], set()
    for text, y in zip(texts, toxic):
        words = {w.lower() for w in _WORD.findall(text)}
        sizes[y] += 1
        held[y].update(words | {w[:STEM] + "-" for w in words})
        if y:
            forms |= words
    marks = {m for m, n in held[1].items() if n >= max(MIN_TEXTS, MIN_SHARE * sizes[1])
             and (n - 2 * n ** 0.5 + 0.5) / sizes[1] > MIN_LIFT * (held[0][m] + 2 * held[0][m] ** 0.5 + 0.5) / sizes[0]}
    return {w for w in forms if w in marks or w[:STEM] + "-" in marks}


def fit_tagger(texts: list[str], toxic: list[int]) -> SpanTagger:
    """Fit the field by gradient ascent on the likelihood of the words' labels.

    With no toxic text, or none with a telling word, every text scores near 0.
    """
    texts, toxic = distinct_texts(texts, toxic)
    listed = word_labels(texts, toxic)
    words = [[w.lower() for w in _WORD.findall(t)] for t in texts]
    flat = [w for ws in words for w in ws]
    if not listed or not flat:
        return SpanTagger(np.zeros(HASHED), -12.0, np.zeros((2, 2)), (1.0, 0.0))
    ids = {w: i for i, w in enumerate(dict.fromkeys(flat))}
    table = np.array([_features(w) for w in ids])
    form = np.array([ids[w] for w in flat])
    y = np.array([w in listed for w in ids], float)[form] * np.repeat(np.array(toxic, float), [len(w) for w in words])
    begins = np.zeros(len(flat) + 1, bool)
    begins[np.cumsum([0, *[len(w) for w in words]])] = True
    begins = begins[:-1]
    inside = ~begins[1:]
    model = SpanTagger(np.zeros(HASHED), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), np.zeros((2, 2)))
    pairs = np.array([[((y[:-1] == a) & (y[1:] == b) & inside).sum() for b in (0, 1)] for a in (0, 1)], float) + 1
    count = np.bincount(form, minlength=len(ids)).astype(float)
    total = np.bincount(form, y, len(ids))
    squares, seen = np.full(HASHED, 1e-8), np.bincount(table.ravel(), np.repeat(count, 2), HASHED) > 0
    for _ in range(EPOCHS):
        logit = model.weights[table].sum(axis=1) + model.bias
        p = marginals(logit[form], begins, model.trans)
        error = total - np.bincount(form, p, len(ids))
        slope = np.bincount(table.ravel(), np.repeat(error, 2), HASHED) - 1e-3 * model.weights
        squares += slope ** 2
        model.weights += np.where(seen, 1.5 * slope / np.sqrt(squares), 0)
        expected = np.array([[((q[:-1] * r[1:]) * inside).sum() for r in (1 - p, p)] for q in (1 - p, p)]) + 1
        model.trans = np.clip(model.trans + 0.2 * np.log(pairs / expected), -4, 4)
    x = model.evidence(*model.tag(texts))
    t, a, b = np.array(toxic, float), 1.0, 0.0
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = q * (1 - q) + 1e-6
        slope = np.array([((t - q) * x).sum() - 0.1 * a, (t - q).sum() - 0.1 * b])
        curve = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.linalg.solve(curve, slope)
        a, b = a + np.clip(step[0], -1, 1), b + np.clip(step[1], -5, 5)
    model.scale = (max(a, 1e-3), b)
    return model


def sample_labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, part: int, texts: int) -> list:
    """At most ``texts`` toxic and as many other labelled texts whose key's CRC-32 is not divisible
    by ``part``, chosen by a hash of the key, and at most 8 MB of text of either kind."""
    known = labels.where("toxic IS NOT NULL").groupBy(F.col(key).alias("_key")).agg(F.max("toxic").alias("toxic"))
    known = known.where(F.crc32(F.col("_key").cast("string").cast("binary")) % part != 0)
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("_key")).limit(texts) for y in (0, 1)]
    rows = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col(key) == F.col("_key")).select(
        F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), "toxic")
    sizes = rows.agg(*[F.sum(F.when(F.col("toxic") == y, F.octet_length("text"))) for y in (0, 1)]).first()
    share = F.create_map(*[F.lit(v) for y in (0, 1) for v in (y, min(1.0, TRAIN_BYTES / max(sizes[y] or 1, 1)))])
    return sorted(rows.where(F.pmod(F.xxhash64("key", F.lit(1)), F.lit(10_000)) < 10_000 * share[F.col("toxic")]).collect())


def tag_toxic_spans(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: int = 5,
                    train_texts: int = TRAIN_TEXTS) -> DataFrame:
    """Add score (0 to 1), predicted (1 from 0.5 on) and spans (offending offsets) to every document.

    ``labels`` holds the key and toxic (0 or 1).  The field learns from a bounded sample of the
    labelled texts whose key's CRC-32, as text, is not divisible by ``part``; every whole text is
    tagged.  spans holds begin and end in characters, end exclusive.  Null and empty texts score
    as texts without a toxic word.  Every row is scored on its own, repeated and keyless ones too;
    columns of ``docs`` named like a result are replaced.
    """
    model = fit_tagger(*(lambda rows: ([r.text for r in rows], [r.toxic for r in rows]))(
        sample_labelled(docs, labels, key, text, part, train_texts)))
    docs = docs.drop("score", "predicted", "spans")
    spans = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text):
                texts = [t or "" for t in batch.column(text).to_pylist()]
                p, at = model.tag(texts)
                scores = model.scores(p, at)
                found: list[list[dict]] = [[] for _ in texts]
                for k in np.unique(np.searchsorted(at, np.flatnonzero(p >= 0.5), "right") - 1).tolist():
                    sure = p[at[k]:at[k + 1]] >= 0.5
                    found[k] = [{"begin": m.start(), "end": m.end()} for m, s in zip(_WORD.finditer(texts[k]), sure) if s]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(found, spans)],
                    names=[*batch.schema.names, "score", "predicted", "spans"])

    added = StructType.fromDDL("score double, predicted int, spans array<struct<begin:int,end:int>>")
    return docs.mapInArrow(tag, StructType([*docs.schema.fields, *added.fields]))
