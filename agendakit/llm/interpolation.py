"""Score texts with a word trigram model whose estimates are mixed by deleted interpolation.

P(w | g h) = a_b c(g h w) / c(g h) + b_b c(h w) / c(h) + c_b c(w) / N + d_b / (V + 1), where the
weights depend on the bucket b of how often the context was seen (g h, or h alone where g h is
new): the more, the more its own counts are worth.  The weights are learned by expectation-maximisation on held-out counts: each
training document is scored with its own counts deleted from the corpus counts.

For the weights, only the ratios between the three estimates matter.  They are counted over
all training documents on a fine grid of logarithms, so that the table that reaches the driver
is bounded by the grid, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendakit.llm.counts import exchange_counts, gather_chunks, open_chunk, with_counts
from agendakit.llm.store import saved
from agendakit.llm.words import mix, word_hashes

BUCKETS = 24
GRID_STEPS = 2
ESTIMATES = ["triple", "pair", "single"]
ROUNDS = 200
_END = np.uint64(0xE0D0)
_START = np.uint64(0x57A7)
_ODD = np.uint64(0x9E3779B97F4A7C15)
SMOOTH = 0.1


class _Tokens:
    """A chunk's tokens: hashes of each, of each with the one before it and with the two before it."""

    def __init__(self, row: dict):
        data, at = open_chunk(row)
        words, begin = word_hashes(data, at)
        self.texts = len(at) - 1
        ends = begin[1:] + np.arange(self.texts)
        self.single = np.empty(len(words) + self.texts, np.uint64)
        is_end = np.zeros(len(self.single), bool)
        is_end[ends] = True
        self.single[is_end], self.single[~is_end] = _END, words
        self.doc = np.repeat(np.arange(self.texts), np.diff(begin) + 1)
        self.first = np.concatenate(([0], ends[:-1] + 1))[:self.texts]
        self.before = self.shifted(self.single, _START)
        self.pair = mix(self.before * _ODD + self.single)
        self.triple = mix(self.shifted(self.pair, _START) * _ODD + self.single)

    def shifted(self, values: np.ndarray, start) -> np.ndarray:
        """The value of the token before each one, ``start`` for a text's first."""
        out = np.empty_like(values)
        out[1:] = values[:-1]
        out[self.first] = start
        return out


def _training(keys, held_out_part: int) -> np.ndarray:
    """Whether each document is learned from: the CRC-32 of its key as text is not divisible."""
    return np.array([k is not None and zlib.crc32(str(k).encode()) % held_out_part != 0 for k in keys], bool)


def _distinct(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, place = np.unique(values, return_inverse=True)
    return found, np.bincount(place, weights, len(found)).astype(np.int64), place


def _own(place: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """How often each token's item stands in the token's own text."""
    _, at, n = np.unique(doc * np.int64(size + 1) + place, return_inverse=True, return_counts=True)
    return n[at]


def _estimates(triple, pair_context, pair, context, single, total: float, distinct: float) -> np.ndarray:
    share = lambda part, whole: np.divide(part, whole, out=np.zeros(len(part)), where=whole > 0)
    return np.stack([share(triple, pair_context), share(pair, context), single / max(total, 1.0),
                     np.full(len(pair), 1.0 / (distinct + 1))])


def _bucket(pair_context: np.ndarray, context: np.ndarray) -> np.ndarray:
    step = lambda seen: np.minimum(np.log2(np.maximum(seen, 0) + 1).astype(np.int64), BUCKETS - 1)
    return np.where(pair_context > 0, BUCKETS + step(pair_context), step(context))


def learn_weights(cells: pd.DataFrame) -> np.ndarray:
    """Mixture weights by context bucket, from counted ratios (bucket, triple, pair, single, n).

    ``triple``, ``pair`` and ``single`` are steps of log2 of those estimates over 1 / (V + 1), -1 for an
    estimate of 0.  A bucket without held-out tokens takes equal weights.
    """
    out = np.full((2 * BUCKETS, 4), 1 / 4)
    for bucket, c in cells.groupby("bucket"):
        ratios = np.stack([np.where(c[k] < 0, 0.0, 2.0 ** (c[k] / GRID_STEPS)) for k in ESTIMATES]
                          + [np.ones(len(c))])
        n, w = c["n"].to_numpy(float), np.full(4, 1 / 4)
        for _ in range(ROUNDS):
            share = w[:, None] * ratios
            w = (share / share.sum(axis=0) * n).sum(axis=1) / n.sum()
        w = np.maximum(w, 1e-9)
        out[int(bucket)] = w / w.sum()
    return out


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", held_out_part: int = 10) -> DataFrame:
    """The log10 probability of every text under the mixed model and under plain smoothed words.

    Words are lower-cased (A to Z); each text ends with an end token.  The model learns from
    documents whose key's CRC-32, as text, is not divisible by ``held_out_part``; documents
    without a key are scored but not learned from.  Returns per row: key, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (words alone, 0.1 added to every
    count) and score.  Null and empty texts are the end token alone; an empty table gives an
    empty result.
    """
    chunks = gather_chunks(docs, key, text)

    def items(row: dict) -> list[tuple[np.ndarray, np.ndarray]]:
        t = _Tokens(row)
        training = _training(row["keys"], held_out_part)
        learned = training[t.doc]
        singles = _distinct(np.append(t.single, _START), np.append(learned.astype(float), training.sum()))
        return [singles[:2], _distinct(t.pair, learned)[:2], _distinct(t.triple, learned)[:2]]

    answers = exchange_counts(chunks, items, [8, 6, 6])
    seen = answers.where("kind = 0").agg(F.sum("distinct"), F.sum("total")).first()
    texts = chunks.select(F.explode("keys").alias("k")).where("k IS NOT NULL").where(
        F.crc32(F.col("k").cast("binary")) % held_out_part != 0).count()
    distinct, total = (seen[0] or 0) - (1 if texts else 0), (seen[1] or 0) - texts

    def measure(row: dict, counts: list[np.ndarray], deleted: bool) -> tuple[_Tokens, list[np.ndarray]]:
        """Counts of each token's triple, pair context, pair, context and itself, without its own text's if ``deleted``."""
        t = _Tokens(row)
        singles, at = np.unique(np.append(t.single, _START), return_inverse=True)
        context_at, at = np.searchsorted(singles, t.before), at[:-1]
        single, context = counts[0][at].astype(float), counts[0][context_at].astype(float)
        if deleted:
            own = _own(at, t.doc, len(singles))
            in_doc = t.doc * np.int64(len(singles) + 1)
            places, first = np.unique(in_doc + at, return_index=True)
            held = np.minimum(np.searchsorted(places, in_doc + context_at), len(places) - 1)
            context -= np.where(places[held] == in_doc + context_at, own[first[held]], 1)
            single -= own
        longer = []
        for hashes, found in ((t.pair, counts[1]), (t.triple, counts[2])):
            at = np.unique(hashes, return_inverse=True)[1]
            longer.append(found[at].astype(float) - (_own(at, t.doc, len(at)) if deleted else 0))
        return t, [longer[1], t.shifted(longer[0], 0), longer[0], context, single]

    def ratios(row: dict, counts: list[np.ndarray]) -> pd.DataFrame:
        t, seen = measure(row, counts, deleted=True)
        learned = _training(row["keys"], held_out_part)[t.doc]
        seen = [x[learned] for x in seen]
        found = _estimates(*seen, total, distinct)
        steps = np.where(found[:3] > 0, np.rint(GRID_STEPS * np.log2(np.maximum(found[:3] / found[3], 1))), -1).astype(int)
        cells = pd.DataFrame({"bucket": _bucket(seen[1], seen[3]), **dict(zip(ESTIMATES, steps))})
        return cells.groupby(["bucket", *ESTIMATES], as_index=False).size().rename(columns={"size": "n"})

    grid = with_counts(chunks, answers, ratios, 3, "bucket long, triple long, pair long, single long, n long")
    weights = learn_weights(saved(grid.groupBy("bucket", *ESTIMATES).agg(F.sum("n").alias("n")), "ratios").toPandas())
    floor = total + SMOOTH * (distinct + 1)

    def score(row: dict, counts: list[np.ndarray]) -> pd.DataFrame:
        t, seen = measure(row, counts, deleted=False)
        single = seen[4]
        mixed = (weights[_bucket(seen[1], seen[3])].T * _estimates(*seen, total, distinct)).sum(axis=0)
        add = lambda values: np.bincount(t.doc, values, t.texts)
        return pd.DataFrame({
            "key": pd.array(row["keys"], "Int64"), "held_out": ~_training(row["keys"], held_out_part),
            "n_tokens": np.bincount(t.doc, minlength=t.texts), "n_known": add(single > 0).astype(np.int64),
            "train_tokens": int(total), "base_score": add(np.log10((single + SMOOTH) / floor)), "score": add(np.log10(mixed))})

    return with_counts(chunks, answers, score, 3, "key long, held_out boolean, n_tokens long, n_known long, "
                       "train_tokens long, base_score double, score double").withColumnRenamed("key", key)
