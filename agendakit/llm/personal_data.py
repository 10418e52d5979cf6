"""Find and mask personal data with patterns and a character tagger.

Patterns find e-mail addresses, IP addresses, payment cards and international phone numbers.
A bidirectional LSTM with a conditional random field on top reads the characters around every
digit and @ and adds spans that the patterns miss, such as phone numbers without a country code.
Both are trained and run in numpy.  Long stretches are read in overlapping windows; each
character takes its tag from the window that shows most of its surroundings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agendakit.llm.words import text_slices

KINDS = ["email", "ip", "card", "phone"]
WINDOW, STRIDE, AROUND = 64, 32, 12
CONTEXT_TEXTS, STRETCHES, STRETCH = 400, 8, 512
EXAMPLES, EPOCHS, BATCH = 3200, 8, 64
EMBED, HIDDEN = 10, 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Only the start of a run of digits can start an address, and no run is given back: linear in the text.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
# Phone numbers written with dots alone; dates, decimals and thousands don't look like this.
_DOTTED = re.compile(r"(\+?[0-9]{1,3}\.)?[0-9]{3}\.[0-9]{3}\.[0-9]{4}|0[0-9](\.[0-9]{2}){4}")

Span = tuple[int, int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _small_parts(address: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in address.split("."))


def luhn(digits: list[int]) -> bool:
    """Whether a card number's check digit is right."""
    return (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the e-mail pattern, tried only where an @ stands: linear in the text."""
    end = low = 0
    at = text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            yield found.span()
            end = found.end()
        low = max(end, at + 1)
        at = text.find("@", low)


def pattern_spans(text: str) -> list[Span]:
    """(begin, kind, end) of what the patterns find, by begin, then kind."""
    if not _SIGN.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if _small_parts(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _codes(text: str) -> np.ndarray:
    """A code from 1 to 97 per character: printable ASCII, or 96 for line breaks and 97 for the rest."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return np.where((points >= 32) & (points < 127), points - 31, np.where(points == 10, 96, 97))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class CharacterTagger:
    """A bidirectional LSTM over character codes and a CRF over the tags none and KINDS."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        tags = len(KINDS) + 1
        self.p = {"embed": r.normal(0, 0.3, (98, EMBED)), "out": r.normal(0, 0.2, (2 * HIDDEN, tags)),
                  "out_bias": np.zeros(tags), "trans": np.zeros((tags, tags))}
        for way in "fb":
            self.p["w" + way] = r.normal(0, 0.25, (EMBED + HIDDEN, 4 * HIDDEN))
            self.p["bias" + way] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """The states of one direction, and what the way back needs."""
        w, bias = self.p["w" + way], self.p["bias" + way]
        n, length, _ = x.shape
        h, c, states, kept = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN)), np.empty((n, length, HIDDEN)), []
        order = range(length) if way == "f" else range(length - 1, -1, -1)
        for t in order:
            both = np.concatenate([x[:, t], h], axis=1)
            z = both @ w + bias
            gates = _sigmoid(z[:, :3 * HIDDEN])
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            last, c = c, f * c + i * g
            s = np.tanh(c)
            h = o * s
            states[:, t] = h
            kept.append((t, both, i, f, o, g, last, s))
        return states, kept

    def _back(self, slope: np.ndarray, kept: list, way: str, grad: dict) -> np.ndarray:
        w = self.p["w" + way]
        dx = np.zeros((slope.shape[0], slope.shape[1], EMBED))
        dh, dc = np.zeros((len(slope), HIDDEN)), np.zeros((len(slope), HIDDEN))
        for t, both, i, f, o, g, last, s in reversed(kept):
            dh = dh + slope[:, t]
            dc = dc + dh * o * (1 - s * s)
            dz = np.concatenate([dc * g * i * (1 - i), dc * last * f * (1 - f), dh * s * o * (1 - o), dc * i * (1 - g * g)], axis=1)
            grad["w" + way] += both.T @ dz
            grad["bias" + way] += dz.sum(axis=0)
            back = dz @ w.T
            dx[:, t], dh, dc = back[:, :EMBED], back[:, EMBED:], dc * f
        return dx

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        x = self.p["embed"][codes]
        states = np.concatenate([self._read(x, way)[0] for way in "fb"], axis=2)
        return states @ self.p["out"] + self.p["out_bias"]

    def step(self, codes: np.ndarray, tags: np.ndarray, rate: float, memory: dict) -> None:
        """One step of Adam on the likelihood of the tags of a batch of windows."""
        x = self.p["embed"][codes]
        read = {way: self._read(x, way) for way in "fb"}
        states = np.concatenate([read[way][0] for way in "fb"], axis=2)
        scores = states @ self.p["out"] + self.p["out_bias"]
        trans, (n, length, k) = self.p["trans"], scores.shape
        move = np.exp(trans)
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, behind = np.empty_like(scores), np.ones_like(scores)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            a = (ahead[:, t - 1] @ move) * emit[:, t]
            ahead[:, t] = a / a.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            b = (behind[:, t + 1] * emit[:, t + 1]) @ move.T
            behind[:, t] = b / b.sum(axis=1, keepdims=True)
        share = ahead * behind
        share /= share.sum(axis=2, keepdims=True)
        pair = ahead[:, :-1, :, None] * move * (behind * emit)[:, 1:, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        grad = {name: np.zeros_like(v) for name, v in self.p.items()}
        slope = (share - np.eye(k)[tags]) / n
        seen = np.zeros((k, k))
        np.add.at(seen, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1.0)
        grad["trans"] = (pair.sum(axis=(0, 1)) - seen) / n
        grad["out"] = np.einsum("nth,ntk->hk", states, slope)
        grad["out_bias"] = slope.sum(axis=(0, 1))
        into = slope @ self.p["out"].T
        dx = self._back(into[:, :, :HIDDEN], read["f"][1], "f", grad) + self._back(into[:, :, HIDDEN:], read["b"][1], "b", grad)
        np.add.at(grad["embed"], codes, dx)
        memory["t"] = memory.get("t", 0) + 1
        for name, g in grad.items():
            m, v = memory.get(name, (0.0, 0.0))
            g = np.clip(g, -5, 5)
            memory[name] = m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            self.p[name] = self.p[name] - rate * (m / (1 - 0.9 ** memory["t"])) / (np.sqrt(v / (1 - 0.99 ** memory["t"])) + 1e-8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window."""
        scores, trans = self.emissions(codes), self.p["trans"]
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + trans
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for b in reversed(back):
            tags.append(b[np.arange(len(b)), tags[-1]])
        return np.stack(tags[::-1], axis=1)


def _invented(kind: int, r: np.random.Generator) -> str:
    """A made-up value of a kind (1 to 4), or for 0 a number that is no personal data."""
    d = lambda n: "".join(map(str, r.integers(0, 10, n)))
    w = lambda n: "".join(r.choice(list("abcdefghijklmnopqrstuvwxyz"), n))
    pick = lambda *options: options[r.integers(len(options))]
    if kind == 1:
        return f"{w(r.integers(2, 9))}{pick('', '.' + w(4), d(2), '_' + w(3))}@{w(r.integers(3, 9))}.{pick('com', 'org', 'net', 'example', 'co.uk')}"
    if kind == 2:
        return ".".join(str(x) for x in r.integers(0, 256, 4))
    if kind == 3:
        number = [int(c) for c in pick("4", "5") + d(14)]
        number.append(next(x for x in range(10) if luhn([*number, x])))
        s = "".join(map(str, number))
        return pick(s, " ".join(s[i:i + 4] for i in range(0, 16, 4)), "-".join(s[i:i + 4] for i in range(0, 16, 4)))
    if kind == 4:
        a, b, c = str(r.integers(200, 999)), d(3), d(4)
        return pick("", "+1 ", f"+{r.integers(20, 99)} ") + pick(f"({a}) {b}-{c}", f"({a}) {b} {c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}")
    return pick(d(r.integers(1, 7)), f"{r.integers(1900, 2100)}-{d(2)}-{d(2)}", f"{d(2)}.{d(2)}", f"{d(1)}.{d(1)}.{d(2)}", f"{d(2)}.{d(2)}.{d(4)}", f"${d(3)}.{d(2)}",
                f"{d(2)}:{d(2)}", f"{w(3)}={''.join(r.choice(list('0123456789abcdef'), 18))}", d(2) + "%", f"@{w(5)}", f"{w(3)}{d(3)}{w(2)}",
                f"{d(3)}, {d(3)}, {d(3)}", f"({d(4)})", d(r.integers(17, 30)))


def train_tagger(contexts: list[str], seed: int = 7) -> CharacterTagger:
    """Train on labelled spans: made-up values set into stretches of real text."""
    r = np.random.default_rng(seed)
    texts = [t for t in contexts if len(t) > 2 * WINDOW] or ["plain words stand around the values here. " * 6]
    codes, tags = np.empty((EXAMPLES, WINDOW), np.int64), np.zeros((EXAMPLES, WINDOW), np.int64)
    for k in range(EXAMPLES):
        text = texts[r.integers(len(texts))]
        at = r.integers(0, len(text) - 2 * WINDOW + 1)
        around = re.sub("[0-9@+]", "x", text[at:at + 2 * WINDOW])
        kind = int(r.integers(0, 7)) % 5
        value, place = _invented(kind, r), int(r.integers(0, WINDOW))
        whole = f"{around[:place]} {value} {around[place:]}"
        shift = int(r.integers(0, min(place, 20) + 1))
        codes[k] = _codes(whole[shift:shift + WINDOW])
        tags[k, max(0, place + 1 - shift):max(0, place + 1 + len(value) - shift)] = kind
    model, memory = CharacterTagger(seed), {}
    for epoch in range(EPOCHS):
        order = r.permutation(EXAMPLES)
        for k in range(0, EXAMPLES, BATCH):
            some = order[k:k + BATCH]
            model.step(codes[some], tags[some], 0.01 * 0.75 ** epoch, memory)
    return model


def _plausible(kind: int, value: str) -> bool:
    """What any value of a kind must hold; the tagger may not stray from it."""
    n = len(_digits(value))
    return [bool(_EMAIL.fullmatch(value)), bool(_IP.fullmatch(value)) and _small_parts(value), 12 <= n <= 19 and luhn(_digits(value)),
            7 <= n <= 15 and re.fullmatch(r"[+(]?[0-9][\x20().0-9-]*[0-9]", value) is not None
            and (re.search("[-( ]", value) or _DOTTED.fullmatch(value)) is not None][kind]


def _windows(text: str) -> list[int]:
    """Where windows begin that together show every digit and @ with its surroundings."""
    marks = np.fromiter((m.start() for m in _SIGN.finditer(text)), np.int64)
    if not len(marks):
        return []
    gaps = np.flatnonzero(np.diff(marks) > 2 * AROUND)
    begins, end = [], 0
    for a, b in zip(marks[np.append(0, gaps + 1)].tolist(), marks[np.append(gaps, len(marks) - 1)].tolist()):
        first, end = max(end, a - AROUND), min(len(text), b + AROUND + 1)
        begins += range(first, max(first + 1, end - STRIDE), STRIDE)
    return begins


def _decoded(model: CharacterTagger, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
    """The tags of every window, as (text number, begin, tags), in order; a thousand are decoded at a time."""
    held: list[tuple[int, int, np.ndarray]] = []

    def tagged() -> Iterator[tuple[int, int, np.ndarray]]:
        if held:
            codes, which = np.unique(np.array([codes for *_, codes in held]), axis=0, return_inverse=True)
            for (k, at, _), tags in zip(held, model.decode(codes)[which.ravel()]):
                yield k, at, tags

    for k, text in enumerate(texts):
        for at in _windows(text):
            piece = _codes(text[at:at + WINDOW])
            held.append((k, at, np.pad(piece, (0, WINDOW - len(piece)), constant_values=96)))
            if len(held) == 1024:
                yield from tagged()
                held = []
    yield from tagged()


def _added(text: str, tags: np.ndarray, found: list[Span]) -> Iterator[Span]:
    """The runs of equal tags that hold a plausible value and touch no span of the patterns."""
    taken = np.zeros(len(text), bool)
    for a, _, b in found:
        taken[a:b] = True
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
    for a, b in zip(edges[:-1], edges[1:]):
        value = text[a:b].strip(" .,;:\n")
        if not tags[a] or not value:
            continue
        kind = int(tags[a]) - 1
        a += text[a:b].find(value)
        b = a + len(value)
        if not any(c.isalnum() for c in text[max(0, a - 1):a] + text[b:b + 1]) and not taken[a:b].any() and _plausible(kind, value):
            yield a, kind, b


def add_tagged_spans(model: CharacterTagger, texts: list[str], found: list[list[Span]]) -> list[list[Span]]:
    """The patterns' spans and those that the tagger adds between them, in order."""
    depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]).astype(np.int8)
    out = [list(f) for f in found]
    for k, windows in groupby(_decoded(model, texts), key=lambda w: w[0]):
        seen, tags = np.full(len(texts[k]), -1, np.int8), np.zeros(len(texts[k]), np.int8)
        for _, at, row in windows:
            deeper = np.flatnonzero(seen[at:at + WINDOW] < depth[:len(texts[k]) - at])
            seen[at + deeper], tags[at + deeper] = depth[deeper], row[deeper]
        out[k] = sorted([*out[k], *_added(texts[k], tags, found[k])])
    return out


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, end = [], 0
    for a, kind, b in spans:
        if a >= end:
            out += [text[end:a], f"<{KINDS[kind]}>"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", masked: bool = False) -> DataFrame:
    """Add personal (kind, begin, end of every span, in order) and pattern_sha256 to every document.

    Offsets count characters, end exclusive; pattern_sha256 is the digest of the patterns' spans,
    written kind:begin:end and joined by commas.  With ``masked``, spans are replaced in the text.
    Null and empty texts have no spans and stay as they are.  Every row is read on its own, so
    repeated and keyless rows are kept; columns of ``docs`` named like a result are replaced.

    Time and memory follow a text's length, also where it is all digits or @ signs.  An empty table
    gives an empty result.

    The tagger is trained on made-up values set into stretches of at most 400 texts, 8 of up to 512
    characters from each.
    """
    some = docs.where(F.col(text).isNotNull()).select(key).orderBy(F.xxhash64(key)).limit(CONTEXT_TEXTS)
    free = F.greatest(F.length(text) - STRETCH, F.lit(0)) + 1
    stretches = F.array(*[F.substring(F.col(text), (F.pmod(F.xxhash64(key, F.lit(k)), free) + 1).cast("int"), F.lit(STRETCH))
                          for k in range(STRETCHES)])
    sample = docs.join(F.broadcast(some), key, "left_semi").where(F.col(text).isNotNull()).select(
        F.array_distinct(stretches).alias("t")).limit(CONTEXT_TEXTS)
    model = train_tagger([t for r in sample.collect() for t in r.t])
    docs = docs.drop("personal", "pattern_sha256")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))
    place = docs.columns.index(text)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text):
                texts = batch.column(text).to_pylist()
                found = [pattern_spans(t or "") for t in texts]
                sums = [hashlib.sha256(write_spans(f).encode()).hexdigest() for f in found]
                spans = add_tagged_spans(model, [t or "" for t in texts], found)
                columns = list(batch.columns)
                if masked:
                    columns[place] = pa.array([mask(t, s) if s else t for t, s in zip(texts, spans)], columns[place].type)
                listed = [[{"kind": KINDS[k], "begin": a, "end": b} for a, k, b in s] for s in spans]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(listed, kind), pa.array(sums, pa.string())],
                                                 names=[*batch.schema.names, "personal", "pattern_sha256"])

    added = StructType.fromDDL("personal array<struct<kind:string,begin:int,end:int>>, pattern_sha256 string")
    return docs.mapInArrow(find, StructType([*docs.schema.fields, *added.fields]))


def write_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
