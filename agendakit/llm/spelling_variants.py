"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Each word gets an end mark and is turned round, as in a permuterm index: the word ``p c s``
has the rotation ``s $ p c`` for every letter c.  All words that fit ``p ? s`` then share the
prefix ``s $ p``, and the word ``p s``, which lacks the letter, is that prefix as a whole.  So
after sorting by prefix, the words that differ in one place stand side by side.  Such a run
holds at most one word per letter of the alphabet, and one more; its members are counted and
ranked in place, so no list of pairs is made.

Rotations are not spelled out but known by two 64-bit hashes of their text, which take one
addition each.  A word of a million letters therefore costs two million short rows, not a
million copies of itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agendakit.llm.store import saved
from agendakit.llm.words import mix, text_slices

LETTER = "[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 7
MORE_COMMON = 10
SLICE_BYTES = 1 << 20

_ROTATIONS = "prefix long, prefix_check long, word_no long, n long, whole boolean, opens boolean"
_END = np.uint64(0x2545F4914F6CDD1D)
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95))


def letter_runs(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Every full run of ``least_letters`` or more Latin letters as a row with ``run``; other columns stay.

    A to Z are written in lower case, accented letters as they are.  A null text has no runs.
    """
    kept = [c for c in docs.columns if c not in (text, "run")]
    runs = docs.select(*kept, F.explode(F.regexp_extract_all(text, F.lit(f"{LETTER}{{{least_letters},}}"), 0)).alias("run"))
    return runs.withColumn("run", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _hashes(letters: np.ndarray, begin: np.ndarray, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the rotations that skip a letter, and of all whole rotations, of words laid end to end."""
    size = np.diff(begin)
    up = np.full(len(letters) + 2, base, np.uint64)
    down = np.full(len(letters) + 2, pow(int(base), -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(mix(letters.astype(np.uint64) + base) * up[:len(letters)], out=total[1:])

    def rotation(low: np.ndarray, cut: np.ndarray, resume: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The text from ``resume`` to ``high``, the end mark, then the text from ``low`` to ``cut``."""
        tail, head = (total[high] - total[resume]) * down[resume], (total[cut] - total[low]) * down[low]
        return mix(tail + up[high - resume] * (_END + base * head))

    at = np.arange(len(letters))
    low, high = np.repeat(begin[:-1], size), np.repeat(begin[1:], size)
    skipping = rotation(low, at, at + 1, high)
    low, high = np.repeat(begin[:-1], size + 1), np.repeat(begin[1:], size + 1)
    cut = np.arange(len(low)) - np.repeat(np.arange(len(size)), size + 1)
    return skipping, rotation(low, cut, cut, high)


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rotations of each word: those that skip a letter, then the whole ones."""
    for batch in (part for b in batches for part in text_slices(b, "word", SLICE_BYTES)):
        words = batch.column("word").to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        size = np.array([len(w) for w in words], np.int64)
        begin = np.concatenate(([0], np.cumsum(size)))
        keys = [np.concatenate(_hashes(letters, begin, base)).view(np.int64) for base in _BASES]
        # Dropping any letter of a run like "ll" gives the same word, so only the run's first letter stands for that.
        opens = np.ones(len(letters), bool)
        opens[1:] = letters[1:] != letters[:-1]
        opens[begin[:-1][size > 0]] = True
        own = np.concatenate((np.repeat(np.arange(len(words)), size), np.repeat(np.arange(len(words)), size + 1)))
        whole = np.arange(len(own)) >= len(letters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[0]), pa.array(keys[1]), batch.column("word_no").take(pa.array(own)),
             batch.column("n").take(pa.array(own)), pa.array(whole),
             pa.array(np.concatenate((opens, np.zeros(len(own) - len(letters), bool))))],
            names=["prefix", "prefix_check", "word_no", "n", "whole", "opens"])


def _neighbours(numbered: DataFrame) -> DataFrame:
    """word_no, the number of its near words, and the commonest of them (``best``), for words that have any."""
    group = (Window.partitionBy("prefix", "prefix_check").orderBy("whole", F.desc("n"), "word_no")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    me = F.struct("n", (-F.col("word_no")).alias("order"))

    def most(of: Column) -> Column:
        return F.max(F.when(of, me)).over(group)

    skips, opens = ~F.col("whole"), ~F.col("whole") & F.col("opens")
    seen = numbered.select("word_no", "n", "word").mapInArrow(_rotations, _ROTATIONS).select(
        "word_no", "whole", "opens", F.count_if(skips).over(group).alias("skips"), F.count_if(opens).over(group).alias("opening"),
        most(skips).alias("first"), F.nth_value(F.when(skips, me), 2).over(group).alias("second"),
        most(opens).alias("longer"), most(F.col("whole")).alias("shorter"))
    other = F.when(F.col("first.order") == -F.col("word_no"), F.col("second")).otherwise(F.col("first"))
    shorter = F.when(F.col("opens"), F.col("shorter"))
    near = F.when(F.col("whole"), F.col("opening")).otherwise(F.col("skips") - 1 + shorter.isNotNull().cast("int"))
    best = F.when(F.col("whole"), F.col("longer")).otherwise(F.greatest(other, shorter))
    return (seen.select("word_no", near.alias("near"), best.alias("best")).where("near > 0")
            .groupBy("word_no").agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word_no`` and the last word that its forms lead to (``root_no``), doubling the steps taken each round.

    A form is at least ten times as common as its word, so chains are short.
    """
    at = forms.select("word_no", F.col("form_no").alias("root_no"))
    while True:
        ahead = at.select(F.col("word_no").alias("root_no"), F.col("root_no").alias("next"))
        moved = saved(at.join(ahead, "root_no", "left").select(
            "word_no", F.coalesce("next", "root_no").alias("root_no"), F.col("next").isNotNull().alias("moved")), "roots")
        at = moved.select("word_no", "root_no")
        if moved.where("moved").isEmpty():
            return at


def group_spellings(runs: DataFrame, word: str = "run", least_letters: int = LEAST_LETTERS, least_count: int = 2) -> DataFrame:
    """Each distinct word with the commoner word that it is probably a misspelling of.

    Words count if they have ``least_letters`` code points and occur ``least_count`` times;
    null words don't count, and other columns are ignored.  Two words are near if exactly one
    inserted, deleted or replaced code point parts them.  ``form`` is the commonest near word
    (of equals the first in code-point order) if it is at least ten times as common, else
    null; ``root`` is where following the forms ends, or the word itself.  ``n`` counts the
    word, ``n_near`` its near words and ``form_n`` the form.  An empty table gives an empty one.
    """
    counted = (runs.select(F.col(word).alias("word")).where(F.length("word") >= least_letters)
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))
    # Row numbers that rise with the sorted words stand for them from here on.
    numbered = saved(counted.orderBy("word").select(F.monotonically_increasing_id().alias("word_no"), "word", "n"), "words")
    near = saved(_neighbours(numbered), "near-words")
    chosen = near.join(numbered.select("word_no", "n"), "word_no").where(F.col("best.n") >= MORE_COMMON * F.col("n")).select(
        "word_no", (-F.col("best.order")).alias("form_no"))
    linked = _roots(saved(chosen, "forms")).join(chosen, "word_no")
    names = numbered.select("word_no", "word", "n")
    named = (
        linked.join(names.select(F.col("word_no").alias("form_no"), F.col("word").alias("form"), F.col("n").alias("form_n")), "form_no")
        .join(names.select(F.col("word_no").alias("root_no"), F.col("word").alias("root")), "root_no")
        .select("word_no", "form", "form_n", "root"))
    return (
        numbered.join(near.select("word_no", "n_near"), "word_no", "left").join(named, "word_no", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
