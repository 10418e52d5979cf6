"""Sort short wordings into subjects by the words that they share.

Topics start from common words that have steady companions but rarely stand together.  Then each wording goes to the
topic whose words it matches best, and each topic takes the words of its wordings, in turns.
Topics are computed from whole counts alone, so the order of rows can't change the result.
What reaches the driver is bounded: counts of at most ``MOST_WORDS`` words per topic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOPICS = 20
MOST_WORDS = 20_000
SEED_CHOICES = 300
TURNS = 12
TYPICAL_WORDS = 10


def common_words(wordings: DataFrame, most: int = MOST_WORDS) -> pd.Series:
    """The commonest words that at least two wordings hold, with how many do."""
    counts = wordings.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.filter("n > 1").orderBy(F.desc("n"), "word").limit(most).collect()
    return pd.Series([r.n for r in rows], [r.word for r in rows], dtype="int64")


def seed_words(wordings: DataFrame, held: pd.Series, topics: int = TOPICS) -> list[str]:
    """Common words, each chosen for standing least with those before it.

    A word that names a subject has steady companions ("bond measure"); one that goes with
    everything ("approve") has none and comes last.
    """
    choices = held.index[:SEED_CHOICES]
    near = wordings.select(F.array_intersect("words", F.array(*map(F.lit, choices))).alias("w"))
    pairs = near.select(F.explode("w").alias("a"), "w").select("a", F.explode("w").alias("b")).groupBy("a", "b").count()
    together = np.zeros((len(choices), len(choices)))
    for r in pairs.collect():
        together[choices.get_loc(r.a), choices.get_loc(r.b)] = r["count"]
    share = together / np.maximum(np.diag(together), 1)[:, None]
    company = (share - np.diag(np.diag(share))).max(axis=1, initial=0)
    free, chosen = np.diag(together) * (company ** 2 + 1e-6), []
    for _ in range(min(topics, len(choices))):
        best = int(free.argmax())
        chosen.append(choices[best])
        free *= 1 - share[:, best]
    return chosen


def _best_topic(held: pd.Series, weights: np.ndarray) -> Column:
    """The topic whose words match best, null for wordings that match none.

    ``weights`` holds a row per word of ``held`` and a column per topic.
    """
    place = {word: k for k, word in enumerate(held.index)}

    @F.pandas_udf("int")
    def best(words: pd.Series) -> pd.Series:
        known = [[place[w] for w in some if w in place] for some in words]
        scores = np.array([weights[k].sum(axis=0) for k in known]).reshape(len(known), weights.shape[1])
        return pd.Series(scores.argmax(axis=1), dtype="Int32").where(scores.max(axis=1) > 0)

    return best("words")


def learn_topics(wordings: DataFrame, topics: int = TOPICS) -> tuple[DataFrame, list[tuple[int, int, str, int]]]:
    """Give each wording a ``topic`` from 0; also return each topic's most typical words.

    ``wordings`` is (wording, words), each wording once; it is read many times.  Typical words are
    (topic, position, word, wordings of the topic with it).  A wording without a common word
    belongs to no subject; such wordings are spread over the topics by their hash.
    """
    held = common_words(wordings)
    spread = F.pmod(F.crc32("wording"), F.lit(topics)).cast("int")
    if held.empty:
        return wordings.withColumn("topic", spread), []
    rarity = np.log(1 + held.max() / held.to_numpy())
    counts = np.zeros((len(held), topics))
    for k, word in enumerate(seed_words(wordings, held, topics)):
        counts[held.index.get_loc(word), k] = 1
    for _ in range(TURNS):
        pull = counts * rarity[:, None]
        weights = pull * rarity[:, None] / np.maximum(np.sqrt((pull ** 2).sum(axis=0)), 1e-9)
        placed = wordings.withColumn("topic", _best_topic(held, weights))
        found = placed.filter("topic is not null").select("topic", F.explode("words").alias("word")).groupBy(
            "topic", "word").agg(F.count(F.lit(1)).alias("n"))
        rows = found.join(F.broadcast(wordings.sparkSession.createDataFrame(
            list(enumerate(held.index.tolist())), "place int, word string")), "word").select("place", "topic", "n").toPandas()
        last, counts = counts, np.zeros_like(counts)
        counts[rows["place"], rows["topic"]] = rows["n"]
        if (counts == last).all():
            break
    typical = []
    for k in range(topics):
        order = np.lexsort((np.arange(len(held)), -counts[:, k] * rarity))[:TYPICAL_WORDS]
        typical += [(k, i + 1, held.index[w], int(counts[w, k])) for i, w in enumerate(order) if counts[w, k]]
    return placed.withColumn("topic", F.coalesce("topic", spread)), typical
