"""Link texts whose word shingles overlap, by a matrix of tokens and groups of similar texts.

A text's set holds its distinct runs of five words.  Two sets link when their intersection is
at least 80 % of their union.  Linked sets must share one of their rarest shingles, so only
those are compared at first:

1. Corpus-wide counts put every set's shingles in order of rarity.  Of n shingles, the first
   n - ceil(0.8 n) + 1 matter; those that no other text holds are dropped.
2. Equal sets become one.  Each set is compared with one other that shares most of these
   shingles; what links forms groups of similar texts.
3. The matrix tells which groups hold a shingle.  A set queries other groups that share one,
   and a group is opened only if the union of its shingles covers 80 % of the query.  Then the
   query is compared with its members, exactly.

Sets of one group are never compared again, so a large group of near copies costs as many
comparisons as it has members, not their square.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendakit.llm.components import connected_components
from agendakit.llm.counts import exchange_counts, gather_chunks, open_chunk, with_counts
from agendakit.llm.store import saved
from agendakit.llm.words import window_hashes, word_hashes

WORDS = 5
PERCENT = 80
GROUP_MEMBERS = 256
GROUP_QUERIES = 2048


def _sets(row: dict, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles, in ascending order."""
    hashes, begin = word_hashes(*open_chunk(row))
    shingles, at = window_hashes(hashes, begin, words)
    return [np.unique(shingles[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def shingle_profiles(docs: DataFrame, key: str, text: str, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each text's set: key, n_shingles, digest (equal for equal sets), rare and shingles.

    ``rare`` holds the rarest shingles that matter and that other texts hold too; it is null if
    there are none, and so is ``shingles``; ``places`` says how many rarer ones each has before it.  Of equal sets in one chunk, only the first has them.
    """
    chunks = gather_chunks(docs, key, text)

    def items(row: dict) -> list[tuple[np.ndarray, np.ndarray]]:
        sets = _sets(row, words)
        return [np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_counts=True)]

    def profile(row: dict, counts: list[np.ndarray]) -> pd.DataFrame:
        sets = _sets(row, words)
        found = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
        out, met = [], set()
        for key_value, own in zip(row["keys"], sets):
            digest = rare = places = None
            if len(own) and key_value is not None:
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                held = counts[0][np.searchsorted(found, own)]
                most = len(own) - (percent * len(own) + 99) // 100 + 1
                if digest not in met and (held == 1).sum() < most:
                    first = np.lexsort((own, held))[:most]
                    places = np.flatnonzero(held[first] > 1)
                    rare = own[first[places]].view(np.int64)
                    met.add(digest)
            out.append((len(own), digest, rare, places, None if rare is None else own.tobytes()))
        frame = pd.DataFrame(out, columns=["n_shingles", "digest", "rare", "places", "shingles"])
        frame.insert(0, "key", pd.array(row["keys"], "Int64"))
        return frame

    answers = exchange_counts(chunks, items, [6])
    return saved(with_counts(chunks, answers, profile, 1, "key long, n_shingles long, digest binary, "
                             "rare array<long>, places array<long>, shingles binary"), "shingle-profiles")


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return int((b[at] == a).sum())


def open_groups(members: DataFrame, queries: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between queries and members of the groups they ask for, at least one for each
    query and group that link at all.

    ``members`` and ``queries`` are (group, node), ``sets`` is (node, shingles).  A group with
    many queries is opened in several tasks.
    """
    split = queries.groupBy("group").agg(F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("parts"))
    asked = queries.join(split, "group").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    opened = members.join(split, "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        inside, outside, links = both[both["member"]], both[~both["member"]], []
        if len(inside) and len(outside):
            own = [np.frombuffer(x, np.uint64) for x in inside["shingles"]]
            union = own[0] if len(own) == 1 else np.unique(np.concatenate(own))
            for node, raw in zip(outside["node"], outside["shingles"]):
                query = np.frombuffer(raw, np.uint64)
                if 100 * _overlap(query, union) < percent * len(query):
                    continue
                for other, member in zip(inside["node"], own):
                    small, large = sorted((len(query), len(member)))
                    if 100 * small >= percent * large:
                        shared = _overlap(query, member)
                        if 100 * shared >= percent * (small + large - shared):
                            links.append((node, other))
                            break
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    columns = ["group", "part", "node"]
    both = opened.select(*columns, F.lit(True).alias("member")).unionByName(
        asked.select(*columns, F.lit(False).alias("member")))
    return both.join(sets, "node").groupBy("group", "part").applyInPandas(compare, "a long, b long")


def link_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                       percent: int = PERCENT) -> DataFrame:
    """One row per document: key, n_shingles and component_id (the smallest key reachable by links).

    A text of fewer than ``words`` words has one shingle, all of them.  Null and blank texts have
    none and link with nothing, nor do rows without a key: their component is their own key.
    Repeated rows link with each other; an empty table gives an empty result.  No link is missed.
    """
    profiles = shingle_profiles(docs, key, text, words, percent)
    classes = saved(profiles.where("digest IS NOT NULL").groupBy("digest").agg(F.min("key").alias("node")), "classes")
    sets = saved(profiles.where("rare IS NOT NULL").dropDuplicates(["digest"]).join(classes, "digest")
                 .select("node", "n_shingles", "rare", "places", "shingles"), "shingle-sets")
    slim = sets.select("node", "shingles")
    rare = sets.select("node", "n_shingles", F.explode(F.arrays_zip("rare", "places")).alias("r")).select(
        "node", "n_shingles", F.col("r.rare").alias("shingle"), F.col("r.places").alias("place"))

    leader = rare.groupBy("shingle").agg(F.min("node").alias("group"))
    shared = rare.join(leader, "shingle").where("group <> node").groupBy("node", "group").count()
    asked = saved(shared.groupBy("node").agg(F.max_by("group", F.struct("count", -F.col("group"))).alias("group")), "asked")
    leaders = asked.select("group").distinct().withColumn("node", F.col("group"))
    first = saved(open_groups(leaders, asked, slim, percent), "links")
    similar = saved(connected_components(first, "a", "b"), "groups")

    sizes = similar.groupBy("component").agg(F.ceil(F.count("*") / GROUP_MEMBERS).alias("parts"))
    grouped = saved(sets.select("node").join(similar, "node", "left").join(sizes, "component", "left").select(
        "node", F.coalesce("component", "node").alias("component"),
        F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))).alias("part")), "grouped")
    held = rare.join(grouped, "node")
    mixed = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("shingle")
    held = saved(held.join(mixed, "shingle"), "matrix")
    matrix = held.groupBy("shingle", F.col("component").alias("other"), F.col("part").alias("other_part")).agg(
        F.min("n_shingles").alias("fewest"), F.max("n_shingles").alias("most"),
        F.max(F.col("n_shingles") - F.col("place")).alias("ahead"))
    near = (F.col("component") > F.col("other")) & (percent * F.col("n_shingles") <= 100 * F.col("most")) & (
        percent * F.col("fewest") <= 100 * F.col("n_shingles"))
    # Two linked sets hold at least this many shingles in common, all from their first common one on.
    least = percent * (F.col("n_shingles") + F.col("fewest"))
    near &= ((100 + percent) * (F.col("n_shingles") - F.col("place")) >= least) & ((100 + percent) * F.col("ahead") >= least)
    group = F.struct(F.col("other").alias("component"), F.col("other_part").alias("part"))
    queries = saved(held.join(matrix, "shingle").where(near).select(group.alias("group"), "node").distinct(), "queries")
    members = grouped.select(F.struct("component", "part").alias("group"), "node")
    second = saved(open_groups(members.join(queries.select("group").distinct(), "group", "left_semi"), queries, slim,
                               percent), "links")

    found = connected_components(first.unionByName(second), "a", "b")
    named = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return profiles.select("key", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
