"""Link vectors of high cosine by descending a neighbour graph.

Every vector keeps a list of its nearest neighbours so far.  The lists start from small blocks
of vectors that lie on the same side of random planes, cut anew several times, and are refined
by comparing the neighbours of each vector with each other, until the lists settle.  How many
cuts it takes follows from the size of the largest group, so that a linked pair is hardly ever
parted by all of them; an audit then compares some vectors with their whole group, and more
cuts follow while it finds links missing.

A list can be full of links and hide more.  So lists only show which vectors hang together.
Within such a set every vector is compared with every other, dealt out in parts of bounded
size, which counts all links however many a vector has.  The work grows with the square of
those sets, not of the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendakit.llm.components import connected_components
from agendakit.llm.store import saved

THRESHOLD = 0.98
PART = 1024
PARTS = 32
MOST_NUMBERS = 1 << 21
CELLS = 1 << 22
BLOCK = 128
LIST = 8
PLANES = 48
MISSED = 1e-3  # chance that no cut leaves a linked pair in one block
SETTLED = 0.001
AUDITED = 256
LEAST_RECALL = 0.99
NEAR = "node long, root long, near array<struct<cosine: float, other: long>>"
PACKED = "group string, part int, parts int, nodes binary, copies binary, vectors binary"


def _unit(vectors) -> np.ndarray:
    """Rows of length 1, in double precision."""
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _parts(classes: DataFrame, part_size: int) -> DataFrame:
    """One row per part of a group, with its vectors at length 1.

    Up to 32 parts hold about ``part_size`` vectors each.  Larger groups get larger parts, since each
    part is sent to as many tasks as there are parts, until a part holds two million numbers.
    """
    size, numbers = F.count("*"), F.sum(F.size("vector"))
    parts = F.greatest(F.least(F.ceil(size / part_size), F.lit(PARTS)), F.ceil(numbers / MOST_NUMBERS))
    dealt = classes.join(classes.groupBy("group").agg(parts.cast("int").alias("parts")), "group").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        return pd.DataFrame({"group": [first["group"]], "part": [first["part"]], "parts": [first["parts"]],
                             "nodes": [rows["node"].to_numpy(np.int64).tobytes()],
                             "copies": [rows["copies"].to_numpy(np.float64).tobytes()],
                             "vectors": [_unit(rows["vector"]).tobytes()]})

    return dealt.groupBy("group", "part").applyInPandas(pack, PACKED)


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all that the pairs connect the same root, the lowest."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(left: tuple, right: tuple | None, threshold: float) -> pd.DataFrame:
    """Compare all vectors of two parts, or of one part with itself.

    Returns, for each vector with a link, its number of links and the smallest node it is connected
    with.  A part is (nodes, copies, vectors).  Memory is bounded: a few rows are compared at a time.
    """
    nodes, copies, x = left if right is None else (np.concatenate(z) for z in zip(left, right))
    order = np.argsort(nodes)
    place = np.empty(len(nodes), np.int64)
    place[order] = np.arange(len(nodes))
    root, near, n = np.arange(len(nodes)), np.zeros(len(nodes)), len(left[0])
    step = max(1, CELLS // (len(nodes) - (0 if right is None else n)))
    for k in range(0, n, step):
        end = min(k + step, n)
        start = k if right is None else n
        close = x[k:end] @ x[start:].T >= threshold
        if right is None:
            close = np.triu(close, 1)
        rows = np.flatnonzero(close.any(axis=1))
        if not len(rows):
            continue
        close = close[rows]
        columns = np.flatnonzero(close.any(axis=0))
        close = close[:, columns]
        a, b = rows + k, columns + start
        links = close.astype(np.float64)
        near[a] += links @ copies[b]
        near[b] += copies[a] @ links
        i, j = np.nonzero(close & (root[place[a]][:, None] != root[place[b]]))
        _join_roots(root, place[a[i]], place[b[j]])
    linked = np.flatnonzero(near)
    return pd.DataFrame({"node": nodes[linked], "near": near[linked].astype(np.int64),
                         "root": nodes[order[root[place[linked]]]]})


def _links(classes: DataFrame, threshold: float, part_size: int) -> DataFrame:
    """(node, near, root) from every pair of parts of every group."""
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = _parts(classes, part_size).select("*", other.alias("other")).withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [(np.frombuffer(r.nodes, np.int64), np.frombuffer(r.copies), np.frombuffer(r.vectors).reshape(len(r.nodes) // 8, -1))
                 for r in rows.itertuples()]
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            return _compare(parts[0], None, threshold)
        return _compare(*parts, threshold) if len(parts) == 2 else pd.DataFrame({"node": [], "near": [], "root": []}, dtype=np.int64)

    return pairs.groupBy("group", "low", "high").applyInPandas(compare, "node long, near long, root long")


def _cuts(size: int, threshold: float) -> int:
    """How many times to cut a group of this size into blocks."""
    same_side = 1 - np.arccos(min(threshold, 1.0)) / np.pi
    kept = 0.9 * same_side ** max(np.log2(size / BLOCK), 0)
    return int(np.ceil(np.log(MISSED) / np.log(1 - kept)))


def _sided(classes: DataFrame, cuts: range) -> DataFrame:
    """Each vector once per cut, at length 1, with the sides of the cut's planes that it lies on."""
    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for numbers, rows in batch.groupby(batch["vector"].map(len)):
                x = _unit(rows["vector"])
                packed = [v.tobytes() for v in x.astype(np.float32)]
                for cut in cuts:
                    planes = np.random.default_rng([cut, numbers]).normal(size=(numbers, PLANES))
                    side = (x @ planes > 0) @ (1 << np.arange(PLANES, dtype=np.int64))
                    yield pd.DataFrame({"group": rows["group"], "cut": cut, "side": side, "node": rows["node"], "x": packed})

    return classes.select("group", "node", "vector").mapInPandas(sides, "group string, cut int, side long, node long, x binary")


def _nearest(nodes: np.ndarray, x: np.ndarray, threshold: float) -> pd.DataFrame:
    """Compare a few vectors with each other: their nearest neighbours, and what their links connect.

    Neighbours count up to twice the angle of a link: nothing further off leads to one.
    """
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    order = np.argsort(nodes)
    root = np.arange(len(nodes))
    i, j = np.nonzero(np.triu(cosine[order][:, order] >= threshold - 1e-5, 1))
    _join_roots(root, i, j)
    roots = np.empty(len(nodes), np.int64)
    roots[order] = nodes[order[root]]
    best = np.argsort(-cosine, axis=1)[:, :LIST]
    close = np.take_along_axis(cosine, best, axis=1)
    keep = close >= 2 * threshold ** 2 - 1
    near = [[{"cosine": c, "other": o} for c, o in zip(close[k][keep[k]].tolist(), nodes[best[k][keep[k]]].tolist())]
            for k in range(len(nodes))]
    some = keep.any(axis=1)
    return pd.DataFrame({"node": nodes[some], "root": roots[some], "near": pd.Series([n for n in near if n], dtype=object)})


def _from_blocks(classes: DataFrame, cuts: range, threshold: float) -> DataFrame:
    """Neighbours found in blocks of vectors that follow each other when sorted by side."""
    order = ["cut", "group", "side", "node"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(["cut", "group"], sort=False):
                for k in range(0, len(rows), BLOCK):
                    block = rows.iloc[k:k + BLOCK]
                    x = np.frombuffer(b"".join(block["x"]), np.float32).reshape(len(block), -1)
                    yield _nearest(block["node"].to_numpy(), x, threshold)

    return _sided(classes, cuts).repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compare, NEAR)


def _lists(found: DataFrame) -> DataFrame:
    """The nearest distinct neighbours of each vector, of all that were found."""
    together = F.array_distinct(F.flatten(F.collect_list("near")))
    return found.groupBy("node").agg(F.slice(F.sort_array(together, asc=False), 1, LIST).alias("near"))


def _from_neighbours(lists: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Compare the neighbours of each vector with each other, and with the vector."""
    members = lists.select("node", F.explode(F.array_append(F.transform("near", lambda n: n["other"]), F.col("node"))).alias("member"))
    met = members.join(classes.select(F.col("node").alias("member"), "vector"), "member")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _nearest(rows["member"].to_numpy(), _unit(rows["vector"]), threshold)

    return met.groupBy("node").applyInPandas(compare, NEAR)


def _descend(classes: DataFrame, cuts: range, threshold: float) -> DataFrame:
    """(node, root) rows that connect what links connect, found by refining neighbour lists until they settle.

    A list that holds nothing but links needs no refining: its vector is compared with its whole set later.
    """
    found = saved(_from_blocks(classes, cuts, threshold), "near-blocks")
    connected, lists = found.select("node", "root"), saved(_lists(found), "near-lists")
    open_ended = (F.size("near") < LIST) | (F.get("near", F.lit(LIST - 1))["cosine"] < threshold)
    active, most = lists.where(open_ended), SETTLED * lists.count()
    while active.count() > most:
        more = saved(_from_neighbours(active, classes, threshold), "near-neighbours")
        connected = connected.unionByName(more.select("node", "root"))
        better = saved(_lists(lists.unionByName(more.select("node", "near"))), "near-lists")
        active = better.where(open_ended).join(lists, ["node", "near"], "left_anti")
        lists = better
    return connected.where("node <> root")


def _recall(classes: DataFrame, linked: DataFrame, threshold: float) -> float:
    """The mean share of its links that was found, over audited vectors that have any.

    Audited vectors are the first of the table by hash; they are compared with all of their group.
    """
    asked = classes.orderBy(F.xxhash64("node")).limit(AUDITED).select("group", "node", "vector").toPandas()
    if asked.empty:
        return 1.0
    groups = {g: (r["node"].to_numpy(), _unit(r["vector"])) for g, r in asked.groupby("group")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby("group"):
                if group in groups:
                    nodes, x = groups[group]
                    links = (x @ _unit(rows["vector"]).T >= threshold) & (nodes[:, None] != rows["node"].to_numpy())
                    yield pd.DataFrame({"node": nodes, "there": links @ rows["copies"].to_numpy(np.int64)})

    there = classes.select("group", "node", "copies", "vector").mapInPandas(compare, "node long, there long")
    there = there.groupBy("node").agg(F.sum("there").alias("there")).where("there > 0")
    share = there.join(linked, "node", "left").select(F.avg(F.coalesce("near", F.lit(0)) / F.col("there"))).first()[0]
    return 1.0 if share is None else share


def _all_links(classes: DataFrame, threshold: float, part_size: int) -> tuple[DataFrame, DataFrame]:
    """(node, near) with the number of links of each linked vector, and (node, root) rows that connect them."""
    largest = classes.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    cuts, done, connected = _cuts(largest, threshold), 0, None
    while True:
        found = _descend(classes, range(done, done + cuts), threshold)
        connected = found if connected is None else connected.unionByName(found)
        sets = connected_components(connected, "node", "root").select("node", F.col("component").cast("string").alias("set"))
        hanging = classes.join(sets, "node").select(F.col("set").alias("group"), "node", "copies", "vector")
        links = saved(_links(hanging, threshold, part_size), "near-vectors")
        counts = links.groupBy("node").agg(F.sum("near").alias("near"))
        done += cuts
        if _recall(classes, counts, threshold) >= LEAST_RECALL:
            return counts, links


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                 threshold: float = THRESHOLD, part_size: int = PART) -> DataFrame:
    """One row per vector: key, n_links (others linked directly), component_id (the smallest key
    reachable by links) and kept (whether that is its own).

    Pairs of one group link from a cosine of ``threshold`` on.  Vectors without a group or key, and
    those that are null, zero or hold a null, NaN or infinite number, link with nothing.  Vectors of
    unlike length are not compared.  Equal vectors of a group are linked, and compared as one.
    No pair below the threshold links.  Links are found by descent: an audit makes sure that vectors
    have at least 99 % of theirs on average.  An empty table gives an empty one.
    """
    x = F.col(f"`{vector}`")
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{group}`").alias("label"), x.alias("vector"))
    whole = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = rows.where(whole & F.exists("vector", lambda v: v != 0) & F.col("label").isNotNull() & F.col("key").isNotNull())
    named = F.concat_ws(":", F.col("label").cast("string"), F.size("vector").cast("string"))
    classes = saved(good.groupBy(named.alias("group"), "vector").agg(F.min("key").alias("node"), F.count("*").alias("copies")),
                    "vector-classes")

    counts, linked = _all_links(classes, threshold, part_size)
    found = connected_components(linked, "node", "root")
    result = classes.join(counts, "node", "left").join(found, "node", "left").select(
        "group", "vector", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    usable = good.withColumn("group", named).join(result, ["group", "vector"]).select("key", "n_links", "component_id")
    rest = rows.where(~F.coalesce(whole & F.exists("vector", lambda v: v != 0), F.lit(False)) | F.col("label").isNull()
                      | F.col("key").isNull()).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return usable.unionByName(rest).select(F.col("key").alias(key), "n_links", "component_id",
                                           F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))
