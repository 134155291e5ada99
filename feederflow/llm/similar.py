"""Groups of documents that share most of their wording: an exact similarity join.

Two documents are linked if the Jaccard similarity of their sets of word shingles reaches a
threshold. Sets are read in one order, rare shingles first, and two similar sets must then share
some of their first shingles. Rare shingles are indexed one by one, and a pair must share several.
A set whose first shingles include frequent ones has its prefix extended, and pairs of frequent
shingles of one class are indexed together. Sets that meet in this index are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feederflow.llm.common import among, stored
from feederflow.llm.components import connected_components
from feederflow.llm.shingles import mixed, shingle_sets

#: Shingles are counted in so many slots, in parts that are added up apart. A slot well above the
#: mean holds a frequent shingle. Too few slots make more candidates, not other results.
SLOTS, PARTS = 1 << 22, 256
#: Rare shingles that a pair must share to be compared.
SHARED = 5
#: Classes of frequent shingles.
CLASSES = 8
#: Sets up to this size have pairs of shingles as their only keys.
SHORT = 24
#: Members of an index key that are paired one by one; larger groups are chained to one member.
PAIRED = 128
#: Sets that are compared with one another in one task.
BLOCK = 512


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares with any similar set, at least."""
    return -(-n * percent // 100)


def _profiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size and key of each set, and after them how often this part of the table fills each slot."""
    slots, counts = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    names = ["doc_id", "set_key", "n_shingles", "part", "slots", "counts"]
    for batch in batches:
        sets = list(shingle_sets(batch.column("text"), width))
        keys = [int((mixed(s + np.uint64(len(s))).sum(dtype=np.uint64)).astype(np.int64)) if len(s) else None for s in sets]
        n = len(sets)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
            pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], names=names)
        found = np.concatenate([s.astype(np.uint32) for s in sets]) & np.uint32(SLOTS - 1)
        new, times = np.unique(found, return_counts=True)
        slots, place = np.unique(np.concatenate([slots, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(slots)).astype(np.uint32)
    edges = np.searchsorted(slots, np.arange(PARTS + 1) * (SLOTS // PARTS))
    rows = [(i, slots[a:b].tobytes(), counts[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    parts, s, c = zip(*rows) if rows else ((), (), ())
    n = len(rows)
    yield pa.RecordBatch.from_arrays([
        pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
        pa.array(parts, pa.int32()), pa.array(s, pa.binary()), pa.array(c, pa.binary())], names=names)


def _frequent_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each part and keeps the slots well above the mean of their part."""
    size = SLOTS // PARTS
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, slots, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
            total = totals.setdefault(part, np.zeros(size, np.int64))
            total[np.frombuffer(slots, np.uint32) - np.uint32(part * size)] += np.frombuffer(counts, np.uint32)
    found = {p: np.flatnonzero(t > t.mean() + 5 * np.sqrt(t.mean()) + 5) for p, t in totals.items()}
    bits = [np.packbits(np.bincount(f, minlength=size).astype(bool)).tobytes() for f in found.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(bits, pa.binary())], names=["part", "bits"])


def set_key(shingles: np.ndarray) -> int:
    """One number for a set; sets with equal numbers and sizes are taken for equal."""
    return int(mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a set, and how many shared shingles each of them counts for.

    ``frequent`` tells which of the sorted ``shingles`` are. The keys that two similar sets share
    count for ``SHARED`` at least.
    """
    n, rare = len(shingles), len(shingles) - int(frequent.sum())
    order = np.concatenate([shingles[~frequent], shingles[frequent]])
    basic = n - least_overlap(n, percent) + 1
    pairs = []
    if n <= SHORT * 100 // percent + 1:
        pairs += combinations(order[:basic + 1].tolist(), 2)
    single = order[:basic + SHARED - 1 if n > SHORT else 0]
    if rare < len(single):
        longer = order[:basic + SHARED - 1 + CLASSES]
        single, rest = longer[:rare], longer[rare:]
        classes = (rest >> np.uint64(40)) % np.uint64(CLASSES)
        pairs += [p for c in range(CLASSES) for p in combinations(rest[classes == c].tolist(), 2)]
    joint = np.array(pairs, np.uint64).reshape(-1, 2)
    keys = np.concatenate([single, mixed(joint[:, 0] * np.uint64(3) + mixed(joint[:, 1]))]).astype(np.int64)
    return keys, np.repeat(np.array([1, SHARED], np.int8), [len(single), len(joint)])


def meeting_pairs(key: np.ndarray, weight: np.ndarray, a: np.ndarray, n: np.ndarray, percent: int, chained: bool = False) -> list[np.ndarray]:
    """(a, b, weight) of the sets that share a key, from rows sorted by key. ``chained``: the first key
    has more sets than these and is large."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.append(starts, len(key)))
    large = np.repeat((sizes > PAIRED) | (chained & (starts == 0)), sizes)
    first = np.repeat(starts, sizes)
    found = [(a[first[large]], a[large], np.full(int(large.sum()), SHARED, np.int8))]
    key, weight, a, n = (x[~large] for x in (key, weight, a, n))
    for k in range(1, PAIRED):
        at = np.flatnonzero(key[k:] == key[:-k])
        if not len(at):
            break
        low, high = np.minimum(n[at], n[at + k]), np.maximum(n[at], n[at + k])
        at = at[low * 100 >= high * percent]
        found.append((a[at], a[at + k], weight[at]))
    x, y, w = (np.concatenate(c) for c in zip(*found))
    differ = x != y
    return [np.minimum(x, y)[differ], np.maximum(x, y)[differ], w[differ]]


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches by links, comparing all with all.

    The numbers of shared shingles come from products of the matrix of sets and shingles, a slice of
    shingles at a time.
    """
    m, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times > 1
    row = np.repeat(np.arange(m), sizes)[several[column]]
    column = (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((m, m), np.float32)
    width = 4096
    for start in range(0, int(several.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((m, min(width, int(several.sum()) - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    link = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes - shared.astype(np.int64))
    np.fill_diagonal(link, True)
    label = np.arange(m)
    while True:
        new = np.where(link, label, m).min(1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _index(docs: DataFrame, bits: bytes, percent: int, width: int) -> DataFrame:
    """The index keys of all sets of two shingles or more, once for each task that meets a set."""
    frequent = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for s in shingle_sets(batch.column("text"), width):
                if len(s) < 2 or (own := set_key(s)) in seen:
                    continue
                seen.add(own)
                k, w = index_keys(s, frequent[s.astype(np.uint32) & np.uint32(SLOTS - 1)], percent)
                found.append((k, w, np.full(len(k), own), np.full(len(k), len(s), np.int32)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["key", "weight", "a", "n"])

    return docs.select("text").mapInArrow(keys, "key long, weight byte, a long, n int")


def meetings(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """``meeting_pairs`` of an index sorted by key and set, wherever its batches are cut."""
    left = [np.zeros(0, t) for t in (np.int64, np.int8, np.int64, np.int32)]
    chained = False  # the first set in ``left`` stands for a key that is large already

    def pairs(rows: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(f) for f in meeting_pairs(*rows, percent, chained)], names=["a", "b", "weight"])

    for batch in batches:
        rows = [np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate(left)]
        again = np.concatenate([[False], (rows[0][1:] == rows[0][:-1]) & (rows[2][1:] == rows[2][:-1])])[:len(rows[0])]
        rows = [r[~again] for r in rows]
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        if len(rows[0]) - cut > PAIRED or (chained and not cut):  # the last key goes on: its first set stands for those so far
            yield pairs(rows)
            left, chained = [r[cut:cut + 1] for r in rows], True
        else:
            if cut:
                yield pairs([r[:cut] for r in rows])
            left, chained = [r[cut:] for r in rows], False
    if len(left[0]):
        yield pairs(left)


def _candidates(index: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets whose shared keys count for enough."""
    met = index.repartition("key").sortWithinPartitions("key", "a").mapInArrow(
        lambda batches: meetings(batches, percent), "a long, b long, weight byte")
    return met.groupBy("a", "b").agg(F.sum("weight").alias("weight")).where(F.col("weight") >= SHARED).select("a", "b")


def _links(grouped: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (a, b) between the sets of each group, enough to connect all that are linked."""
    def compare(group: pa.Table) -> pa.Table:
        keys = group.column("set_key").to_numpy()
        label = linked_sets(list(shingle_sets(group.column("text").combine_chunks(), width)), percent)
        apart = label != np.arange(len(label))
        return pa.table({"a": keys[label[apart]], "b": keys[apart]})

    return grouped.groupBy("group", "i", "j").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = 85, width: int = 4) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (doc_id, text).

    Two documents are linked if at least ``percent`` % of the shingles of ``width`` words that either
    holds are in both. ``component_id`` is the smallest doc_id that a document reaches by links, its own
    included. Equal sets are compared once. Groups of more than ``BLOCK`` candidates are cut into
    blocks, and every two blocks are compared in a task of their own.

    A document without words, or without a text, is linked with nothing. Repeated rows each get
    their result and are linked with one another. Rows without an id keep their links; their
    component is named by the ids in it. An empty table gives an empty result. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    profiles = stored(docs.mapInArrow(lambda batches: _profiles(batches, width), T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(
        "set_key long, n_shingles long, part int, slots binary, counts binary").fields])), "set-profiles")
    parts = profiles.where(F.col("part").isNotNull()).select("part", "slots", "counts").repartition("part").mapInArrow(
        _frequent_slots, "part int, bits binary").collect()
    found = {r["part"]: bytes(r["bits"]) for r in parts}
    bits = b"".join(found.get(i, bytes(SLOTS // PARTS // 8)) for i in range(PARTS))
    sets = profiles.where(F.col("part").isNull()).select("doc_id", "set_key", "n_shingles")

    near = connected_components(_candidates(_index(docs, bits, percent, width), percent))
    first = sets.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    wanted = near.join(first, near["node"] == first["set_key"]).select("set_key", "component", "doc_id")
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = stored(wanted.join(sizes, "component").withColumn("i", F.pmod("set_key", "blocks").cast("int")), "candidates")
    mates = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: j != F.col("i")))
    dealt = wanted.withColumn("mate", F.explode(mates)).select(
        F.col("component").alias("group"), F.least("i", "mate").alias("i"), F.greatest("i", "mate").alias("j"), "set_key", "doc_id")
    texts = docs.where(among(F.xxhash64("doc_id"), wanted.select(F.xxhash64("doc_id").alias("key"))))
    links = _links(dealt.join(texts, "doc_id").drop("doc_id").dropDuplicates(["group", "i", "j", "set_key"]), percent, width)

    groups = connected_components(links)
    named = groups.join(first, groups["node"] == first["set_key"]).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = groups.join(named, "component").select(F.col("node").alias("set_key"), "component_id")
    firsts = first.withColumnRenamed("doc_id", "first_id")
    return (sets.join(firsts, "set_key", "left").join(joined, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = 85, width: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one that the group is named after.

    Of rows repeated in id and text one stays. Rows without an id, or without words, all stay.
    """
    found = stored(similar_documents(docs, percent, width), "similar")
    times = found.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("component_id") != F.col("doc_id")).alias("gone"), F.count("*").alias("n"))
    touched = times.where(F.col("gone") | (F.col("n") > 1))
    hit = F.coalesce(among(F.xxhash64("doc_id"), touched.select(F.xxhash64("doc_id").alias("key"))), F.lit(False))
    some = docs.where(hit).join(touched.where("gone").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    return docs.where(~hit).unionByName(some.withColumn("__once", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
                                        .dropDuplicates(["doc_id", "text", "__once"]).drop("__once"))
