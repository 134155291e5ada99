"""Passages that an earlier document holds already, removed byte for byte.

Long stretches come first. Texts are cut where their content says so, and each piece belongs to the
smallest document that has it. The others lose it, and need no closer look: the first holder of any
string inside lies elsewhere.

What is left is compared by strings of ``LENGTH`` bytes. Each contains an anchor: the ``GRAM`` bytes
whose hash is the smallest in it. Equal strings have their anchor in the same place, so documents can
only share a string where they share an anchor. The surroundings of shared anchors, just wide enough
for every string around them, meet by anchor; their suffixes are sorted, equal strings stand side by
side, and each gets the smallest document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from feederflow.llm.common import among, key_map, stored, whole_text
from feederflow.llm.shingles import BYTES, STEP, Powers, mixed, text_bytes
from feederflow.llm.suffixes import BREAK, suffix_array

LENGTH, GRAM = 50, 24
#: Bytes on either side of an anchor that can belong to the same string.
REACH = LENGTH - GRAM
#: One in so many anchors begins a new piece.
PIECE = 8
#: First holders of pieces are known by one bit each of a map of this size, and anchors seen twice by
#: one each of another, in parts. A corpus that fills the maps sends more surroundings on; the result
#: is the same.
FIRSTS = 1 << 26
SLOTS, PARTS = 1 << 27, 1024
#: Characters whose suffixes are sorted together.
SORTED = 1 << 16
#: Anchors that occur more often than this have their strings compared as rows of their own.
GROUP = 10_000


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of the texts between ``offsets`` begin, and their hashes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = Powers.first(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[:-1], dtype=np.uint64)])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    # The place in the low bits makes the first of equal hashes the smallest.
    ranked = (grams & ~np.uint64(0xFFFFFFFF)) + np.arange(1, len(grams) + 1, dtype=np.uint64)
    least = sliding(ranked, REACH + 1, np.minimum)
    for end in offsets[1:-1]:  # no string reaches from one text into the next
        least[max(0, end - LENGTH + 1):end] = 0
    padded = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    at = np.flatnonzero(sliding(padded, REACH + 1, np.maximum) == ranked)
    return at, grams[at]


def anchored(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """The anchors of a few texts at a time: first text, text after the last, where the texts lie,
    and each anchor's place and hash."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP, "right")) - 1)
        place, grams = anchors(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        yield at, to, offsets, place + offsets[at], grams
        at = to


def pieces(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text, start, end and hash of each piece of the texts between ``offsets``. A piece reaches
    ``LENGTH`` bytes into the next, so that every string lies in the piece in which it starts."""
    text = np.searchsorted(offsets, cuts, "right") - 1
    starts = np.union1d(offsets[:-1][np.diff(offsets) >= LENGTH], cuts[cuts + LENGTH <= offsets[text + 1]])
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], offsets[-1]) + LENGTH, offsets[text + 1])
    whole = memoryview(np.ascontiguousarray(data))
    keys = np.fromiter((xxh3_64_intdigest(whole[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
    return text, starts, ends, keys.view(np.int64)


def cut_texts(texts: pa.Array) -> Iterator[tuple]:
    """The anchors and the pieces of a few texts at a time."""
    data, _ = text_bytes(texts)
    for a, b, offsets, place, grams in anchored(texts):
        yield offsets, place, grams, pieces(data, offsets[a:b + 1], place[grams % np.uint64(PIECE) == 0]), a


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offsets, _, _, (text, starts, ends, keys), first in cut_texts(batch.column("text")):
            text = text + first
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array((starts - offsets[text]).astype(np.int32)),
                 pa.array((ends - offsets[text]).astype(np.int32)), pa.array(keys)], names=["doc_id", "text_key", "start", "end", "piece"])


def fresh_anchors(batch: pa.RecordBatch, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The anchors of a few texts at a time, without those whose strings all lie in pieces that a
    smaller document has: where the texts lie, and each anchor's place and hash."""
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
    for offsets, place, grams, (text, starts, _, keys), first in cut_texts(batch.column("text")):
        at = (keys ^ ids[text + first]) & (FIRSTS - 1)
        fresh = np.concatenate([[0], np.cumsum(firsts[at // 32] >> (at % 32).astype(np.uint32) & np.uint32(1), dtype=np.int64)])
        begin = np.maximum(place - REACH, offsets[np.searchsorted(offsets, place, "right") - 1])
        some = fresh[np.searchsorted(starts, place, "right")] > fresh[np.searchsorted(starts, begin, "right") - 1]
        yield offsets, place[some], grams[some]


def _seen(docs: DataFrame, firsts: np.ndarray) -> DataFrame:
    """The hashes of all anchors, cut to 42 bits: the part, the slot in it and 13 bits more."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.uint64(SLOTS // PARTS)
        for batch in batches:
            grams = np.concatenate([np.zeros(0, np.uint64), *(g for *_, g in fresh_anchors(batch, firsts))])
            slot = grams % np.uint64(SLOTS)
            part = (slot // width).astype(np.int32)
            order = np.argsort(part, kind="stable")
            values = (slot % width + (grams >> np.uint64(40)) % np.uint64(2**32 // int(width)) * width).astype(np.uint32)[order]
            edges = np.searchsorted(part[order], np.arange(PARTS + 1))
            rows = [(i, values[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=["part", "values"])

    return docs.select("doc_id", "text").mapInArrow(cut, "part int, values binary")


def _twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of each part that an anchor fills twice or more, one bit each."""
    found: dict[int, list[bytes]] = {}
    for batch in batches:
        for part, values in zip(batch.column("part").to_pylist(), batch.column("values").to_pylist()):
            found.setdefault(part, []).append(values)
    width = SLOTS // PARTS
    bits = []
    for values in found.values():
        own = np.sort(np.frombuffer(b"".join(values), np.uint32))
        slots = np.zeros(width, bool)
        slots[own[1:][own[1:] == own[:-1]] % width] = True
        bits.append(np.packbits(slots, bitorder="little").tobytes())
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(bits, pa.binary())], names=["part", "bits"])


def _surroundings(docs: DataFrame, firsts: np.ndarray, bits: bytes) -> DataFrame:
    """A row for each anchor that may be shared: where its surroundings begin, and these."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(bits, np.uint8)
        for batch in batches:
            texts = batch.column("text")
            data, _ = text_bytes(texts)
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            for offsets, place, grams in fresh_anchors(batch, firsts):
                slot = grams % np.uint64(SLOTS)
                hit = (known[slot // np.uint64(8)] >> (slot % np.uint64(8)).astype(np.uint8) & 1).astype(bool)
                place, grams = place[hit], grams[hit]
                text = np.searchsorted(offsets, place, "right") - 1
                start = np.maximum(place - REACH, offsets[text])
                size = np.minimum(place + LENGTH, offsets[text + 1]) - start
                ends = np.concatenate([[0], np.cumsum(size)])
                around = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
                strings = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(around.tobytes())])
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(rows), keys.take(rows), pa.array((start - offsets[text]).astype(np.int32)), pa.array(grams.astype(np.int64)),
                     pa.array((place - start).astype(np.int32)), strings], names=["doc_id", "text_key", "at", "gram", "left", "around"])

    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("text_key long, at int, gram long, left int, around binary").fields])
    return docs.mapInArrow(cut, schema).withColumn("around_key", F.xxhash64("around", "left"))


def first_holders(strings: list[str], widths: list[int], holders: list[int]) -> list[tuple[int, int] | None]:
    """For each string the first and the last start from which its width of characters also stands in
    a string with a smaller holder, if any does. Strings of different widths have nothing in common."""
    text = BREAK.join(strings)
    owner = [(i, j) for i, s in enumerate(strings) for j in range(len(s) + 1)]
    found: list[tuple[int, int] | None] = [None] * len(strings)
    run: list[tuple[int, int]] = []
    last = ""

    def close() -> None:
        if len(run) > 1:
            least = min(holders[i] for i, _ in run)
            for i, j in run:
                if holders[i] > least:
                    low, high = found[i] or (j, j)
                    found[i] = min(low, j), max(high, j)

    for start in suffix_array(text):
        i, j = owner[start]
        if j + widths[i] <= len(strings[i]):
            now = text[start:start + widths[i]]
            if now != last:
                close()
                run, last = [], now
            run.append((i, j))
    close()
    return found


def shared_sides(sides: list[str]) -> list[int]:
    """How many characters each string has in common with the beginning of any other one."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    common = [0, *(len(commonprefix([sides[a], sides[b]])) for a, b in zip(order, order[1:])), 0]
    out = [0] * len(sides)
    for i, near in zip(order, map(max, common, common[1:])):
        out[i] = near
    return out


def narrowed(rows: list[tuple[str, str]]) -> Iterator[tuple[int, int, str, str, str, int]]:
    """What has to be compared of the surroundings (before the anchor backwards, after it) of one anchor:
    row, characters before the anchor, these without the core, the core, the rest after it, and how many
    characters make a string if anchor and core count as one. The core belongs to every string that any
    two rows can share."""
    left, right = shared_sides([r[0] for r in rows]), shared_sides([r[1] for r in rows])
    some = [i for i in range(len(rows)) if left[i] + right[i] >= REACH]
    if some:
        a, b = REACH - max(right[i] for i in some), REACH - max(left[i] for i in some)
        for i in some:
            before, after = rows[i]
            yield i, left[i], before[a:left[i]][::-1], f"{before[:a]}|{after[:b]}", after[b:right[i]], REACH + 1 - a - b


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor: surroundings of which another document has all or some strings."""
    names = ["gram", "around_key", "around", "left", "low", "high"]
    group: list[tuple] = []
    waiting: list[tuple] = []
    cores: dict[tuple[int, str], str] = {}
    out: list[tuple] = []
    size = 0

    def close() -> None:
        nonlocal size
        rest = set(range(len(group)))
        if len(group) > 1:
            texts = [r[2].decode("latin-1").replace(BREAK, "\u0100") for r in group]
            for i, left, before, core, after, width in narrowed([(t[:r[3]][::-1], t[r[3] + GRAM:]) for t, r in zip(texts, group)]):
                symbol = cores.setdefault((group[i][0], core), chr(0x200 + len(cores)))
                waiting.append((group[i], group[i][3] - left, before + symbol + after, width))
                size += len(before) + len(after) + 2
                rest.discard(i)
        out.extend((r[0], r[1], len(r[2]), r[4], None, None) for r in map(group.__getitem__, rest) if r[4] != r[5])
        group.clear()

    def solve() -> None:
        nonlocal size
        found = first_holders([w[2] for w in waiting], [w[3] for w in waiting], [w[0][4] for w in waiting])
        for (r, skipped, _, _), span in zip(waiting, found):
            if span or r[4] != r[5]:
                out.append((r[0], r[1], len(r[2]), r[4], *((skipped + j for j in span) if span else (None, None))))
        waiting.clear()
        cores.clear()
        size = 0

    def rows() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 6
        out.clear()
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["gram", "around_key", "size", "low", "first", "last"])

    for batch in batches:
        for r in zip(*(batch.column(n).to_pylist() for n in names)):
            if group and group[-1][0] != r[0]:
                close()
                if size >= SORTED:
                    solve()
            group.append(r)
        yield rows()
    close()
    solve()
    yield rows()


def _holders_by_string(distinct: DataFrame) -> DataFrame:
    """The same for anchors that occur very often: each string is a row, and the smallest document
    of each is found by grouping."""
    size = F.length("around")
    strings = distinct.select("gram", "around_key", "low", F.posexplode(F.transform(
        F.sequence(F.lit(1), size - LENGTH + 1), lambda i: F.xxhash64(F.col("around").substr(i, F.lit(LENGTH))))).alias("at", "string"))
    least = strings.groupBy("gram", "string").agg(F.min("low").alias("least"), F.max("low").alias("most")).where("least < most")
    some = strings.join(least, ["gram", "string"]).where("least < low").groupBy("gram", "around_key").agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    return distinct.join(some, ["gram", "around_key"], "left").where("low != high or first is not null").select(
        "gram", "around_key", size.alias("size"), "low", "first", "last")


def repeated_spans(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """``doc_id``, ``text_key`` and ``found``: the spans (start, end) in bytes, overlapping ones among
    them, of ``docs`` (doc_id, text, text_key) that a smaller doc_id holds too. Anchors that occur more than
    ``group`` times are spread over tasks."""
    docs = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    key = [docs.schema["doc_id"], docs.schema["text_key"]]
    cut = stored(docs.mapInArrow(_pieces, T.StructType([*key, *T._parse_datatype_string("start int, end int, piece long").fields])), "pieces")
    owners = stored(cut.groupBy("piece").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")), "piece-owners")
    firsts = key_map(owners.select(F.col("piece").bitwiseXOR(F.col("low").cast("long")).alias("key")), FIRSTS)
    copied = cut.join(owners.where("low != high"), "piece").where("low < doc_id").select("doc_id", "text_key", F.struct("start", "end").alias("span"))

    parts = {r["part"]: bytes(r["bits"]) for r in _seen(docs, firsts).repartition("part").mapInArrow(_twice, "part int, bits binary").toLocalIterator()}
    bits = b"".join(parts.get(i, bytes(SLOTS // PARTS // 8)) for i in range(PARTS))
    around = stored(_surroundings(docs, firsts, bits), "surroundings")
    # A few other anchors may count as frequent too, with the same result.
    frequent = among(F.col("gram"), around.groupBy(F.col("gram").alias("key")).count().where(F.col("count") > group))

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.groupBy("gram", "around_key", "around", "left").agg(
            F.min("doc_id").cast("long").alias("low"), F.max("doc_id").cast("long").alias("high"))

    few = distinct(around.where(~frequent).repartition("gram")).sortWithinPartitions("gram")
    holders = few.mapInArrow(_holders, "gram long, around_key long, size int, low long, first int, last int").unionByName(
        _holders_by_string(stored(distinct(around.where(frequent)), "frequent-surroundings")))
    met = around.select("doc_id", "text_key", "at", "gram", "around_key").join(holders, ["gram", "around_key"])
    # A later document loses all of the surroundings. The first one loses the strings that others had
    # before it; as these overlap, they make one span.
    later = F.col("doc_id") > F.col("low")
    spans = met.where(later | F.col("first").isNotNull()).select("doc_id", "text_key", F.struct(
        (F.col("at") + F.when(later, 0).otherwise(F.col("first"))).alias("start"),
        (F.col("at") + F.when(later, F.col("size")).otherwise(F.col("last") + LENGTH)).alias("end")).alias("span"))
    return copied.unionByName(spans).groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("found"))


def joined_runs(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def remove_repeats(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` for each row of ``docs``.

    ``kept`` is the text in UTF-8 without each byte that lies in a string of ``LENGTH`` bytes that a
    document with a smaller doc_id holds as well, judged on the texts as given; it may begin or end
    inside a character. ``n_spans`` is the number of runs removed.

    Missing and empty texts, and texts of fewer bytes, stay as they are. Rows with equal ids don't
    count as earlier for one another, and rows without an id lose nothing and count for nobody. An
    empty table gives an empty result. Other columns are ignored. Anchors that occur more than ``group`` times
    are spread over tasks; the result is the same.
    """
    docs = docs.select("doc_id", whole_text().alias("text")).withColumn("text_key", F.xxhash64("text"))
    spans = stored(repeated_spans(docs, group), "repeats")
    key = F.xxhash64("doc_id", "text_key")
    hit = among(key, spans.select(key.alias("key")))
    size = F.octet_length("text").cast("long")
    none = F.lit(0).cast("long")
    whole = docs.where(~hit).select("doc_id", size.alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("text").cast("binary").alias("kept"))

    names = whole.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                runs = joined_runs(found or [])
                starts, ends = [0, *(e for _, e in runs)], [*(s for s, _ in runs), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(starts, ends))
                rows.append((len(text), len(text) - len(kept), len(runs), kept))
            columns = list(zip(*rows)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    some = docs.where(hit).join(spans, ["doc_id", "text_key"], "left").select("doc_id", F.col("text").cast("binary"), "found")
    return whole.unionByName(some.mapInArrow(cut, whole.schema))
