"""Order-independent document fingerprints that add up: a homomorphic multiset hash.

A document's vector is the sum, lane by lane and modulo a power of two, of the vectors hashed from
its paragraphs. Equal multisets of paragraphs have equal vectors in any order, and a paragraph can
be put in or taken out by adding or subtracting its own vector. Everything here is built from
DataFrame functions, so the work stays inside Spark's own code.

A paragraph's vector has two parts. Eight lanes modulo 2**32 hash the paragraph whole and tell
documents apart. 128 more lanes modulo 2**32 count, for each bit of a hash, the phrases of the
paragraph that have it set, beside the number of phrases; from these follows how much of their
wording two documents share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederflow.llm.common import let, whole_text

#: A phrase begins at every word: it and up to three more of its paragraph. A changed word changes four at most.
PHRASE = r"(?<![^\x20\x09-\x0D])(?=([^\x20\x09-\x0D]+(?:[\x20\x09\x0B-\x0D]+[^\x20\x09-\x0D]+){0,3}))"
HASHES = 2
#: Four lanes of 16 bits in one long count ``COUNTED`` phrases at most, then they go into lanes of 32 bits.
ONES = 0x0001000100010001
COUNTED = (1 << 15) - 1
LOW16, LOW32 = 0xFFFF, 0xFFFFFFFF


def vector(text: Column) -> Column:
    """The document vector as longs: 8 paragraph lanes, the number of phrases, packed phrase lanes."""
    def paragraphs(parts: Column) -> Column:
        names = [f"p{i}" for i in range(8)]

        def step(a: Column, part: Column) -> Column:
            hashes = [F.xxhash64(F.lit(i), part) for i in range(4)]
            lanes = [x for h in hashes for x in (h.bitwiseAND(LOW32), F.shiftrightunsigned(h, 32))]
            return F.struct(*((a[n] + x).bitwiseAND(LOW32).alias(n) for n, x in zip(names, lanes)))

        return F.aggregate(parts, F.struct(*(F.lit(0).cast("long").alias(n) for n in names)), step,
                           lambda a: F.array(*(a[n] for n in names)))

    def zeros(names: list[str]) -> Column:
        return F.struct(*(F.lit(0).cast("long").alias(n) for n in names))

    def counted(parts: Column) -> Column:
        names = [f"q{i}" for i in range(16 * HASHES)]
        # The number of the hash comes first: what follows then starts from different states.
        hashes = F.transform(parts, lambda p: F.struct(*(F.xxhash64(F.lit(i), p).alias(f"h{i}") for i in range(HASHES))))
        return F.aggregate(hashes, zeros(names), lambda a, h: F.struct(*(
            (a[n] + F.shiftrightunsigned(h[f"h{i // 16}"], i % 16).bitwiseAND(ONES)).alias(n) for i, n in enumerate(names))),
            lambda a: F.array(*(a[n] for n in names)))

    def widened(x: Column) -> Column:
        return F.array(*(F.shiftrightunsigned(x, k).bitwiseAND(LOW16) + F.shiftleft(F.shiftrightunsigned(x, k + 16).bitwiseAND(LOW16), 32)
                         for k in (0, 32)))

    def phrases(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(parts) / COUNTED).cast("int")), lambda b: F.flatten(F.transform(
            counted(F.slice(parts, b * COUNTED + 1, F.lit(COUNTED))), widened)))
        sums = F.reduce(blocks, F.array_repeat(F.lit(0).cast("long"), 32 * HASHES), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
        return F.concat(F.array(F.size(parts).cast("long")), sums)

    return F.concat(let(F.split(text, "\n"), paragraphs), let(F.regexp_extract_all(text, F.lit(PHRASE), 1), phrases))


def as_text(v: Column) -> Column:
    """The fingerprint as lowercase hexadecimal digits."""
    head = F.transform(F.slice(v, 1, 8), lambda x: F.lpad(F.hex(x), 8, "0"))
    tail = F.transform(F.slice(v, 9, 32 * HASHES + 1), lambda x: F.lpad(F.hex(x), 16, "0"))
    return F.lower(F.concat(F.array_join(head, ""), F.array_join(tail, "")))


def likeness(a: Column, b: Column) -> Column:
    """How much wording two documents share by their vectors: 1 for equal ones, near 0 for strangers.

    A lane counts n phrases of which about half have the bit set; twice the count less n is a sum
    of random signs, and the product of two such sums grows only with shared phrases.
    """
    def signs(v: Column) -> Column:
        return F.flatten(F.transform(F.slice(v, 10, 32 * HASHES), lambda x: F.array(*(
            (lane * 2 - v[8]).cast("double") for lane in (x.bitwiseAND(LOW32), F.shiftrightunsigned(x, 32))))))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    shared = let(F.struct(signs(a).alias("a"), signs(b).alias("b")), lambda s: 2 * dot(s["a"], s["b"]) / F.greatest(
        dot(s["a"], s["a"]) + dot(s["b"], s["b"]), F.lit(1.0)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared)))


def with_next(docs: DataFrame, names: list[str], rows_per_range: int = 16, quantiles: int = 512) -> DataFrame:
    """``docs`` with ``next_<name>`` for each of ``names``: the values of the next row by doc_id, and
    for the last row those of the first.

    The ids are cut at their approximate quantiles, and between these into equal ranges, so that ids in
    distant clusters spread as well as others. A row looks inside its range; the first row of each range
    is also handed to the range before it. A missing id comes first, and rows with equal ids are in the
    order of their values.
    """
    n = docs.count()
    parts = max(1, min(quantiles, n // rows_per_range))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts + 1)], 20 * parts)).first()[0] or [0]
    cuts = sorted(set(cuts))
    inside = math.ceil(min(65536, n / rows_per_range) / len(cuts))
    bounds = F.array(*(F.lit(c).cast("long") for c in [*cuts, cuts[-1] + 1]))

    def place(part: Column) -> Column:
        # Cuts are approximate: ids before the first and after the last stay in the ranges at the ends.
        low, high = F.element_at(bounds, part), F.element_at(bounds, part + 1)
        share = (F.col("doc_id") - low).cast("double") / (high - low)
        return part * inside + F.greatest(F.lit(0), F.least(F.lit(inside - 1), F.floor(share * inside)))

    part = F.least(F.lit(len(cuts)), F.greatest(F.lit(1), F.size(F.filter(bounds, lambda c: c <= F.col("doc_id")))))
    ranged = docs.withColumn("range", F.when(F.col("doc_id").isNull(), F.lit(-1).cast("long")).otherwise(let(part, place).cast("long")))
    order = [F.col("doc_id").asc_nulls_first(), *(F.col(n) for n in names)]
    firsts = ranged.groupBy("range").agg(F.min(F.struct(F.col("doc_id"))).alias("first"))
    by_range = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(by_range), F.max("range").over(Window.partitionBy()))
    firsts = firsts.select(F.col("range").alias("of"), F.col("first")["doc_id"].alias("first_id"), before.alias("before"))
    shared = ranged.join(F.broadcast(firsts), (F.col("range") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    copies = F.when(F.col("before").isNull(), F.array(F.struct("range", F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("before").alias("range"), F.lit(True).alias("guest"))))
    dealt = shared.withColumn("at", F.explode(copies)).drop("range", "of", "first_id", "before").select("*", "at.range", "at.guest").drop("at")
    window = Window.partitionBy("range").orderBy("guest", *order)
    return (dealt.select("*", *(F.lead(n).over(window).alias(f"next_{n}") for n in names))
            .where(~F.col("guest")).drop("range", "guest"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``vector`` for each row of ``docs``.

    A missing text counts as empty, which is one empty paragraph without phrases. Repeated rows
    each have their fingerprint. An empty table gives an empty result. Other columns are ignored.
    """
    return docs.select("doc_id", whole_text().alias("text")).withColumn("vector", vector(F.col("text")))


def edited(text: Column, following: Column) -> Column:
    """The text with its last half, rounded down, replaced by as many first characters of the next."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def edit_report(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint stands to that of a half rewritten text and of its neighbour."""
    rows = with_next(fingerprints(docs), ["text", "vector"])
    changed = rows.withColumn("edited", edited(F.col("text"), F.col("next_text")))
    both = changed.withColumn("edited_vector", vector(F.col("edited")))
    return both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("vector")).alias("fingerprint"), as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))
