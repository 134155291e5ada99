"""How the wording of a language's sources differs: an exact audit of term frequencies.

Every source of a language is compared with each other source over all terms that the language uses
widely, and with the language as a whole for the terms that mark it out. The second question asks
for the best ``TOP`` terms of each source. A term stands above another if the source has it no less
often, the language no more often, and it comes first in UTF-8: whatever the totals, it then scores
at least as high. So each task keeps only the terms that fewer than ``TOP`` others stand above, the
skyband; the skybands of all tasks are merged the same way and only what is left is ranked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederflow.llm.common import stored, whole_text

#: Letters of ASCII and everything beyond it, in UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Documents of a language that must hold a term for the term to count.
WIDELY = 10
#: Terms reported for each source.
TOP = 10
#: Parts of the whole that shares are counted in.
UNITS = 10**9
#: Terms that a task counts before it hands them on, bytes of text searched at once, and terms compared at once.
COUNTED, SEARCHED, COMPARED = 400_000, 1 << 24, 1024


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in lists; one of usual length gives one list."""
    text, at = text.lower(), 0
    while len(text) - at > SEARCHED:
        end = at + SEARCHED
        if begun := TERM.match(text, end):  # a term is not cut in two
            end = begun.end()
        yield TERM.findall(text, at, end)
        at = end
    yield TERM.findall(text, at)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, source and term: its occurrences and the documents that hold it. An empty
    term stands for the documents themselves."""
    times: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (count, docs) in times.items():
            n = len(count)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, n), pa.repeat(source, n), pa.array(list(count), pa.binary()).cast(pa.string()),
                 pa.array(list(count.values()), pa.int64()), pa.array([docs[t] for t in count], pa.int64())],
                names=["lang", "source", "term", "count", "docs"])
        times.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            count, docs = times.setdefault((lang.as_py(), source.as_py()), (Counter({b"": 0}), Counter()))
            own: set[bytes] = {b""}
            for found in terms_of(text.as_py()):
                count.update(found)
                own.update(found)
            docs.update(own)
        if sum(len(count) for count, _ in times.values()) > COUNTED:
            yield from rows()
    yield from rows()


def shares(count: np.ndarray, total: np.ndarray | int, n_terms: int) -> np.ndarray:
    """1 + floor(UNITS * (count + 2) / (total + 2 * n_terms)), exact also where the product is beyond 64 bits."""
    whole = np.asarray(total, np.int64) + 2 * n_terms
    out, rest = np.divmod(count + 2, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + more
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Skyband:
    """The terms, given in UTF-8 order, that fewer than ``k`` others stand above."""

    def __init__(self, k: int = TOP):
        self.k = k
        self.terms: list[str] = []
        self.columns = np.zeros((3, 0), np.int64)  # occurrences in the source, in the language, value

    def add(self, terms: pa.Array, columns: np.ndarray) -> None:
        for at in range(0, len(terms), COMPARED):
            new = columns[:, at:at + COMPARED]
            own, whole = self.columns[0], self.columns[1]
            # A term left out stands below k kept ones, and so does all that it stands above.
            above = ((own[:, None] >= new[0]) & (whole[:, None] <= new[1])).sum(0)
            open_ = np.flatnonzero(above < self.k)
            some = new[:, open_]
            above = above[open_] + np.triu((some[0][:, None] >= some[0]) & (some[1][:, None] <= some[1]), 1).sum(0)
            keep = open_[above < self.k]
            self.columns = np.hstack([self.columns, new[:, keep]])
            self.terms += terms.take(pa.array(at + keep)).to_pylist()


BAND = "lang string, source string, item string, count long, whole long, value long"


def _band_rows(lang: str, source: str, band: Skyband) -> pa.RecordBatch:
    n = len(band.terms)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, n), pa.repeat(source, n), pa.array(band.terms, pa.string()), *map(pa.array, band.columns)],
        names=["lang", "source", "item", "count", "whole", "value"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One skyband for each source from the rows of several, sorted by language, source and term."""
    key, band = None, Skyband()
    for batch in batches:
        ends = pc.run_end_encode(pc.binary_join_element_wise(batch.column("lang"), batch.column("source"), "\0")).run_ends.to_pylist()
        for a, b in zip([0, *ends], ends):
            part = batch.slice(a, b - a)
            now = part.column("lang")[0].as_py(), part.column("source")[0].as_py()
            if now != key:
                if key:
                    yield _band_rows(*key, band)
                key, band = now, Skyband()
            band.add(part.column("item"), np.stack([part.column(c).to_numpy() for c in ("count", "whole", "value")]))
    if key:
        yield _band_rows(*key, band)


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for the sources of each language.

    Terms are runs of letters and of characters beyond ASCII, with A to Z as small letters. Those in
    at least ``WIDELY`` documents of a language count there. A term's share is 1 + floor(UNITS * (its
    occurrences + 2) / (those of all terms + 2 * the number of terms)), and two shares p and q lie
    floor((p - q)^2 / (p + q)) apart. Part ``pair`` has every other source of the language with the sum
    over all terms, the furthest first; part ``term`` the ``TOP`` terms that the source uses more than the
    language does, by that distance. Equal values are in the UTF-8 order of the items.

    A missing text, language or source counts as empty. A source whose documents have no terms is still
    compared; where no term is used widely, all distances are 0 and there are no ``term`` rows. An empty
    table gives an empty result; repeated rows count again; other columns are ignored.

    The totals of all sources (a row for each source of a language, of which the result has the pairs)
    go to every task; all else is shuffled.
    """
    spark = docs.sparkSession
    plain = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")), whole_text().cast("binary").alias("text"))
    found = plain.mapInArrow(_counted, "lang string, source string, term string, count long, docs long").repartition("lang", "term")
    by_source = found.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("count").alias("whole"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("sources"))
    terms = stored(terms.where((F.col("docs") >= WIDELY) | (F.col("term") == "")).sortWithinPartitions("lang", "term"), "terms")
    kept = terms.where("term <> ''")

    totals = terms.select("lang", "term", F.explode("sources").alias("s")).groupBy("lang", F.col("s.source").alias("source")).agg(
        F.sum("s.count").alias("total"))
    sizes = dict(kept.groupBy("lang").count().collect())
    groups: dict[str, tuple[pa.Array, np.ndarray, int]] = {}
    by_lang: dict[str, dict[str, int]] = {}
    for r in totals.collect():
        by_lang.setdefault(r["lang"], {})[r["source"]] = r["total"]
    for lang, own in by_lang.items():
        groups[lang] = pa.array(list(own), pa.string()), np.array(list(own.values()), np.int64), sizes.get(lang, 0)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The skybands of all sources, and in rows without a count the sums for the pairs."""
        sums: dict[str, np.ndarray] = {}
        bands: dict[tuple[str, int], Skyband] = {}
        for batch in batches:
            ends = pc.run_end_encode(batch.column("lang")).run_ends.to_pylist()
            for a, b in zip([0, *ends], ends):
                for at in range(a, b, COMPARED):
                    part = batch.slice(at, min(b - at, COMPARED))
                    lang = part.column("lang")[0].as_py()
                    names, total, n_terms = groups[lang]
                    lists = part.column("sources")
                    flat = lists.flatten()
                    row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                    count = np.zeros((len(names), len(part)), np.int64)
                    count[pc.index_in(flat.field("source"), value_set=names).to_numpy(), row] = flat.field("count").to_numpy()
                    p = shares(count, total[:, None], n_terms)
                    whole = part.column("whole").to_numpy()
                    q = shares(whole, int(total.sum()), n_terms)
                    apart = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                    for i in range(len(names)):
                        apart[i, i + 1:] += distance(p[i], p[i + 1:]).sum(1)
                        mark = np.flatnonzero((count[i] > 0) & (p[i] > q))
                        bands.setdefault((lang, i), Skyband()).add(
                            part.column("term").take(pa.array(mark)), np.stack([count[i], whole, distance(p[i], q)])[:, mark])
        for (lang, i), band in bands.items():
            yield _band_rows(lang, groups[lang][0][i].as_py(), band)
        for lang, apart in sums.items():
            names = groups[lang][0]
            a, b = np.triu_indices(len(names), 1)
            empty = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(a)), names.take(pa.array(a)), names.take(pa.array(b)), empty, empty,
                                              pa.array(apart[a, b])], names=["lang", "source", "item", "count", "whole", "value"])

    both = stored(kept.mapInArrow(compared, BAND), "divergence")
    half = both.where("count is null").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    measured = half.union(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    # Sources of a language without wide terms have no sums; all their distances are 0.
    without = spark.createDataFrame([(lang, n) for lang, (names, _, size) in groups.items() if not size for n in names.to_pylist()],
                                    "lang string, source string")
    silent = without.join(without.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    best = both.where("count is not null").repartition("lang", "source").sortWithinPartitions("lang", "source", "item").mapInArrow(_merged, BAND)

    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    return ranked(measured.union(silent), "pair").union(ranked(best, "term").where(F.col("rank") <= TOP))
