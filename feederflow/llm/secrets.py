"""Credentials in texts, judged by how widely their values are owned across the corpus.

A value that many owners or very many repositories have is an example copied from some manual; one
that a single owner has in a few places looks live. Candidates are hashed, counted by distinct repositories and owners, and the counts go
back to the places where the values stand.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feederflow.llm.common import among, stored, whole_text

#: The kinds of secrets with a fixed form, and the least length of their value.
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: The order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "key")
#: Any long word of letters and digits may be a key; how widely it is owned decides.
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")


def entropy(value: str) -> float:
    """Bits for each character."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def find_candidates(text: str, min_entropy: float) -> list[tuple[str, int, int, int, int]]:
    """(kind, start, end, start of the value, end of the value) of each candidate, in characters."""
    found = []
    plain = text.lower()
    if any(h in plain for h in HINTS):
        found += [("assign", m.start(), m.end(), *m.span(1)) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), *m.span()) for m in HEX.finditer(text)]
    covered = [(s, e) for _, s, e, _, _ in found]
    found += [("key", *m.span(), *m.span()) for m in KEY.finditer(text)
              if re.search("[A-Za-z]", m[0]) and entropy(m[0]) >= min_entropy
              and not any(s < m.end() and m.start() < e for s, e in covered)]
    return found


def scan_documents(docs: DataFrame, owner: str, repository: str, min_entropy: float) -> DataFrame:
    """``doc_id``, ``text_key``, ``owner``, ``repository`` and ``found``, the candidates in order."""
    spans = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("value", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(
                (start, KINDS.index(k), k, end, hashlib.sha256(text[a:b].encode()).hexdigest())
                for k, start, end, a, b in find_candidates(text, min_entropy)) if text else [] for text in batch.column("text").to_pylist()]
            spans = pa.array([[dict(zip(("start", "rank", "kind", "end", "value"), f)) for f in row] for row in found], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], spans], names=[*batch.schema.names[1:], "found"])

    rows = docs.select("text", "doc_id", F.xxhash64(whole_text()).alias("text_key"),
                       F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"))
    return rows.mapInArrow(scan, T.StructType([*rows.schema.fields[1:], T.StructField("found", T._parse_datatype_string(spans))]))


def ownership(found: DataFrame) -> DataFrame:
    """How many distinct owners and repositories hold each ``value``. Distinct pairs are counted
    first, so a value that is copied everywhere meets its own count as a few rows."""
    pairs = found.select("value", "owner", "repository").distinct()
    owners = pairs.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 max_owners: int = 2, max_repositories: int = 100, min_entropy: float = 3.0) -> DataFrame:
    """``doc_id``, ``text_key`` and ``secrets`` for each row of ``docs`` with a text, in order of place.

    A secret has a kind, a start and an end in characters, the numbers of distinct ``owners`` and
    ``repositories`` that hold its value anywhere in the corpus, and ``live``: at most
    ``max_owners`` own it, in at most ``max_repositories``. Values of the fixed forms (assignments, access keys, long hexadecimal
    runs) are always listed. Any other long word of letters and digits is listed as a ``key`` only
    if it is live.

    Missing and empty texts have no secrets. A missing owner or repository counts as one of its
    own. Repeated rows each get their result. ``text_key`` is a hash of the text, which tells rows
    with equal ids apart. Other columns are ignored.
    """
    scanned = stored(scan_documents(docs, owner, repository, min_entropy), "secrets")
    each = scanned.where(F.size("found") > 0).select("doc_id", "text_key", "owner", "repository", F.inline("found"))
    counts = ownership(each)
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = (each.drop("owner", "repository").distinct().join(counts, "value").withColumn("live", live)
              .where(live | (F.col("kind") != "key")))
    spans = judged.groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("k")).agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end", "owners", "repositories", "live"))).alias("secrets"))
    none = F.array().cast(spans.schema["secrets"].dataType)
    return scanned.join(spans, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left").select(
        "doc_id", "text_key", F.coalesce("secrets", none).alias("secrets"))


def mask_secrets(docs: DataFrame, mark: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by ``mark``; widely copied examples stay.

    ``n_chars``, if there is one, follows the new text. Rows without live secrets are unchanged,
    missing texts among them.
    """
    live = find_secrets(docs, **options).select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"),
        F.filter("secrets", lambda s: s["live"]).alias("__spans")).where(F.size("__spans") > 0)
    live = stored(live.dropDuplicates(["__id", "__key"]), "live-secrets")
    key = F.xxhash64(whole_text())
    hit = among(key, live.select(F.col("__key").alias("key")))
    joined = docs.where(hit).join(live, F.col("doc_id").eqNullSafe(F.col("__id")) & (key == F.col("__key")), "left")
    names = docs.columns

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("__spans").to_pylist()):
                parts, at = [], 0
                for s in spans or []:
                    if s["start"] >= at:  # overlapping secrets share one mark
                        parts += [texts[i][at:s["start"]], mark]
                    at = max(at, s["end"])
                texts[i] = "".join([*parts, texts[i][at:]]) if parts else texts[i]
            new = {"text": pa.array(texts, pa.string())}
            if "n_chars" in names:
                old = batch.column("n_chars")
                new["n_chars"] = pa.array([len(t) if s else n for t, s, n in zip(texts, batch.column("__spans").to_pylist(), old.to_pylist())], old.type)
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in names], names=names)

    return docs.where(~hit).unionByName(joined.select(*names, "__spans").mapInArrow(mask, docs.schema))
