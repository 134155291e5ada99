"""A quality classifier that learns vectors of words and of the character n-grams inside them.

A word's vector is the mean of the vectors of its features: the word itself and its n-grams, each
hashed to a row of a table. A document's vector is the mean over its words, and a softmax turns it
into the probabilities of the two classes. Table and softmax are learned together by stochastic
gradient descent.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feederflow.llm.common import whole_text

#: Counts as one more word each time that a word follows itself. No text has a word with a space.
AGAIN = "again and again"
#: Words of up to so many characters are remembered with what they add.
REMEMBERED = 64
#: Characters of a word that are worked on together.
SLICE = 1 << 16


class SubwordModel:
    """``table`` has a vector for each of its hashed features, ``out`` one for each class."""

    def __init__(self, table: np.ndarray, out: np.ndarray, bias: np.ndarray):
        self.table, self.out, self.bias = table, out, bias

    def features(self, word: str) -> Iterator[list[int]]:
        """Table rows of a word, its edges marked, a slice at a time: each three characters in a row,
        and the word itself."""
        marked, size = f"<{word}>", len(self.table)
        whole = crc32(marked[:2].encode("utf-32-le", "surrogatepass"))
        for at in range(0, len(word), SLICE):
            part = marked[at:at + SLICE + 2].encode("utf-32-le", "surrogatepass")
            whole = crc32(part[8:], whole)
            yield [crc32(part[i:i + 12]) % size for i in range(0, len(part) - 8, 4)]
        yield [whole % size]

    @classmethod
    def train(cls, texts: list[str], labels: list[int], buckets: int = 1 << 16, size: int = 8, epochs: int = 10,
              rate: float = 40.0, batch: int = 32, seed: int = 3) -> SubwordModel:
        """Learns from texts with labels 0 and 1."""
        random = np.random.default_rng(seed)
        model = cls(random.uniform(-1, 1, (buckets, size)) / size, np.zeros((2, size)), np.zeros(2))
        docs = []
        vocabulary: dict[str, np.ndarray] = {}
        for text in texts:
            sequence = text.split()
            words = Counter(sequence)
            words[AGAIN] = sum(map(eq, sequence, sequence[1:]))
            total, rows, shares = max(1, len(sequence)), [], []
            for w, n in words.items():
                if (f := vocabulary.get(w)) is None:
                    f = np.concatenate([np.array(part) for part in model.features(w)])
                    if len(w) <= REMEMBERED:
                        vocabulary[w] = f
                rows.append(f)
                shares.append(np.full(len(f), n / total / len(f)))
            merged, place = np.unique(np.concatenate(rows), return_inverse=True)
            docs.append((merged, np.bincount(place, np.concatenate(shares), len(merged))))
        del vocabulary
        truth = np.eye(2)[np.array(labels, int)]
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            order = random.permutation(len(docs))
            for at in range(0, len(docs), batch):
                some = order[at:at + batch]
                rows, shares = (np.concatenate([docs[i][k] for i in some]) for k in (0, 1))
                owner = np.repeat(np.arange(len(some)), [len(docs[i][0]) for i in some])
                hidden = np.stack([np.bincount(owner, shares * model.table[rows, d], len(some)) for d in range(size)], 1)
                score = hidden @ model.out.T + model.bias
                score = np.exp(score - score.max(1, keepdims=True))
                error = (score / score.sum(1, keepdims=True) - truth[some]) / len(some)
                back = error @ model.out
                model.out -= step / 10 * error.T @ hidden
                model.bias -= step / 100 * error.sum(0)
                for d in range(size):
                    model.table[:, d] -= step * np.bincount(rows, shares * back[owner, d], buckets)
        return model


class Scorer:
    """Scores texts with a trained model, remembering up to ``memory`` words that aren't long.

    All steps from a word to the difference of the two class scores are linear, so a word is
    remembered as the one number that it adds.
    """

    def __init__(self, model: SubwordModel, memory: int = 500_000):
        self.model, self.memory = model, memory
        self.weight = (model.table @ (model.out[1] - model.out[0])).tolist()
        self.bias = float(model.bias[1] - model.bias[0])
        self.words: dict[str, float] = {}

    def value(self, word: str) -> float:
        found = self.words.get(word)
        if found is None:
            found = sum([sum([self.weight[r] for r in part]) for part in self.model.features(word)]) / (len(word) + 1)
            if len(word) <= REMEMBERED:
                if len(self.words) >= self.memory:
                    self.words.clear()
                self.words[word] = found
        return found

    def score(self, text: str) -> float:
        """The probability of class 1."""
        words = text.split()
        total = sum(map(self.value, words)) + sum(map(eq, words, words[1:])) * self.value(AGAIN)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total / max(1, len(words)) + self.bias))))


@lru_cache(maxsize=2)
def _scorer(table: bytes, out: bytes, bias: bytes, size: int) -> Scorer:
    return Scorer(SubwordModel(np.frombuffer(table, np.float32).reshape(-1, size), np.frombuffer(out).reshape(2, size), np.frombuffer(bias)))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """The documents that are kept out of training: one in ``folds``, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> SubwordModel:
    """Trains on at most ``max_documents`` labelled documents that aren't held out.

    They are drawn by a hash of their ids, the same ones in every run. Rows without an id, a text or
    a label are not used.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(max_documents)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = texts.orderBy(F.xxhash64("doc_id"), "text").limit(max_documents).select("text", "quality").toArrow()
    return SubwordModel.train(rows.column("text").to_pylist(), rows.column("quality").to_pylist())


def score_quality(docs: DataFrame, model: SubwordModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of ``docs``.

    Only the text decides. Missing and empty texts get the score that the model has without words.
    Repeated rows get equal scores; an empty table gives an empty result.
    """
    packed = (model.table.astype(np.float32).tobytes(), model.out.tobytes(), model.bias.tobytes(), model.table.shape[1])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(*packed)
        for batch in batches:
            scores = pa.array([scorer.score(t) for t in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])
    scored = docs.select("doc_id", whole_text().alias("text")).mapInArrow(scan, schema)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
