"""Similar documents, repeated passages and their parts, against plain brute-force versions."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from feederflow.llm import passages, similar
from feederflow.llm.components import connected_components
from feederflow.llm.suffixes import BREAK, suffix_array


def shingles(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def grouped(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = least
    return label


def test_suffix_array_equals_sorting():
    random.seed(1)
    for _ in range(500):
        text = "".join(random.choices("abc"[:random.randint(1, 3)], k=random.randint(0, 30)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
        texts = BREAK.join("".join(random.choices("ab", k=random.randint(1, 14))) for _ in range(random.randint(1, 8)))
        order = [texts[i:i + 5] for i in suffix_array(texts) if BREAK not in texts[i:i + 5] and i + 5 <= len(texts)]
        assert order == sorted(order)


def test_components(spark):
    random.seed(2)
    edges = [(i, i + 1) for i in range(100, 140)] + [(random.randint(200, 400), random.randint(200, 400)) for _ in range(120)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a != b]
    assert found == grouped({n for e in real for n in e}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("percent", "width"), [(85, 4), (80, 5)])
def test_similar_documents_equal_brute_force(documents, percent, width):
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "  ", "one two", "One  TWO", "one two three"]
    for n in (3, 5, 9, 20, 27, 30, 60, 150):
        for copies in (2, 12):
            base = random.choices(vocabulary, k=n)
            for _ in range(copies):
                words = list(base)
                for _ in range(random.randint(0, 1 + n // 40)):
                    words[random.randrange(n)] = random.choice(vocabulary)
                texts.append(" ".join(words))
    sets = [shingles(t, width) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = grouped(range(len(texts)), links)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_documents(documents(texts), percent, width).collect()}
    assert found == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    kept = similar.keep_one_of_each(documents(texts), percent, width)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in expected if expected[i] == i)
    assert kept.columns == documents(texts).columns


@pytest.mark.parametrize("size", [1, 50, 129, 150, 199, 1000])
def test_large_keys_are_chained_wherever_batches_end(size):
    sets = np.arange(200)
    rows = [np.repeat([5, 6, 7], [200, 3, 200]), np.ones(403, np.int8), np.concatenate([sets, sets[:3], sets]), np.full(403, 40, np.int32)]
    batches = [pa.RecordBatch.from_arrays([pa.array(r[i:i + size]) for r in rows], names=["key", "weight", "a", "n"]) for i in range(0, 403, size)]
    found = {tuple(r.values()) for b in similar.meetings(iter(batches), 85) for r in b.to_pylist()}
    assert {(0, i, similar.SHARED) for i in range(1, 200)} <= found


def test_corpus_keeps_one_of_two_documents_that_differ_in_one_passage(documents, spark):
    words = [f"w{i}" for i in range(1000)]
    other = words[:400] + [f"v{i}" for i in range(90)] + words[490:]
    a, b = shingles(" ".join(words), 5), shingles(" ".join(other), 5)
    assert 0.80 < len(a & b) / len(a | b) < 0.85
    kept = corpus_pipeline.drop_near_copies(spark, documents([" ".join(words), " ".join(other)]), "")
    assert [r["doc_id"] for r in kept.collect()] == [0]


@pytest.mark.parametrize("group", [passages.GROUP, 2])
def test_repeated_passages_equal_brute_force(documents, group):
    random.seed(4)
    pieces = ["".join(random.choices("abcdé 日\0", k=random.randint(20, 90))) for _ in range(12)]
    pieces += ["".join(random.choices("abcdefgh ", k=1500)) for _ in range(2)]
    texts = [None, "", "short"] + ["".join(random.choices(pieces, k=random.randint(1, 5))) + random.choice("xyz") for _ in range(60)]
    texts += ["ab " * 60, "b ab" + "ab " * 40, *texts[10:16], *(t[:700] + "!" + t[700:] for t in texts[10:20])]
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in passages.remove_repeats(documents(texts), group).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = {data[p:p + 50] for p in range(len(data) - 49)}
        gone = {p + k for p in range(len(data) - 49) if data[p:p + 50] in seen for k in range(50)}
        runs = sum(p - 1 not in gone for p in gone)
        assert found[i] == (len(gone), runs, bytes(b for p, b in enumerate(data) if p not in gone)), i
        seen |= own


@pytest.mark.parametrize("group", [passages.GROUP, 2])
def test_passages_that_differ_in_capitals_are_not_repeats(documents, group):
    random.seed(5)
    base = ["".join(random.choices("abcdefgh ", k=200)) for _ in range(4)]
    texts = base + [t.upper() for t in base] + [t[:80] + t[80:120].upper() + t[120:] for t in base] + [t[:97].upper() + t[97:] for t in base]
    found = {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in passages.remove_repeats(documents(texts), group).collect()}
    seen = set()
    for i, text in enumerate(texts):
        own = {p: text[p:p + 50] for p in range(len(text) - 49)}
        gone = {p + k for p, s in own.items() if s in seen for k in range(50)}
        assert found[i] == (len(gone), "".join(c for p, c in enumerate(text) if p not in gone).encode()), i
        seen.update(own.values())


def test_empty_tables(documents):
    assert similar.similar_documents(documents([])).count() == 0
    assert passages.remove_repeats(documents([])).count() == 0
