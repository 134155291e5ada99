"""Personal data in texts, found by form and by a skip-chain conditional random field.

Emails, IP addresses, payment cards and phone numbers in full form are found by their form. The
random field then looks at every other word with a digit or an at sign, and at words that repeat a
name from an email address. Neighbouring words are linked, and so are distant words that repeat
each other or the last digits of each other; both kinds of links favour labels that went together in
training. Messages passed along the links carry the label of a full mention to a partial one; each
partial mention is also linked to the full ones that it repeats, however far away they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feederflow.llm.common import whole_text

KINDS = ("email", "ip", "card", "phone")
#: Spans that start together are listed in this order.
ORDER = {k: i for i, k in enumerate([*KINDS, *(f"linked_{k}" for k in KINDS)])}
#: Labels of a word: none of these, or one of the kinds.
LABELS = len(KINDS) + 1
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile("[0-9@]")
TOKEN = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
SPANS = "array<struct<start:int,kind:string,end:int>>"


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """The check digit of payment cards: every second digit from the right counts double."""
    doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))]
    return sum(doubled) % 10 == 0


def full_mentions(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything in full form, by start and kind."""
    found = []
    end = last = 0
    while (at := text.find("@", last)) >= 0:
        before = text[max(end, last):at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        last = at + 1
        if domain:
            end = domain.end()
            found.append((at - local, 0, end))
    if MARKED.search(text):
        found += [(*m.span()[:1], 1, m.end()) for m in IP.finditer(text) if all(len(p := x.lstrip("0")) < 4 and int(p or 0) <= 255 for x in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := digits(m[0])) <= 19 and luhn(d)]
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def features(word: str) -> list[bool]:
    """What a word looks like."""
    n, dots = len(digits(word)), word.strip(".,;:").count(".")
    return [True, "@" in word, n == 0, 0 < n < 4, 4 <= n < 9, 9 <= n < 12, 12 <= n < 20, n >= 20, dots == 1, dots == 2, dots == 3, dots > 3,
            "+" in word, "(" in word, "-" in word, any(map(str.isalpha, word))]


class Graph:
    """The words of a text that may be personal, their links, and their labels as far as known."""

    def __init__(self, text: str, mentions: list[tuple[int, int, int]]):
        names = {n for s, kind, e in mentions if kind == 0 for n in re.findall("[A-Za-z]{4,}", text[s:e].split("@")[0])}
        words = [(*m.span(), m[0]) for m in TOKEN.finditer(text)]
        if names:
            named = re.compile(r"(?<![^\W_])(?:" + "|".join(sorted(names)) + r")(?![^\W_])", re.I)
            found = [(*m.span(), m[0]) for m in named.finditer(text) if not any(s <= m.start() < e for s, _, e in mentions)]
            # A name that the text also writes in small letters is an ordinary word.
            plain = {w for *_, w in found if w.islower()}
            words = sorted({*words, *(x for x in found if x[2].lower() not in plain)})
        self.spans = [(s, e) for s, e, _ in words]
        self.features = np.array([features(w) for *_, w in words], float).reshape(len(words), -1)
        self.known = np.zeros(len(words), int)
        numbers = [digits(w) for *_, w in words]
        at = 0
        for i, (s, e) in enumerate(self.spans):
            while at < len(mentions) and mentions[at][2] <= s:
                at += 1
            if at < len(mentions) and mentions[at][0] < e:
                self.known[i] = mentions[at][1] + 1
                numbers[i] = digits(text[mentions[at][0]:e])
        self.chain = [(i - 1, i) for i in range(1, len(words)) if not text[self.spans[i - 1][1]:self.spans[i][0]].strip()]
        self.skip, last = [], {}
        full: dict[str, dict[int, int]] = {}
        named_by = [{n.lower() for n in re.findall("[A-Za-z]{4,}", w.split("@")[0])} for *_, w in words]
        for i, (number, names) in enumerate(zip(numbers, named_by)):
            for key in names | ({number[-4:]} if len(number) >= 4 else set()):
                j = last.get(key)
                alike = j is not None and (key in names or numbers[j].endswith(number) or number.endswith(numbers[j]))
                if alike and (j, i) not in self.chain[-1:]:
                    self.skip.append((j, i))
                last[key] = i
            if kind := int(self.known[i]):
                # The end of an address is no short form of it.
                ends = range(len(number) - 3) if KINDS[kind - 1] in ("card", "phone") and len(number) < 20 else ()
                for key in names.union(number[k:] for k in ends):
                    full.setdefault(key, {}).setdefault(kind, i)
        repeats = {i: found for i, names in enumerate(named_by) if not self.known[i]
                   if (found := {k: j for key in (*sorted(names), numbers[i]) for k, j in full.get(key, {}).items()})}
        #: Links of partial mentions to the first full one of each kind that they repeat.
        self.direct = sorted({(min(i, j), max(i, j)) for i, found in repeats.items() for j in found.values()}.difference(self.chain, self.skip))
        #: The labels to learn: a partial mention has that of the full one it repeats.
        self.taught = self.known.copy()
        for i, found in repeats.items():
            self.taught[i] = min(found)


class SkipChain:
    """The random field: weights of word features, of neighbouring labels and of labels of linked words."""

    def __init__(self, node: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.node, self.chain, self.skip = node, chain, skip

    @classmethod
    def train(cls, graphs: list[Graph], epochs: int = 300, rate: float = 0.5, hidden: float = 0.5, seed: int = 1) -> SkipChain:
        """Learns from full mentions and the partial ones that repeat them, each word given the labels
        of those it is linked to (pseudo-likelihood). All other numbers are examples of no personal data.

        The features of a random half of the words are hidden in each step, so that the links learn
        to carry what a word alone does not show.
        """
        size = len(features(""))
        node, chain, skip = np.zeros((size, LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS))
        starts = np.cumsum([0, *(len(g.known) for g in graphs)])
        if not starts[-1]:
            return cls(node, chain, skip)
        x, y = np.concatenate([g.features for g in graphs if len(g.known)]), np.concatenate([g.taught for g in graphs])
        links = [np.array([(a + s, b + s) for g, s in zip(graphs, starts) for a, b in pairs(g)], int).reshape(-1, 2)
                 for pairs in (lambda g: g.chain, lambda g: g.skip + g.direct)]
        one = np.eye(LABELS)
        truth, random = one[y], np.random.default_rng(seed)
        for _ in range(epochs):
            seen = x * (random.random(len(x)) >= hidden)[:, None]
            score = seen @ node
            for (a, b), w in zip((links[0].T, links[1].T), (chain, skip)):
                np.add.at(score, a, w[:, y[b]].T)
                np.add.at(score, b, w[y[a]])
            score = np.exp(score - score.max(1, keepdims=True))
            error = truth - score / score.sum(1, keepdims=True)
            node += rate * (seen.T @ error / len(x) - 1e-4 * node)
            for (a, b), w in zip((links[0].T, links[1].T), (chain, skip)):
                w += rate * ((error[a].T @ truth[b] + truth[a].T @ error[b]) / max(1, len(a)) - 1e-3 * w)
        return cls(node, chain, (skip + skip.T) / 2)

    def marginals(self, graph: Graph, rounds: int = 10) -> np.ndarray:
        """The probability of each label for each word, after so many rounds of messages. Words of
        full mentions keep their label."""
        own = graph.features @ self.node
        fixed = graph.known > 0
        own[fixed] = -30.0
        own[fixed, graph.known[fixed]] = 0.0
        pairs = [(a, b, w) for links, w in ((graph.chain, self.chain), (graph.skip, self.skip), (graph.direct, self.skip)) for a, b in links]
        if pairs:
            source = np.array([i for a, b, _ in pairs for i in (a, b)])
            target = np.array([i for a, b, _ in pairs for i in (b, a)])
            weight = np.array([m for *_, w in pairs for m in (w, w.T)])
            back = np.arange(len(source)) ^ 1
            message = np.zeros((len(source), LABELS))
            for _ in range(rounds):
                belief = own.copy()
                np.add.at(belief, target, message)
                belief[fixed] = own[fixed]
                sent = (belief[source] - message[back])[:, :, None] + weight
                top = sent.max(1, keepdims=True)
                new = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
                message = 0.5 * message + 0.5 * (new - new.mean(1, keepdims=True))
            np.add.at(own, target, message)
        p = np.exp(own - own.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)


def partial_mentions(text: str, mentions: list[tuple[int, int, int]], model: SkipChain, least: float) -> list[tuple[int, int, int]]:
    """Words linked to a full mention, near or far, whose own label is then a kind with at least that probability."""
    graph = Graph(text, mentions)
    if not len(graph.known) or graph.known.all():
        return []
    p = model.marginals(graph)
    linked = {i for a, b in [*graph.chain, *graph.skip, *graph.direct] for i in (a, b)}
    return [(*graph.spans[i][:1], int(p[i].argmax()) - 1, graph.spans[i][1]) for i in sorted(linked)
            if not graph.known[i] and p[i].argmax() > 0 and p[i].max() >= least]


def fragments(text: Column, most: int = 50) -> Column:
    """The words of a text with a digit or an at sign and what stands around them: all, or ``most`` of
    them drawn from the whole text, so that those with the same last digits or name stay together."""
    found = F.regexp_extract_all(text, F.lit(r"(?:[^\x20\x09-\x0D]+[\x20\x09-\x0D]+){0,2}[^\x20\x09-\x0D]*[0-9@][^\n]{0,40}"), 0)

    def key(x: Column) -> Column:
        number = F.regexp_replace(F.regexp_extract(x, r"[0-9](?:[^\x20\x09-\x0D0-9]*+[0-9]){3,30}", 0), "[^0-9]", "")
        return F.xxhash64(F.right(number, F.lit(4)), F.when(number == "", F.lower(F.regexp_extract(x, r"([A-Za-z]{4,})[^\x20\x09-\x0D@]*+@", 1))))

    ranked = F.array_sort(F.transform(found, lambda x, i: F.struct(key(x).alias("key"), F.xxhash64(i).alias("turn"), i.alias("i"), x.alias("x"))))
    drawn = F.array_sort(F.transform(F.slice(ranked, 1, most), lambda r: F.struct(r["i"].alias("i"), r["x"].alias("x"))))
    return F.transform(drawn, lambda r: r["x"])


def train_field(docs: DataFrame, max_documents: int = 1000) -> SkipChain:
    """Trains on at most ``max_documents`` documents with a digit or an at sign, drawn by a hash of
    their ids; their texts are cut to the words with such characters before they are collected."""
    marked = docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike("[0-9@]"))
    drawn = marked.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(max_documents)
    texts = marked.join(F.broadcast(drawn), "doc_id").select("doc_id", F.array_join(fragments(F.col("text")), "\n").alias("t"))
    return SkipChain.train([Graph(r["t"], full_mentions(r["t"])) for r in texts.orderBy("doc_id", "t").limit(max_documents).collect()])


def find_personal_data(docs: DataFrame, model: SkipChain | None = None, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``personal`` for each row of ``docs``: its spans (start, kind, end) in characters.

    Full mentions are always listed, as email, ip, card or phone. Other words are listed, as
    linked_email and so on, if the random field, trained on ``docs`` unless ``model`` is given,
    links them to one and holds their kind for at least ``least`` probable. Missing and empty texts have no spans. Repeated rows each get their result; an empty
    table gives an empty result. Other columns are ignored.
    """
    model = model or train_field(docs)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def spans(text: str) -> list[dict]:
        if not text or not MARKED.search(text):
            return []
        full = full_mentions(text)
        more = partial_mentions(text, full, model, least) if full else []
        named = [(s, KINDS[k], e) for s, k, e in full] + [(s, f"linked_{KINDS[k]}", e) for s, k, e in more]
        return [{"start": s, "kind": k, "end": e} for s, k, e in sorted(named, key=lambda x: (x[0], ORDER[x[1]]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([spans(t) for t in batch.column("text").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "personal"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("personal", T._parse_datatype_string(SPANS))])
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(scan, schema)
