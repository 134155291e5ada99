"""Exact byte-pair encoding by longest matches and backtracking, and decoding by an offset table.

An encoder finds the longest token at every position of a word with one pass of an Aho-Corasick
automaton and walks from match to match. Two tokens may stand side by side only if the merges
would have left them apart; a table answers that for each pair. Where no token fits, the walk
goes back one token and takes a shorter one. Each position is given up at most once, so the time
is linear in the word, and the result is that of applying the merges in order.

The vocabulary file is the JSON form of a word-level BPE tokenizer: white space is dropped, text is
lower-cased, and a suffix marks the last token of each word.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Stands for the end of a word inside the automaton; no byte is written with this character.
END = "\0"
#: Pieces of a lower-cased text that are encoded each on its own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Unicode white space. Python's own split also takes the separators 28 to 31, which are not.
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SPACE = re.compile("[" + "".join(map(chr, WHITE)) + "]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Longest word that is remembered, and bytes of text that are encoded before their tokens are handed on.
LONG, TOGETHER = 64, 1 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary: its own if it is printable Latin-1,
    else the next one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Memory(dict):
    """Remembers the latest ``size`` entries at least, and at most twice as many. One that is asked for
    again stays."""

    def __init__(self, size: int):
        self.size = size
        self.older: dict = {}

    def __missing__(self, key):
        if (value := self.older.get(key)) is not None:
            self[key] = value
        return value

    def __setitem__(self, key, value) -> None:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        super().__setitem__(key, value)


class Encoder:
    """Encodes texts with one vocabulary, remembering about ``memory`` words, pieces of words and pairs.

    Words of over ``LONG`` characters are not remembered, which bounds the bytes as well."""

    def __init__(self, vocabulary: dict, memory: int = 1 << 16):
        model = vocabulary["model"]
        suffix = model.get("end_of_word_suffix") or ""
        ids: dict[str, int] = model["vocab"]
        strings = {i: t.removesuffix(suffix) + END if suffix and t.endswith(suffix) else t for t, i in ids.items()}
        by_string = {t: i for i, t in strings.items()}
        self.special = {t["content"]: t["id"] for t in vocabulary.get("added_tokens", [])}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.lengths = {i: len(t) for i, t in strings.items()}
        self.shorter = {i: next((by_string[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in by_string), None)
                        for i, t in strings.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left], ids[right]] = rank
            self.parts.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        self.automaton = ahocorasick.Automaton()
        for t, i in by_string.items():
            self.automaton.add_word(t, (len(t) - 1, i))
        self.automaton.make_automaton()
        self.bytes = byte_characters()
        self.memory = memory
        self.forget()

    def forget(self) -> None:
        """Drops all remembered words and pairs."""
        self.pairs, self.pieces, self.words = Memory(2 * self.memory), Memory(self.memory), Memory(self.memory)

    def compatible(self, a: int, b: int) -> bool:
        """Whether the merges leave the tokens ``a`` and ``b`` apart where they meet.

        It undoes the merges that made the two, the latest first, and looks each time whether the
        pieces that then touch would have been merged sooner.
        """
        key = (a, b)
        if (known := self.pairs[key]) is not None:
            return known
        fits = key not in self.ranks
        while fits:
            (rank_a, _, right), (rank_b, left, _) = self.parts.get(a, (-1, 0, 0)), self.parts.get(b, (-1, 0, 0))
            if rank_a < 0 and rank_b < 0:
                break
            # Of equal merges the left one comes first, so the right one is undone first.
            if rank_a > rank_b:
                a = right
                fits = self.ranks.get((a, b), rank_a) >= rank_a
            else:
                b = left
                fits = self.ranks.get((a, b), rank_b + 1) > rank_b
        self.pairs[key] = fits
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece of a word, written in byte characters and closed by ``END``."""
        n = len(piece)
        longest: list[int | None] = [None] * (n + 1)
        for end, (before, token) in self.automaton.iter(piece):
            longest[end - before] = token  # matches come by their ends, so the last is the longest
        lengths, shorter, pairs, compatible = self.lengths, self.shorter, self.pairs, self.compatible
        out: list[int] = []
        given_up: set[int] = set()
        at, last, token = 0, None, longest[0]
        while at < n:
            while token is not None:
                if not given_up or at + lengths[token] not in given_up:
                    if last is None or ((fits := pairs.get((last, token))) is None and compatible(last, token)) or fits:
                        break
                token = shorter[token]
            if token is not None:
                out.append(token)
                at += lengths[token]
                last, token = token, longest[at]
            else:
                given_up.add(at)
                gone = out.pop()
                at -= lengths[gone]
                last, token = out[-1] if out else None, shorter[gone]
        return out

    def encode_word(self, word: str) -> bytes:
        """The tokens of a run of characters between white space, as 32-bit integers."""
        ascii_only = word.isascii()
        lower = word.lower() if ascii_only else "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        found = []
        for piece in [lower] if ascii_only and lower.isalpha() else PIECES.findall(lower):
            if (known := self.pieces[piece]) is None:
                plain = piece.isascii() and piece.isprintable()  # each byte stands for itself
                spelled = piece if plain else "".join([self.bytes[b] for b in piece.encode()])
                known = array("i", self.encode_piece(spelled + END)).tobytes()
                if len(piece) <= LONG:
                    self.pieces[piece] = known
            found.append(known)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The tokens of a text, as 32-bit integers. Names of special tokens become those tokens."""
        if self.special_pattern and "<" in text and self.special_pattern.search(text):
            return b"".join(np.int32(self.special[part]).tobytes() if part in self.special else self.encode(part)
                            for part in self.special_pattern.split(text))
        known, found = self.words, []
        for word in SPACE.split(text) if SEPARATORS.search(text) else text.split():
            tokens = known[word]
            if tokens is None:
                tokens = self.encode_word(word)
                if len(word) <= LONG:
                    known[word] = tokens
            found.append(tokens)
        return b"".join(found)


class Decoder:
    """Turns tokens back into text: their strings, with a space between each two."""

    def __init__(self, vocabulary: dict):
        strings = {i: t for t, i in vocabulary["model"]["vocab"].items()}
        strings |= {t["id"]: t["content"] for t in vocabulary.get("added_tokens", [])}
        pieces = [f"{strings[i]} ".encode() if i in strings else b"" for i in range(max(strings, default=-1) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray, step: int = 1 << 16) -> pa.Array:
        """One text for each of the runs of ``ids`` that stop before ``ends``, ``step`` tokens at a time."""
        last = ends[np.diff(ends, prepend=0) > 0] - 1
        offsets = np.zeros(len(ends) + 1, np.int64)
        parts, done = [], 0
        for i in range(0, len(ids), step):
            own = ids[i:i + step].astype(np.int64)
            first = self.offsets[own]
            sizes = self.offsets[own + 1] - first
            a, b = np.searchsorted(last, [i, i + len(own)])
            sizes[last[a:b] - i] -= 1  # no space after the last token
            edges = np.concatenate([[0], np.cumsum(sizes)])
            parts.append(self.bytes[np.repeat(first - edges[:-1], sizes) + np.arange(edges[-1])].tobytes())
            a, b = np.searchsorted(ends, [i + 1, i + len(own) + 1])
            offsets[a + 1:b + 1] = done + edges[ends[a:b] - i]
            done += int(edges[-1])
        return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets.tobytes()), pa.py_buffer(b"".join(parts)))


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file, compressed, to go along with the tasks."""
    with open(path, "rb") as f:
        return zlib.compress(f.read())


@lru_cache(maxsize=2)
def _encoder(packed: bytes) -> Encoder:
    return Encoder(json.loads(zlib.decompress(packed)))


@lru_cache(maxsize=2)
def _decoder(packed: bytes) -> Decoder:
    return Decoder(json.loads(zlib.decompress(packed)))


def _with(batch: pa.RecordBatch, keep: list[str], name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), values], names=[*keep, name])


def few_at_a_time(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``TOGETHER`` bytes of a text column, a longer text alone."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TOGETHER, "right")))
        yield batch.slice(at, to - at)
        at = to


def encode_documents(docs: DataFrame, vocabulary_file: str, keep: list[str] | None = None, decode: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, unless given) and ``ids``, the tokens of ``text``; with
    ``decode`` also ``decoded``, the text that these tokens stand for.

    A missing or empty text has no tokens. Repeated rows are each encoded; an empty table gives an
    empty result. A column of the table named ``ids`` (or ``decoded``) gives way to the new one.
    """
    packed = read_vocabulary(vocabulary_file)
    new = [T.StructField("ids", T.ArrayType(T.IntegerType()))] + [T.StructField("decoded", T.StringType())] * decode
    keep = [c for c in (docs.columns if keep is None else keep) if c not in [f.name for f in new]]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(packed)
        for part in (p for batch in batches for p in few_at_a_time(batch, "text")):
            found = [encoder.encode(t.as_py() or "") for t in part.column("text")]
            ends = np.cumsum([len(f) // 4 for f in found])
            flat = np.frombuffer(b"".join(found), np.int32)
            done = _with(part, keep, "ids", pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(flat)))
            yield _with(done, [*keep, "ids"], "decoded", _decoder(packed).decode(flat, ends).cast(pa.string())) if decode else done
        encoder.forget()

    schema = T.StructType([docs.schema[c] for c in keep] + new)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary_file: str, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``encoded`` (all, unless given) and ``decoded``, the text of ``ids``.

    Missing or empty ``ids`` give an empty text. A column named ``decoded`` gives way to the text.
    """
    packed = read_vocabulary(vocabulary_file)
    keep = [c for c in (encoded.columns if keep is None else keep) if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(packed)
        for batch in batches:
            ids = batch.column("ids")
            ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            yield _with(batch, keep, "decoded", decoder.decode(flat, ends).cast(pa.string()))

    schema = T.StructType([encoded.schema[c] for c in keep] + [T.StructField("decoded", T.StringType())])
    return encoded.select(*dict.fromkeys([*keep, "ids"])).mapInArrow(decode, schema)
