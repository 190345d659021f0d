"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a piece there is one last token that its encoding can end with: the
token that ends there, starts where a shorter prefix ends, and stays apart from that
prefix's own last token when the two are merged by rank.  A table of these last tokens is
filled from left to right and read back from the end.  Appending bytes only adds entries,
and after an edit the entries before it stay valid.

The tokens that may end at a byte come from an automaton over the beginnings of all tokens.

Texts are first cut by the vocabulary's split pattern.  Words repeat, so each worker keeps
the ids of the latest distinct ones, up to a number of bytes.  Very long texts are encoded like
any other; equal texts have equal ids.  New ones are worked out in sorted order, where each
takes over its predecessor's entries for the prefix that both share.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.columns import send_few_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARACTERS_AT_ONCE = 1 << 20
# Bounds of what a worker remembers: bytes of words with their ids, and pairs of tokens.
CACHED_BYTES = 48 << 20
CACHED_PAIRS = 400_000
# What a remembered word takes beside its characters and ids.
ENTRY_BYTES = 120

_PIECES = regex.compile(SPLIT_PATTERN)
_WORDS = regex.compile(r"\s*\S+|\s+")
_IRREGULAR = re.compile(r"\s\s|\x00")


def split_pieces(text: str) -> list[str]:
    """``text`` cut by the split pattern; each piece is encoded by itself."""
    return _PIECES.findall(text)


def split_words(text: str) -> list[str]:
    """``text`` cut before white space that follows a word, which no piece ever spans."""
    if _IRREGULAR.search(text):
        return _WORDS.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def _shared_prefixes(pieces: list[bytes]) -> list[int]:
    """How many of its first bytes (up to 32) each piece has in common with the one before it."""
    if not pieces:
        return []
    table = np.array([p[:32] for p in pieces], "S32").view(np.uint8).reshape(-1, 32)
    sizes = np.minimum([len(p) for p in pieces], 32)
    differ = np.concatenate([table[1:] != table[:-1], np.ones((len(pieces) - 1, 1), bool)], axis=1).argmax(axis=1)
    return [0, *np.minimum(differ, np.minimum(sizes[1:], sizes[:-1])).tolist()]


class PrefixEncoder:
    """Encodes bytes with the ranks of one vocabulary, given as lines of base64 token and rank."""

    def __init__(self, vocabulary: bytes):
        pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # Beginnings of tokens are the states of a search for all tokens that end at a byte.
        self._states = {b"": 0}
        for token in self.ranks:
            for end in range(1, len(token) + 1):
                self._states.setdefault(token[:end], len(self._states))
        self._state_bytes = list(self._states)
        self._next: dict[int, int] = {}
        self._ending: dict[int, list[tuple[int, int]]] = {}
        by_id = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
        self._token_sizes = [len(t) for t in by_id]
        self._longest = max(self._token_sizes)
        self._sizes = np.array(self._token_sizes)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self._edges: dict[int, tuple[list[int], list[int]]] = {}
        self._apart: dict[int, bool] = {}
        self._known: dict[str, bytes] = {"": b""}
        self._known_bytes = 0

    def edges(self, token: int) -> tuple[list[int], list[int]]:
        """The first and the last part of ``token`` while its bytes are merged by rank, oldest first.

        A part is made after everything of lower rank, so its own rank tells when.
        """
        if token not in self._edges:
            parts = [bytes([b]) for b in self.tokens[token]]
            first, last = [self.ranks[parts[0]]], [self.ranks[parts[-1]]]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == len(self.ranks):
                    raise ValueError(f"merging by rank never makes token {token}")
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    first.append(rank)
                if i == len(parts) - 1:
                    last.append(rank)
            self._edges[token] = first, last
        return self._edges[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens by rank gives these two tokens again.

        It doesn't if, at some time, the parts beside the border would merge with each other
        before either merges inside its own token.
        """
        ours, theirs, never = self.edges(left)[1], self.edges(right)[0], len(self.ranks)
        i = j = 0
        while True:
            next_left = ours[i + 1] if i + 1 < len(ours) else never
            next_right = theirs[j + 1] if j + 1 < len(theirs) else never
            across = self.ranks.get(self.tokens[ours[i]] + self.tokens[theirs[j]], never)
            if across < next_left and across <= next_right and across < never:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> int:
        """The longest beginning of a token that ends with ``byte`` after ``state``; remembered."""
        found = self._state_bytes[state] + bytes([byte])
        while found not in self._states:
            found = found[1:]
        self._next[state << 8 | byte] = after = self._states[found]
        if after not in self._ending:
            ends = (found[start:] for start in range(len(found)))
            self._ending[after] = [(self.ranks[token], len(token)) for token in ends if token in self.ranks]
        return after

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``.

        ``known`` holds those of a prefix whose bytes are the same, from an earlier call:
        only the rest is worked out, for text appended to it or changed behind it.
        """
        last = list(known or [])
        states = [0]
        for byte in piece[max(0, len(last) - self._longest) : len(last)]:
            states.append(self._next.get(states[-1] << 8 | byte) or self._step(states[-1], byte))
        self._extend(piece[len(last) :], last, states)
        return last

    def _extend(self, added: bytes, last: list[int], states: list[int]) -> None:
        """Carry on both lists for the bytes ``added`` to a prefix."""
        following, ending, apart = self._next.get, self._ending, self._apart
        end, state = len(last), states[-1]
        for byte in added:
            state = following(state << 8 | byte) or self._step(state, byte)
            states.append(state)
            end += 1
            for token, length in ending[state]:
                if length == end:
                    break
                pair = last[end - length - 1] << 32 | token
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= CACHED_PAIRS:
                        apart.clear()
                    fits = apart[pair] = self.stay_apart(last[end - length - 1], token)
                if fits:
                    break
            last.append(token)

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding of the whole piece from its table of last tokens."""
        ids, end, sizes = [], len(last), self._token_sizes
        while end:
            token = last[end - 1]
            ids.append(token)
            end -= sizes[token]
        return ids[::-1]

    def _learn(self, words: Iterable[str]) -> None:
        """Work out the ids of new words and of the pieces in them."""
        known = self._known
        pieces = {word: split_pieces(word) for word in words}
        new = sorted({p.encode() for found in pieces.values() for p in found if p not in known})
        last, states = [], [0]
        for piece, shared in zip(new, _shared_prefixes(new)):
            del last[shared:], states[shared + 1 :]
            self._extend(piece[shared:], last, states)
            ids = known[piece.decode()] = array("i", self.read_back(last)).tobytes()
            self._known_bytes += len(piece) + len(ids) + ENTRY_BYTES
        for word, found in pieces.items():
            if len(found) > 1:
                ids = known[word] = b"".join([known[p] for p in found])
                self._known_bytes += len(word) + len(ids) + ENTRY_BYTES

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of every text."""
        start = 0
        while start < len(texts):
            cut, size = [], 0
            while start < len(texts) and size < CHARACTERS_AT_ONCE:
                cut.append(split_words(texts[start]))
                size += len(texts[start])
                start += 1
            self._learn(set().union(*cut).difference(self._known))
            known = self._known
            for words in cut:
                yield np.frombuffer(b"".join([known[w] for w in words]), np.int32)
            if self._known_bytes > CACHED_BYTES:
                # The words of the latest texts stay: the common ones are among them.
                self._known = {"": b""} | {w: known[w] for words in cut for w in words}
                self._known_bytes = sum(len(w) + len(ids) + ENTRY_BYTES for w, ids in self._known.items())

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self._starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ids) else 0)
        return self._bytes[places].tobytes()


_encoders: dict[int, PrefixEncoder] = {}


def _encoder(vocabulary: Broadcast) -> PrefixEncoder:
    """This worker's encoder for ``vocabulary``, built once."""
    data = vocabulary.value
    key = hash(data)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PrefixEncoder(data)
    return _encoders[key]


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The rank file at ``path``, sent to every executor once; its size doesn't grow with data."""
    send_few_texts(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _id_lists(encoder: PrefixEncoder, texts: pa.Array) -> pa.ListArray:
    parts = list(encoder.encode([t or "" for t in texts.to_pylist()]))
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))


def _decoded(encoder: PrefixEncoder, lists: pa.ListArray) -> pa.Array:
    return pa.array([None if x.values is None else encoder.decode(x.values.to_numpy()) for x in lists], pa.binary())


def encode_text(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of ``text`` as an array of ints; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _id_lists(_encoder(vocabulary), texts)

    return ids(text)


def decode_ids(ids: Column, vocabulary: Broadcast) -> Column:
    """The bytes that token ids stand for; null for null, an error for an unknown id."""

    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        return _decoded(_encoder(vocabulary), lists)

    return data(ids)


def round_trip(text: Column, vocabulary: Broadcast) -> Column:
    """A struct of ``ids``, as ``encode_text`` gives them, and ``decoded``, the bytes that they stand for.

    Both come from one function, so no text is encoded twice.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        ids = _id_lists(encoder, texts)
        return pa.StructArray.from_arrays([ids, _decoded(encoder, ids)], ["ids", "decoded"])

    return both(text)
