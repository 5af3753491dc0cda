"""Byte-level BPE: texts to token ids and back, by the ranks of a ``.tiktoken`` file.

A text is cut into pre-tokens by the vocabulary's split pattern, and each is
encoded for itself.  A minimal perfect hash, built over the vocabulary, tells
whether a pre-token is a token; most are.  The others start as linked single
bytes, and a heap yields the neighbours to join next: lowest rank first, then
leftmost.  That takes n log n steps for n bytes, however long a pre-token is.

Defined results: null and empty texts have no ids; the names of special tokens are
ordinary text; decoding the ids gives the text's bytes again.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.llm.texts import column, from_texts

#: The split pattern of the public byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Cuts between words, where the split pattern always cuts as well, so a word with its marks can be remembered.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
COARSE = rf" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"

MASK = (1 << 64) - 1
MIX = 0x9E3779B97F4A7C15
#: Encoded strings that a Python worker remembers of each kind, and the longest of them in characters.
REMEMBERED = 250_000
REMEMBERED_CHARS = 40


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file, in the order of their ranks from 0 up."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Maps each of n keys to a slot of its own below n; other keys are recognised as such.

    Keys fall into small buckets, and each bucket stores the displacement that
    sends its keys to free slots.  A bucket of one key stores its slot instead.
    """

    def __init__(self, keys: list[bytes]):
        self.n, self.n_buckets = len(keys), max(len(keys), 1)
        buckets: list[list[int]] = [[] for _ in range(self.n_buckets)]
        hashes = [xxhash.xxh64_intdigest(key) for key in keys]
        for number, value in enumerate(hashes):
            buckets[value % self.n_buckets].append(number)
        self.shift = [0] * self.n_buckets
        self.slots: list[int | None] = [None] * self.n
        for bucket in sorted(range(self.n_buckets), key=lambda b: -len(buckets[b])):
            members = buckets[bucket]
            if len(members) < 2:
                break
            shift, places = 0, []
            while len(set(places)) < len(members) or any(self.slots[place] is not None for place in places):
                shift += 1
                places = [self._place(hashes[member], shift) for member in members]
            self.shift[bucket] = shift
            for place, member in zip(places, members):
                self.slots[place] = member
        free = (place for place, member in enumerate(self.slots) if member is None)
        for bucket, members in enumerate(buckets):
            if len(members) == 1:
                place = next(free)
                self.shift[bucket], self.slots[place] = -place - 1, members[0]
        self.keys = [keys[member] for member in self.slots]

    def _place(self, value: int, shift: int) -> int:
        return (((value ^ shift * MIX) & MASK) * MIX >> 32 & 0xFFFFFFFF) % self.n

    def number(self, key: bytes) -> int | None:
        """The position that ``key`` had in the list, or None if it wasn't there."""
        value = xxhash.xxh64_intdigest(key)
        shift = self.shift[value % self.n_buckets]
        place = -shift - 1 if shift < 0 else self._place(value, shift)
        return self.slots[place] if self.keys[place] == key else None


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a pre-token that isn't a token itself."""
    n = len(word)
    get = ranks.get
    # A symbol from i on ends where the next begins, at end[i]; a joined one has end 0.
    end, before = [*range(1, n + 1), 0], [*range(-1, n)]
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, until = heapq.heappop(heap)
        middle = end[left]
        if not middle or end[middle] != until:
            continue  # one of the two has been joined to another since
        end[left], end[middle], before[until] = until, 0, left
        if until < n and (rank := get(word[left : end[until]])) is not None:
            heapq.heappush(heap, (rank, left, end[until]))
        if (earlier := before[left]) >= 0 and (rank := get(word[earlier:until])) is not None:
            heapq.heappush(heap, (rank, earlier, until))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


class Memory(dict):
    """Remembers what ``encode`` makes of short strings, as the bytes of 32-bit ids."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class ByteBPE:
    """Encoder and decoder of one vocabulary, made from its tokens in rank order."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.known: Memory | None = None

    @classmethod
    def from_folder(cls, folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> ByteBPE:
        """The vocabulary ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
        return cls(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one pre-token."""
        rank = self.whole.number(word)
        return merge_bytes(word, self.ranks) if rank is None else [rank]

    def encode_text(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if self.known is None:
            words, split = Memory(self._ids_of), regex.compile(SPLIT)
            join = b"".join
            self.known = Memory(lambda piece: join(map(words.__getitem__, split.findall(piece))))
            self.cut = re.compile(COARSE).findall
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.cut(text))), np.int32)

    def _ids_of(self, word: str) -> bytes:
        return array("i", self.encode_word(word.encode())).tobytes()

    def decode_ids(self, ids: Iterable[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode(self, docs: DataFrame, keep: list[str], text_col: str = "text", decoded: bool = False) -> DataFrame:
        """The ``keep`` columns of every row, and the ``ids`` of its whole text.

        With ``decoded`` the ids are decoded again in the same pass, as by ``decode``.
        """
        # A broadcast value is loaded once by each Python worker, so the codec kept in it serves later tasks too.
        shared = docs.sparkSession.sparkContext.broadcast({"tokens": self.tokens})

        def compute(texts: list[bytes]) -> list[list]:
            state = shared.value
            if "codec" not in state:
                state["codec"] = ByteBPE(state["tokens"])
            codec = state["codec"]
            ids = [codec.encode_text(text.decode()) for text in texts]
            return [ids, [codec.decode_ids(own.tolist()) for own in ids]] if decoded else [ids]

        return from_texts(docs, keep, text_col, "ids array<int>" + ", decoded binary" * decoded, compute)

    def decode(self, encoded: DataFrame, ids_col: str = "ids") -> DataFrame:
        """``encoded`` with ``decoded``, the bytes that its ids stand for."""
        tokens = self.tokens

        @F.pandas_udf("binary")
        def join(ids):
            import pandas as pd

            of = tokens.__getitem__
            return pd.Series([b"".join(map(of, row.tolist())) if row is not None else b"" for row in ids], dtype=object)

        return encoded.withColumn("decoded", join(column(ids_col)))
