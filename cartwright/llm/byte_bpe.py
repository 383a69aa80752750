"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A byte string has exactly one BPE encoding, and so has each of its prefixes. It is therefore
enough to store, for every prefix, the last token of its encoding: the token before it is the
last token of the prefix that remains, and so on. The last token of a longer prefix is the one
vocabulary entry ending there that BPE would leave next to the last token before it. Appending
bytes never changes what is stored, and an edit invalidates only the prefixes behind it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.llm.text import Memo

#: Splits a text into the pieces that are encoded separately, as the public rank files expect.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces, and words of one or more pieces, that each worker remembers.
REMEMBERED_PIECES, REMEMBERED_WORDS = 200_000, 150_000


def rank_file(name: str) -> str:
    """The path of a public rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes byte strings with the vocabulary ``ranks`` (token bytes to id, lower merges first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.edges = Memo(self._edge, 2 * len(ranks) + 1)
        self.follows = Memo(self._follows, 500_000)
        self.stems = Memo(self._stem, 70_000)
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.endings = ahocorasick.Automaton()  # works on strings: one character stands for each byte
        for token in ranks:
            self.endings.add_word(token.decode("latin-1"), token)
        self.endings.make_automaton()

    def merge(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """Merge the lowest-ranked neighbours of single bytes, down to ``parts_left`` tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            ranked = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(ranked)
            if lowest == len(self.ranks):
                break
            at = ranked.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, key: tuple[bytes, int]) -> tuple[tuple[int, bytes], ...]:
        """The tokens that stand at one edge of a token (0 its left, -1 its right one) while BPE
        builds it, from the single byte up, each with the rank of the merge that ends it."""
        token, side = key
        if len(token) == 1:
            return ((len(self.ranks), token),)
        parts = self.merge(token, 2)
        if len(parts) != 2 or parts[0] + parts[1] not in self.ranks:
            return ()
        below = self.edges[parts[side], side]
        return (*below[:-1], (self.ranks[token], parts[side]), (len(self.ranks), token)) if below else ()

    def _follows(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether BPE leaves the second token behind the first; an empty first one is the start.

        It does unless, at some moment while both are built, the two tokens that touch would
        merge before either of them is merged into its own larger token.
        """
        left, right = pair
        ends, begins = self.edges[left, -1] if left else (), self.edges[right, 0]
        if not left or not ends or not begins:
            return bool(begins) and not left
        i = j = 0
        while True:
            (left_until, a), (right_until, b) = ends[i], begins[j]
            across = self.ranks.get(a + b, len(self.ranks))
            if across < left_until and across <= right_until and across < len(self.ranks):
                return False
            if left_until == right_until == len(self.ranks):
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: list[bytes]) -> list[bytes]:
        """Fill in the last token of each prefix of ``data``, of which ``last`` has the first ones."""
        follows, known = self.follows, len(last)
        for at, token in self.endings.iter(data.decode("latin-1"), max(0, known + 1 - self.longest)):
            if at == known:
                before = at - len(token)
                if follows[last[before] if before >= 0 else b"", token]:
                    last.append(token)
                    known += 1
        if len(last) < len(data):
            raise ValueError("the vocabulary lacks single bytes")
        return last

    def edit(self, data: bytes, last: list[bytes], start: int) -> list[bytes]:
        """The last tokens for ``data``, which equals the string of ``last`` before ``start``."""
        return self.extend(data, last[:start])

    def read(self, last: list[bytes]) -> bytes:
        """The ids of the whole string, packed, read back from the last tokens of its prefixes."""
        ids, end = [], len(last)
        while end:
            token = last[end - 1]
            ids.append(self.packed[token])
            end -= len(token)
        return b"".join(ids[::-1])

    def _stem(self, data: bytes) -> list[bytes]:
        return self.extend(data, self.stems[data[:len(data) * 2 // 3]].copy() if len(data) > 2 else [])

    def encode(self, data: bytes) -> bytes:
        """The ids of ``data``, packed; words that begin alike share what is stored for the stem."""
        return self.read(self._stem(data) if len(data) < 20 else self.extend(data, []))


class TextEncoder:
    """Encodes whole texts: splits them by ``pattern`` and encodes each piece separately.

    No piece of the pattern runs from a visible character into white space, so text between
    single spaces is encoded word by word, and repeated words are looked up.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.prefixes, self.split = PrefixEncoder(ranks), regex.compile(pattern).findall
        self.pieces = Memo(lambda piece: self.prefixes.encode(piece.encode()), REMEMBERED_PIECES)
        self.words = Memo(self._spaced, REMEMBERED_WORDS)

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def _spaced(self, word: str) -> bytes | None:
        """A word with the space before it; None where more white space touches that space."""
        return None if not word or word[0].isspace() or word[-1].isspace() else self._whole(" " + word)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        packed = list(map(self.words.__getitem__, rest))
        if None in packed or rest and (not first or first[-1].isspace()):
            return self._whole(text)
        return self._whole(first) + b"".join(packed)


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> TextEncoder:
    return TextEncoder(load_ranks(path), pattern)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in load_ranks(path).items()}


def _decoded(packed: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def _arrays(packed: list[bytes]) -> pa.Array:
    """Packed ids as arrays of integers."""
    ends = np.cumsum([0, *(len(own) // 4 for own in packed)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode(text: Column | str, ranks: str, pattern: str = SPLIT_PATTERN, packed: bool = True) -> Column:
    """Each text's token ids, packed as little-endian unsigned 32-bit integers, or else as an array.

    ``ranks`` is the path of a rank file that every worker can open. A null or empty text has no
    ids; strings of special tokens are ordinary text.
    """
    @F.arrow_udf(T.BinaryType() if packed else T.ArrayType(T.IntegerType()))
    def encode_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks, pattern)
        for batch in texts:
            ids = [encoder.encode(value.as_py() or "") for value in batch]
            yield pa.array(ids, pa.binary()) if packed else _arrays(ids)

    return encode_texts(text)


def decode(ids: Column | str, ranks: str) -> Column:
    """The bytes that packed ids stand for; null ids give no bytes."""
    @F.arrow_udf(T.BinaryType())
    def decode_ids(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _vocabulary(ranks)
        for batch in packed:
            yield pa.array([_decoded(value.as_py() or b"", tokens) for value in batch], pa.binary())

    return decode_ids(ids)


def round_trip(text: Column | str, ranks: str, pattern: str = SPLIT_PATTERN) -> Column:
    """``encode`` and ``decode`` in one pass: a struct of the packed ``ids`` and the ``decoded`` bytes."""
    kind = T.StructType().add("ids", T.BinaryType()).add("decoded", T.BinaryType())

    @F.arrow_udf(kind)
    def encode_and_decode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = _encoder(ranks, pattern), _vocabulary(ranks)
        for batch in texts:
            ids = [encoder.encode(value.as_py() or "") for value in batch]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()),
                                              pa.array([_decoded(own, tokens) for own in ids], pa.binary())], kind.names)

    return encode_and_decode(text)


def unpack(ids: Column | str) -> Column:
    """Packed ids as an array of integers."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def unpack_ids(packed: pa.Array) -> pa.Array:
        return _arrays([value.as_py() or b"" for value in packed])

    return unpack_ids(ids)


def token_count(ids: Column | str) -> Column:
    """How many ids a packed value holds."""
    return (F.coalesce(F.octet_length(ids), F.lit(0)) / 4).cast("long")
