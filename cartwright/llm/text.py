"""Helpers shared by the text operators: words and their hashes inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
#: Maps A-Z to a-z and every ASCII character that is neither letter nor digit to a space.
PLAIN = bytes.maketrans(_UPPER + _PUNCTUATION, _UPPER.lower() + b" " * len(_PUNCTUATION))
#: The same, keeping the case.
CASED = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, one at a time; null reads as empty."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def plain_words(text: bytes) -> list[bytes]:
    """Words without punctuation, A-Z lower-cased. A text of punctuation alone is one word."""
    return text.translate(PLAIN).split() or text.split()[:1]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, in order; shorter texts give one for all words."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(width, n)
    out = np.zeros(n - width + 1, np.uint64)
    for i in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:n - width + 1 + i]
    return mix(out)


class Memo(dict):
    """Remembers what ``make`` returns for a key, and starts anew at ``most`` entries, so its
    memory stays bounded however many different keys a task meets. Keys longer than ``longest``,
    such as whole paragraphs in scripts without spaces, are never stored."""

    def __init__(self, make: Callable, most: int, longest: int = 64):
        super().__init__()
        self.make, self.most, self.longest = make, most, longest

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.make(key)
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value
