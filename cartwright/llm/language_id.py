"""The language of texts, by how likely each language writes their words.

Every language has its own probabilities for the pieces of a fixed vocabulary. A word can be cut into
pieces in many ways, and its probability is the sum over all of them, by the forward algorithm. The
probabilities are learned by expectation maximisation, which counts each piece by the share of the
cuts that use it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.llm.byte_bpe import load_ranks
from cartwright.llm.tables import written

#: Runs of letters (and of the few other signs that count as such); longer ones are read in parts.
_WORDS = re.compile(r"[^\W\d_]{1,16}")
#: So many words are looked at together, and so many remembered.
_TOGETHER, _REMEMBERED = 50_000, 200_000
#: Longer pieces are left out, as hardly any word holds one.
_LONGEST = 16
#: Each byte of a word scales its probability by this, which keeps the sums within doubles.
_SCALE = 1000.0
#: Of the hash of a run of bytes.
_FACTOR = 0x9E3779B97F4A7C15
#: The language of texts without letters.
UNKNOWN = "und"


@dataclass(frozen=True)
class Settings:
    """About ``sample`` texts of each language are learned from, in ``rounds`` of expectation maximisation.
    Every piece counts ``unseen`` times more than seen."""

    sample: int = 2000
    rounds: int = 3
    unseen: float = 0.01


def _words(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The lower-case words of each text, with the text's number; long texts come in several lists."""
    for at, text in enumerate(texts):
        found = _WORDS.finditer((text.as_py() or "").lower())
        while some := [match[0] for match in islice(found, _TOGETHER)]:
            yield at, some


def _about(lists: Iterator[tuple[int, list[str]]], words: int) -> list[tuple[int, list[str]]]:
    """The next lists, until they hold so many words."""
    some = []
    for at, found in lists:
        some.append((at, found))
        words -= len(found)
        if words <= 0:
            break
    return some


class Pieces:
    """The vocabulary, and every place where its pieces fit into words."""

    def __init__(self, pieces: list[bytes]):
        pieces = [piece for piece in pieces if len(piece) <= _LONGEST]
        self.count, self.longest = len(pieces), max(map(len, pieces))
        self.of_length = []
        for length in range(1, self.longest + 1):
            found = [at for at, piece in enumerate(pieces) if len(piece) == length]
            hashes = np.array([self._hash(np.frombuffer(pieces[at], np.uint8)) for at in found], np.uint64)
            order = np.argsort(hashes)
            self.of_length.append((hashes[order], np.array(found, np.int64)[order]))

    @staticmethod
    def _hash(codes: np.ndarray) -> np.uint64:
        value = 0
        for code in codes.tolist():
            value = (value * _FACTOR + code + 1) % 2**64
        return np.uint64(value)

    def fit(self, some: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the words, each with a space before it: where each begins in their joined bytes, how long
        it is, and for each byte and length the piece that ends there, or -1."""
        encoded = [b" " + word.encode("utf-8", "replace") for word in some]
        sizes = np.array([len(word) for word in encoded], np.int64)
        starts = np.cumsum(sizes) - sizes
        codes = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint64) + np.uint64(1)
        room = np.arange(len(codes)) - np.repeat(starts, sizes) + 1
        ends = np.full((len(codes), self.longest), -1, np.int32)
        # The hash of the bytes up to each place, one byte longer in each step.
        value = np.zeros(len(codes), np.uint64)
        for length, (hashes, pieces) in enumerate(self.of_length, 1):
            value[length - 1:] += codes[:len(codes) - length + 1] * np.uint64(pow(_FACTOR, length - 1, 2**64))
            places = np.flatnonzero(room >= length)
            if not len(places) or not len(hashes):
                continue
            at = np.minimum(np.searchsorted(hashes, value[places]), len(hashes) - 1)
            hit = hashes[at] == value[places]
            ends[places[hit], length - 1] = pieces[at[hit]]
        return starts, sizes, ends


def forward(fitted: tuple[np.ndarray, np.ndarray, np.ndarray], chances: np.ndarray) -> np.ndarray:
    """For each byte, the summed probability of all cuts of its word up to there, in each column of
    ``chances``, scaled by the number of bytes. Row -1 of ``chances`` is for no piece, and zero."""
    starts, sizes, ends = fitted
    sums = np.zeros((len(ends), chances.shape[1]))
    for depth in range(sizes.max(initial=0)):
        at = starts[sizes > depth] + depth
        for length in range(1, min(depth + 1, ends.shape[1]) + 1):
            chance = chances[ends[at, length - 1]] * _SCALE ** length
            sums[at] += chance if length == depth + 1 else chance * sums[at - length]
    return sums


def expected_pieces(pieces: Pieces, some: list[str], times: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is used in words that occur so many ``times``, each cut counting by its probability."""
    fitted = starts, sizes, ends = pieces.fit(some)
    before, last = forward(fitted, chances[:, None])[:, 0], starts + sizes - 1
    after = np.ones(len(ends))  # what the cuts of the rest of the word sum up to
    for left in range(1, sizes.max(initial=0)):
        at = last[sizes > left] - left
        after[at] = sum(chances[ends[at + length, length - 1]] * _SCALE ** length * after[at + length]
                        for length in range(1, min(left, pieces.longest) + 1))
    share = np.repeat(times / np.maximum(before[last], 1e-300), sizes) * after
    inside, counts = np.arange(len(ends)) - np.repeat(starts, sizes), np.zeros(len(chances))
    for length in range(1, pieces.longest + 1):
        at = np.flatnonzero(ends[:, length - 1] >= 0)
        found, earlier = ends[at, length - 1], np.where(inside[at] == length - 1, 1.0, before[at - length])
        counts += np.bincount(found, share[at] * earlier * chances[found] * _SCALE ** length, minlength=len(chances))
    return counts


class Languages:
    """The names of the learned languages, and how likely each uses each piece."""

    def __init__(self, pieces: Pieces, names: list[str], chances: np.ndarray):
        self.pieces, self.names, self.chances = pieces, names, chances
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(names) + 1))

    def _learn(self, some: set[str]) -> None:
        """Remember the words' logarithms in each language, and whether they have a letter."""
        new = list(some)
        starts, sizes, ends = self.pieces.fit(new)
        sums = np.log(np.maximum(forward((starts, sizes, ends), self.chances)[starts + sizes - 1], 1e-300))
        letters = np.array([any(map(str.isalpha, word)) for word in new], float)[:, None]
        self.known.update(zip(new, range(len(self.table), len(self.table) + len(new))))
        self.table = np.concatenate([self.table, np.concatenate([sums * letters, letters], axis=1)])

    def tell(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its probability among all."""
        totals, lists = np.zeros((len(texts), len(self.names) + 1)), _words(texts)
        while some := _about(lists, _TOGETHER):
            if new := {word for _, found in some for word in found if word not in self.known}:
                if len(self.known) > _REMEMBERED:
                    self.known, self.table, new = {}, self.table[:0], {word for _, found in some for word in found}
                self._learn(new)
            for at, found in some:
                totals[at] += self.table[[self.known[word] for word in found]].sum(axis=0)
        scores, lettered = totals[:, :-1], totals[:, -1] > 0
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = scores.argmax(axis=1)
        chance = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.names[top] if known else UNKNOWN for top, known in zip(best, lettered)], np.where(lettered, chance, 0.0)


def fit(docs: DataFrame, id: str, text: str, language: str, ranks: str, settings: Settings = Settings()) -> Languages:
    """Learn the languages that ``docs`` names, with the pieces of the rank file ``ranks``.

    Texts are sampled by a hash of their ``id``, all if a language has few. Rows without a language are
    ignored. What reaches the driver is bounded by the vocabulary for each language.
    """
    named = docs.where(F.col(language).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(language).alias("language"))
    counts = written(named.groupBy("language").count(), "languages")
    names = sorted(row.language for row in counts.select("language").collect())
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    sample = named.join(counts, "language").where(part * F.col("count") < settings.sample).select("language", "text")
    pieces = Pieces(list(load_ranks(ranks)))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, found = batch["language"].to_pylist(), Counter()
            for at, some in _words(batch["text"]):
                found.update((languages[at], word) for word in some)
            yield pa.RecordBatch.from_pylist([{"language": name, "word": word, "times": times} for (name, word), times in found.items()],
                                             pa.schema({"language": pa.string(), "word": pa.string(), "times": pa.int64()}))

    words = written(sample.mapInArrow(count_words, "language string, word string, times long")
                    .groupBy("language", "word").agg(F.sum("times").alias("times")), "words")
    chances = np.full((pieces.count + 1, len(names)), 1 / pieces.count)
    chances[-1] = 0
    for _ in range(settings.rounds):
        used = words.mapInArrow(_expected(pieces, names, chances), "language int, piece int, times double")
        used = used.groupBy("language", "piece").agg(F.sum("times").alias("times")).toArrow()
        chances = np.full(chances.shape, settings.unseen)
        chances[used["piece"].to_numpy(), used["language"].to_numpy()] += used["times"].to_numpy()
        chances[-1] = 0
        chances /= np.maximum(chances.sum(axis=0), 1e-300)
    return Languages(pieces, names, chances)


def _expected(pieces: Pieces, names: list[str], chances: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, some, times = np.array(batch["language"].to_pylist()), batch["word"].to_pylist(), batch["times"].to_numpy()
            for at, name in enumerate(names):
                own = np.flatnonzero(languages == name)
                if len(own):
                    found = expected_pieces(pieces, [some[word] for word in own], times[own], chances[:, at])
                    used = np.flatnonzero(found)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), at), pa.int32()), pa.array(used, pa.int32()),
                                                      pa.array(found[used])], ["language", "piece", "times"])
    return count


def identify(text: Column | str, languages: Languages) -> Column:
    """The language of each text in ``lang``, and how sure that is among the learned ones in ``score``.

    Null texts and texts without a letter are ``und``, with score 0; so are all if no language was
    learned. Of equally likely languages the first by name is returned. Whole texts count, however long.
    """
    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def tell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = languages.tell(texts)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return tell(text)
