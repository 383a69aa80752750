"""Language identification against plain sums over all cuts of a word, on words made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from cartwright.llm import byte_bpe, language_id

PIECES = [bytes([code]) for code in range(256)] + [b" a", b"ab", b"ba", b" ab", b"abab", "é".encode()]


def cuts(word: bytes) -> list[list[int]]:
    """All ways to cut a word into pieces."""
    if not word:
        return [[]]
    return [[at, *rest] for at, piece in enumerate(PIECES) if word.startswith(piece) for rest in cuts(word[len(piece):])]


def test_forward_sums_and_expected_pieces_equal_all_cuts():
    pieces, some = language_id.Pieces(PIECES), ["a", "abab", "babaab", "éa", "z", "ababababab"]
    chances = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    chances = np.append(chances, 0)
    fitted = starts, sizes, _ = pieces.fit(some)
    sums = language_id.forward(fitted, chances[:, None])[starts + sizes - 1, 0] / 1000.0 ** sizes
    expected, times = np.zeros(len(chances)), np.arange(1.0, len(some) + 1)
    for word, total, often in zip(some, sums, times):
        ways = cuts(b" " + word.encode())
        likely = np.array([np.prod(chances[way]) for way in ways])
        assert total == pytest.approx(likely.sum())
        for way, share in zip(ways, likely / likely.sum()):
            np.add.at(expected, way, often * share)
    assert language_id.expected_pieces(pieces, some, times, chances) == pytest.approx(expected)


def test_held_out_texts_are_told_apart(spark):
    draw, syllables = random.Random(3), {"one": ["ka", "to", "mi", "re"], "two": ["ka", "to", "sch", "ung"], "three": ["да", "не"]}
    text = lambda name: " ".join("".join(draw.choices(syllables[name], k=3)) for _ in range(20)).title()
    rows = [(id, text(name), name) for id, name in enumerate(list(syllables) * 40)]
    docs = spark.createDataFrame([*rows, (900, "ka to", None)], "doc_id long, text string, language string")
    model = language_id.fit(docs.where("doc_id < 60"), "doc_id", "text", "language", byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken"))
    found = docs.where("doc_id >= 60").select("language", language_id.identify("text", model).alias("found")).collect()
    assert all(row.found.lang == row.language and 0.5 < row.found.score <= 1 for row in found if row.language)


def test_odd_texts_and_no_languages(spark):
    texts = ["", None, "12 ½ ...", "a" * 100_000, "龘" * 1000, "x1"]
    docs = spark.createDataFrame([(at, value, "en") for at, value in enumerate(texts)], "doc_id long, text string, language string")
    ranks = byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken")
    for learned, name in ((docs, "en"), (docs.limit(0), "und")):
        model = language_id.fit(learned, "doc_id", "text", "language", ranks)
        found = docs.orderBy("doc_id").select(language_id.identify("text", model).alias("found")).collect()
        assert [row.found.lang for row in found] == ["und"] * 3 + [name] * 3
        assert [row.found.score for row in found] == [0] * 3 + [float(name == "en")] * 3


def test_forgotten_words_are_read_again(monkeypatch):
    monkeypatch.setattr(language_id, "_REMEMBERED", 2)
    monkeypatch.setattr(language_id, "_TOGETHER", 3)
    pieces = language_id.Pieces(PIECES)
    chances = np.full((len(PIECES) + 1, 2), 1e-3)
    chances[ord("b"), 1], chances[-1] = 0.5, 0
    names, _ = language_id.Languages(pieces, ["a", "b"], chances).tell(pa.array(["a b c d e b b", "c", "b b", "a b c d"]))
    assert names == ["b", "a", "b", "b"]
