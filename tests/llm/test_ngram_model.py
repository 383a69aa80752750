"""The language model against a plain calculation of modified Kneser-Ney probabilities."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartwright.llm import ngram_model

WORDS = ["ba", "ke", "lo", "Ke", "mu", "ri", "sa", "to", "né", "x" * 300]


class PlainModel:
    """The same probabilities from dictionaries of word tuples; None ends a text."""

    def __init__(self, texts, order):
        self.order, self.counts = order, {order: Counter()}
        self.tokens = Counter()
        for text in texts:
            words = self.padded(text)
            self.tokens.update(words[order - 1:])
            self.counts[order].update(tuple(words[at - order:at]) for at in range(order, len(words) + 1))
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(gram[1:] for gram in self.counts[length + 1])
        self.taken, self.followers = {}, defaultdict(list)
        for length, grams in self.counts.items():
            times = Counter(grams.values())
            self.taken[length] = ngram_model.discounts(*(times[count] for count in (1, 2, 3, 4)))
            for gram, count in grams.items():
                self.followers[gram[:-1]].append(count)

    def padded(self, text):
        return ["<start>"] * (self.order - 1) + "".join(c.lower() if c.isascii() else c for c in text or "").split() + [None]

    def probability(self, gram):
        length, followers = len(gram), self.followers.get(gram[:-1], [])
        if not length:
            return 1 / (len(self.tokens) + 1)
        shorter = self.probability(gram[1:])
        if not followers:
            return shorter
        take = lambda count: self.taken[length][min(count, 3)]
        count = self.counts[length][gram]
        return (count - take(count) + sum(map(take, followers)) * shorter) / sum(followers)

    def score(self, text):
        words = self.padded(text)
        return sum(math.log10(self.probability(tuple(words[at - self.order:at]))) for at in range(self.order, len(words) + 1))


def texts_of(seed, count):
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, range(1, len(WORDS) + 1), k=draw.randint(0, 40))) for _ in range(count)]


@pytest.mark.parametrize("order, bucket", [(2, 16 << 20), (3, 16 << 20), (3, 3000), (4, 20_000)])
def test_scores_equal_a_plain_calculation(spark, monkeypatch, order, bucket):
    monkeypatch.setattr(ngram_model, "BUCKET_BYTES", bucket)
    learned = texts_of(1, 60) + [None, "", "ba ba"] * 2
    plain = PlainModel(learned, order)
    model = ngram_model.fit(spark.createDataFrame([(text,) for text in learned], "text string"), "text", order=order)
    assert (model.tokens, model.words) == (sum(plain.tokens.values()), len(plain.tokens))
    rows = spark.createDataFrame([(text,) for text in learned + texts_of(2, 40) + ["never seen", "ba never ke"]], "text string")
    for text, found in rows.select("text", ngram_model.score("text", model)).collect():
        words = plain.padded(text)[order - 1:]
        assert found.score == pytest.approx(plain.score(text)), text
        assert (found.n_tokens, found.n_known) == (len(words), sum(word in plain.tokens for word in words))
        assert found.base_score == pytest.approx(sum(math.log10((plain.tokens[word] + 1) / (model.tokens + model.words + 1)) for word in words))


def test_probabilities_behind_any_words_sum_to_one():
    plain = PlainModel(texts_of(3, 50), 3)
    for context in (("ba", "ke"), ("<start>", "lo"), ("never", "mu"), ("never", "never")):
        assert sum(plain.probability((*context, word)) for word in [*plain.tokens, "unseen"]) == pytest.approx(1)


def test_a_model_whose_folder_is_missing_is_an_error(tmp_path):
    model = ngram_model.NgramModel(str(tmp_path / "missing"), 3, 1, np.zeros((2, 0), np.uint64), [0] * 20)
    with pytest.raises(FileNotFoundError):
        model.score([ngram_model.token_ids(b"ba", 3)])


def test_few_files_stay_open(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "BUCKET_BYTES", 100)
    texts = texts_of(4, 400)
    model = ngram_model.fit(spark.createDataFrame([(text,) for text in texts], "text string"), "text")
    before = len(os.listdir("/proc/self/fd"))
    model.score([ngram_model.token_ids(text.encode(), model.order) for text in texts])
    assert len(os.listdir(model.folder)) > 200 and len(os.listdir("/proc/self/fd")) <= before + ngram_model.OPEN_FILES


def test_different_words_of_a_large_model_have_different_keys():
    words = b"w10549041 w7401647 w3903461 w8525581 w7509331 w10005119 w4493121 w13806643"  # alike in the upper bits of their keys
    ids = ngram_model.token_ids(words, 1)[:-1]
    for buckets in (1, 60, 5000):
        assert len(set(ngram_model.sequence_keys(ids[None], buckets).tolist())) == 8


def test_a_saved_sequence_takes_less_than_five_bytes(tmp_path):
    keys = np.arange(200_001, dtype=np.uint64) << np.uint64(20)
    counts = np.where(np.arange(len(keys)) % 50, 1 + np.arange(len(keys)) % 3, np.arange(len(keys))).astype(np.uint64)
    ngram_model._save(str(tmp_path), "3-0", keys, counts[None])
    starts, lower, *rows, known = ngram_model._mapped(str(tmp_path), "3-0")
    at, has = ngram_model._find(keys, starts, lower)
    assert has.all() and (known[ngram_model._rows(at, *rows)] == counts).all()
    assert os.path.getsize(tmp_path / "3-0") < 5 * len(keys)
