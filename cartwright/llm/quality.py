"""Quality scores of texts by a vote of their nearest labelled neighbours.

A text is described by how often it has each pair of bytes and how much it repeats itself. Latent
semantic analysis of a bounded labelled sample turns this into short vectors. The labelled vectors
go to every worker; a text's cosine with all of them is computed exactly, in blocks, and the
nearest ones vote for their label with the weight of their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.llm.text import mix, utf8

#: Pairs of bytes are hashed to this many terms.
PAIR_TERMS = 1024
#: The ids of each label are ranked in this many parts before the first ones of all are chosen.
LABEL_PARTS = 256
_TERM = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(PAIR_TERMS)).astype(np.int64)


@dataclass(frozen=True)
class Settings:
    """At most ``sample`` texts of each label are learned from, as vectors of ``length``; the
    ``neighbours`` nearest vote, with their cosine to the power ``sharpness``."""

    sample: int = 2000
    length: int = 64
    neighbours: int = 25
    sharpness: float = 8.0


def terms(text: bytes) -> np.ndarray:
    """The square roots of a text's term frequencies; zeros for an empty text.

    The last three terms are words that repeat the one before, words met before, and lines met before.
    """
    out = np.zeros(PAIR_TERMS + 3, np.float32)
    codes = np.frombuffer(text, np.uint8)
    if len(codes) > 1:
        out[:PAIR_TERMS] = np.bincount(_TERM[codes[:-1] * np.int64(256) + codes[1:]], minlength=PAIR_TERMS) / (len(codes) - 1)
    words, lines = text.split(), text.splitlines()
    if words:
        out[PAIR_TERMS:] = (sum(map(bytes.__eq__, words, words[1:])) / len(words), 1 - len(set(words)) / len(words),
                            1 - len(set(lines)) / len(lines))
    return np.sqrt(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class NeighbourVote:
    """The analysis of a labelled sample, and its vectors and labels."""

    def __init__(self, sample: np.ndarray, labels: np.ndarray, settings: Settings):
        self.settings, self.labels = settings, labels.astype(np.float32)
        self.prior = float(labels.mean()) if len(labels) else 0.5
        self.mean = sample.mean(axis=0) if len(labels) else np.zeros(PAIR_TERMS + 3, np.float32)
        centred = sample - self.mean
        _, axes = np.linalg.eigh(centred.T @ centred)
        self.axes = axes[:, ::-1][:, :settings.length].astype(np.float32)
        self.vectors = _unit(centred @ self.axes)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among each row's nearest neighbours; the sample's share for
        rows without any term."""
        if not len(self.labels):
            return np.full(len(rows), self.prior)
        cosine = _unit((rows - self.mean) @ self.axes) @ self.vectors.T
        count = min(self.settings.neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-3).astype(np.float64) ** self.settings.sharpness
        vote = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(rows.any(axis=1), np.clip(vote, 0, 1), self.prior)


def fit(docs: DataFrame, id: str, text: str, labels: DataFrame, label: str, settings: Settings = Settings()) -> NeighbourVote:
    """Learn from the texts of ``docs`` whose ``id`` has a 0 or 1 in ``labels``.

    Of each label, the ``settings.sample`` first ids by hash are used, each with one text however
    many rows repeat it. Null labels and ids are ignored; without any labelled text every score is
    0.5. Texts of any length are read whole.
    """
    sample = (labels.select(F.col(id).alias("id"), F.col(label).alias("label")).filter("label in (0, 1)").distinct()
              .withColumn("part", F.pmod(F.hash("id"), F.lit(LABEL_PARTS))))
    for group in (["label", "part"], ["label"]):  # so that no task sorts all ids of a label
        order = Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id")
        sample = sample.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= settings.sample)

    @F.arrow_udf(T.BinaryType())
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([terms(value).tobytes() for value in utf8(texts)], pa.binary())

    # At most twice the sample's size, so it fits any worker.
    rows = (docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
            .select("id", "label", packed("text").alias("terms"))
            .groupBy("id", "label").agg(F.min("terms").alias("terms")).orderBy("id", "label").toArrow())
    found = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float32).reshape(-1, PAIR_TERMS + 3)
    return NeighbourVote(found, np.array(rows["label"].to_pylist(), np.float32), settings)


def score(text: Column | str, model: NeighbourVote) -> Column:
    """How likely each text has label 1, from 0 to 1. Null and empty texts get the share of label 1
    in the sample."""
    @F.arrow_udf(T.DoubleType())
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [np.zeros(0)]
            for start in range(0, len(texts), 256):
                scores.append(model.score(np.stack([terms(value) for value in utf8(texts[start:start + 256])])))
            yield pa.array(np.concatenate(scores), pa.float64())

    return vote(text)
