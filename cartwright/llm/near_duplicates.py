"""Near-duplicate texts by DartMinHash signatures.

A text is the weighted set of its word windows. Every window throws a fixed sequence of darts,
each with a rank and a coordinate of the signature; a dart counts if it lands within the weight
of its window, and the earliest one keeps its coordinate. Two texts agree in a coordinate with
the probability of their weighted Jaccard similarity, and the darts thrown for a text hardly grow
with its length. Texts that agree in a whole band of coordinates are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.components import connected
from cartwright.llm.tables import written
from cartwright.llm.text import mix, plain_words, utf8, windows, word_hashes

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Settings:
    """``width`` words make a window; texts are near duplicates from ``similarity`` on. Signatures
    have ``bands`` of ``rows`` coordinates: pairs at a similarity of 0.8 share no band in one case
    of 1,500. ``weighted`` counts repeated windows; else texts are plain sets. Buckets of over
    ``block`` texts are compared in parts of about that size."""

    width: int = 5
    similarity: float = 0.8
    bands: int = 24
    rows: int = 6
    weighted: bool = False
    block: int = 2048


def dart_minhash(elements: np.ndarray, weights: np.ndarray, coordinates: int) -> np.ndarray:
    """The signature of a set of 64-bit elements with positive weights."""
    cells = np.ceil(weights).astype(np.int64)  # a dart lands in one unit of weight
    of = np.repeat(np.arange(len(elements)), cells)
    unit = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
    seeds = mix(elements[of] + unit.astype(np.uint64) * _STEP)
    room = weights[of] - unit
    limit = coordinates * (np.log(coordinates) + 2) / weights.sum()
    signature, best = np.zeros(coordinates, np.uint64), np.full(coordinates, np.inf)
    rank, thrown = np.zeros(len(seeds)), np.zeros(len(seeds), np.uint64)
    while True:
        active = np.flatnonzero(rank <= limit)
        while len(active):
            many = np.arange(1, 2 + int(1.2 * limit), dtype=np.uint64)
            dart = mix(seeds[active, None] + (thrown[active, None] + many) * _STEP)
            ranks = rank[active, None] - np.log1p((dart >> np.uint64(11)) * -(2.0 ** -53)).cumsum(axis=1)
            thrown[active] += np.uint64(len(many))
            rank[active] = ranks[:, -1]
            place = mix(dart)
            lands = (place >> np.uint64(32)) * 2.0 ** -32 < room[active, None]
            dart, place, ranks = dart[lands], (place[lands] & np.uint64(0xFFFFFFFF)) % np.uint64(coordinates), ranks[lands]
            order = np.argsort(-ranks)  # of several darts at a coordinate, the last written is the earliest
            first, at = np.full(coordinates, np.inf), place[order].astype(np.int64)
            first[at], own = ranks[order], np.zeros(coordinates, np.uint64)
            own[at] = dart[order]
            signature = np.where(first < best, own, signature)
            best = np.minimum(first, best)
            active = active[rank[active] <= limit]
        if best.max() <= limit:
            return signature
        limit *= 2


def _windows(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A text's different windows and how often it has each."""
    return np.unique(windows(word_hashes(plain_words(text)), width), return_counts=True)


def _content(text: bytes) -> bytes:
    """The same for texts of the same words."""
    return xxhash.xxh128_digest(b" ".join(plain_words(text)))


def _signatures(ids: pa.Array, texts: pa.Array, settings: Settings) -> pa.RecordBatch:
    """For each text with words: a hash of its words, a key for each band, and four bits of each coordinate."""
    kept, content, bands, sketches = [], [], [], []
    for at, text in enumerate(utf8(texts)):
        elements, counts = _windows(text, settings.width)
        if not len(elements):
            continue
        signature = dart_minhash(elements, counts.astype(float) if settings.weighted else np.ones(len(elements)),
                                 settings.bands * settings.rows)
        keys = np.arange(settings.bands, dtype=np.uint64)
        for row in signature.reshape(settings.bands, -1).T:
            keys = mix(keys * _STEP + row)
        kept.append(at)
        content.append(_content(text))
        bands.append(keys.view(np.int64))
        low = (signature & np.uint64(15)).astype(np.uint8)
        sketches.append((low[::2] << 4 | low[1::2]).tobytes())
    return pa.RecordBatch.from_arrays([ids.take(pa.array(kept, pa.int64())), pa.array(content, pa.binary()),
                                       pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                                      ["id", "content", "bands", "sketch"])


def _unpacked(sketches: pa.Array) -> np.ndarray:
    """A row of coordinates for each sketch, four bits of each."""
    packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(len(sketches), -1)
    return np.concatenate([packed >> 4, packed & 15], axis=1)


def _estimates(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    """How similar the texts are to one; of the four bits of a coordinate, one in 16 agrees by chance."""
    return ((sketches == one).mean(axis=1) * 16 - 1) / 15


def likely_links(sketches: np.ndarray, least: float) -> tuple[list[tuple[int, int]], bool]:
    """The most similar pairs that connect everything connected by pairs of ``least`` or more: a
    spanning forest, which holds every text's most similar partner. Also whether there are more
    such pairs, which matter if one of the forest turns out less similar."""
    count = len(sketches)
    best, via, out = np.full(count, -1.0), np.zeros(count, np.int64), np.zeros(count, bool)
    links, at, pairs = [], 0, 0
    for _ in range(count):
        if best[at] >= least:
            links.append((at, int(via[at])))
        out[at] = True
        near = _estimates(sketches, sketches[at])
        pairs += np.count_nonzero(~out & (near >= least))
        better = ~out & (near > best)
        best[better], via[better] = near[better], at
        at = int(np.argmax(np.where(out, -2.0, best)))
    return links, pairs > len(links)


def _link_table(links: list[tuple[int, int, int | None]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[at] for link in links], pa.int64()) for at in range(3)], ["a", "b", "key"])


class GroupLinks:
    """Links inside the runs of equal group numbers, given rows sorted by them. They name their group
    if it has more likely pairs."""

    def __init__(self, least: float):
        self.least, self.group, self.links = least, None, []
        self.ids, self.sketches = [], []

    def link(self) -> None:
        """Link the texts at hand."""
        ids = np.concatenate([*self.ids, np.zeros(0, np.int64)])
        if len(ids) > 1:
            pairs, more = likely_links(_unpacked(pa.chunked_array(self.sketches)), self.least)
            self.links.extend((int(ids[a]), int(ids[b]), int(self.group) if more else None) for a, b in pairs)
        self.ids, self.sketches = [], []

    def add(self, groups: np.ndarray, ids: np.ndarray, sketches: pa.Array) -> None:
        starts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(groups)]):
            if groups[start] != self.group:
                self.link()
                self.group = groups[start]
            if end - start == 1 and end < len(groups) and not self.ids:
                continue  # alone in its run
            self.ids.append(ids[start:end])
            self.sketches.append(sketches.slice(start, end - start))

    def taken(self) -> pa.RecordBatch:
        links, self.links = self.links, []
        return _link_table(links)


def _links_between_classes(table: pa.Table, similarity: float, least: float) -> pa.Table:
    """Pairs of a text that ``asks`` and one that doesn't, of different classes, with at least that exact
    ``similarity``. Only pairs that still join two classes of the table are returned, so there are
    fewer than texts, however many texts are nearly similar enough."""
    ids, classes, asks = (table[name].to_numpy().copy() for name in ("id", "class", "asks"))
    sketches, sets = _unpacked(table["sketch"]), table["windows"].combine_chunks()
    ends = np.asarray(sets.offsets)
    _, codes = np.unique(np.asarray(sets.values)[ends[0]:ends[-1]], return_inverse=True)
    sets = np.split(codes, (ends[1:-1] - ends[0]))
    sizes, held, links = np.diff(ends), np.zeros(len(codes) + 1, bool), []
    asked = np.flatnonzero(~asks)
    for at in np.flatnonzero(asks):
        others = asked[classes[asked] != classes[at]]
        others = others[_estimates(sketches[others], sketches[at]) >= least]
        if not len(others):
            continue
        held[sets[at]] = True
        starts = np.cumsum(sizes[others]) - sizes[others]
        common = np.add.reduceat(held[np.concatenate([sets[other] for other in others])], starts, dtype=np.int64)
        held[sets[at]] = False
        for other in others[common >= similarity * (sizes[others] + sizes[at] - common)]:
            if classes[other] != classes[at]:
                links.append((int(ids[at]), int(ids[other])))
                classes[classes == classes[other]] = classes[at]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _between_classes(buckets: DataFrame, classes: DataFrame, window_sets: Callable[[DataFrame], DataFrame], similarity: float,
                     least: float, block: int) -> DataFrame:
    """Links between texts of a bucket that are in different classes, checked by their window sets.

    The texts outside a bucket's largest class are compared with all others. Both sides are dealt
    into blocks, and each pair of blocks is a group of its own, so no task holds a whole bucket.
    """
    members = written(buckets.join(classes.withColumnRenamed("node", "id"), "id", "left")
                      .select("key", "id", "content", "sketch", F.coalesce("component", "id").alias("class")), "open-buckets")
    sizes = written(members.groupBy("key", "class").count().groupBy("key")
                    .agg(F.max_by("class", "count").alias("largest"), F.sum("count").alias("all"),
                         (F.sum("count") - F.max("count")).alias("rest")).filter("rest > 0"), "bucket-sizes")
    asking, asked = F.ceil(F.col("rest") / block), F.ceil(F.col("all") / block)
    own = lambda blocks: F.pmod(F.xxhash64("content"), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    rows = members.join(sizes, "key")
    rows = rows.join(window_sets(rows.select("id").distinct()), ["id", "content"])
    columns = ["key", "id", "class", "sketch", "windows"]
    sides = (rows.filter("class != largest").select(*columns, F.lit(True).alias("asks"), own(asking).alias("from"), every(asked).alias("to"))
             .union(rows.select(*columns, F.lit(False).alias("asks"), every(asking).alias("from"), own(asked).alias("to"))))
    return sides.groupBy("key", "from", "to").applyInArrow(lambda table: _links_between_classes(table, similarity, least),
                                                           "a long, b long")


def near_duplicates(docs: DataFrame, id: str, text: str, settings: Settings = Settings()) -> DataFrame:
    """One row for each row of ``docs``: its ``id`` and ``class_id``, the smallest id of its class.

    A class holds the texts connected by exact similarities of ``settings.similarity`` or more.
    Case and punctuation don't count. Equal texts are collapsed first. Texts without any word,
    null ones included, are classes of their own. Ids are integers; rows that share an id share a
    class, and a null id has a null class.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                yield _signatures(part["id"], part["text"], settings)

    signed = written(texts.filter("id is not null").mapInArrow(sign, "id long, content binary, bands array<long>, sketch binary"),
                     "signatures")
    firsts = written(signed.groupBy("content").agg(F.min("id").alias("first")), "different-texts")
    buckets = (signed.join(firsts.select(F.col("first").alias("id"), "content"), ["id", "content"], "left_semi")
               .select("id", "content", "sketch", F.explode("bands").alias("key")))
    large = written(buckets.groupBy("key").count().filter(F.col("count") > settings.block), "large-buckets")
    # Estimates are off by less than 3.5 standard deviations.
    off = (settings.similarity * (1 - settings.similarity) / (settings.bands * settings.rows)) ** 0.5
    least = settings.similarity - 3.5 * off

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = GroupLinks(least)
        for batch in batches:
            if len(batch):
                links.add(batch["group"].to_numpy(), batch["id"].to_numpy(), batch["sketch"])
                yield links.taken()
        links.link()
        yield links.taken()

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, sets = [], []
            for value in utf8(batch["text"]):
                content.append(_content(value))
                sets.append(_windows(value, settings.width)[0].astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(content, pa.binary()), pa.array(sets, pa.list_(pa.int32()))],
                                             ["id", "content", "windows"])

    def window_sets(ids: DataFrame) -> DataFrame:
        """The window sets of the texts with these ids; an id can have several texts."""
        of_ids = texts.join(ids, "id", "left_semi").mapInArrow(shingle, "id long, content binary, windows array<int>")
        return written(of_ids.dropDuplicates(["id", "content"]), "window-sets")

    def similar(likely: DataFrame) -> DataFrame:
        """The pairs that are as similar as they seem, by their texts."""
        sets = window_sets(written(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "linked-texts"))
        both = (likely.join(sets.select(F.col("id").alias("a"), F.col("windows").alias("of_a")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("windows").alias("of_b")), "b"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        return (both.filter(common >= settings.similarity * (F.size("of_a") + F.size("of_b") - common))
                .select("a", "b").distinct())

    # Large buckets are first linked in random parts, others whole.
    part = F.pmod(F.xxhash64("id", "key"), F.ceil(F.col("count") / settings.block))
    groups = buckets.join(large, "key", "left").select(
        "id", "sketch", F.when(F.isnull("count"), F.col("key")).otherwise(F.xxhash64("key", part)).alias("group"))
    found = groups.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a long, b long, key long")
    pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    found = written(found.select(*pair, "key").filter("a != b").distinct(), "links-in-groups")
    links = written(similar(written(found.select("a", "b").distinct(), "likely-links")), "similar-pairs")
    classes = connected(links, "a", "b")
    # Then only links between classes can change anything, in large buckets and where a link failed.
    failed = found.filter("key is not null").join(links, ["a", "b"], "left_anti")
    still_open = written(large.select("key").union(failed.select("key")).distinct(), "open")
    if not still_open.isEmpty():
        more = written(_between_classes(buckets.join(still_open, "key", "left_semi"), classes, window_sets, settings.similarity,
                                        least, settings.block), "links-between-classes")
        classes = connected(more.union(classes), "a", "b")
    named = written(firsts.join(classes.withColumnRenamed("node", "first"), "first", "left")
                    .select("content", F.coalesce("component", "first").alias("class")), "classes")
    of_rows = signed.select("id", "content").join(named, "content")
    found = written(of_rows.groupBy("id").agg(F.min("class").alias("class"), F.max("class").alias("other")), "classes-of-ids")
    # An id with several texts joins their classes.
    joining = found.filter("other != class").select("id", F.col("class").alias("a"))
    if not joining.isEmpty():
        joined = connected(of_rows.join(joining, "id").select("a", F.col("class").alias("b")), "a", "b")
        found = (found.join(joined.withColumnRenamed("node", "class"), "class", "left")
                 .select("id", F.coalesce("component", "class").alias("class")))
    return (texts.select("id").join(found.select("id", "class"), "id", "left")
            .select(F.col("id").alias(id), F.coalesce("class", "id").alias("class_id")))
