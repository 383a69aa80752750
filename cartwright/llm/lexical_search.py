"""Ranked search for texts that share telling words, with K2-treaps.

Terms and documents span a grid, and a cell holds the impact of a term on a document. Squares of cells
are joined by fours up to one that covers the grid; each keeps the greatest impact inside it, and empty ones
aren't stored. A search follows the rows of all its terms down at once. For a range of documents the
greatest impacts add up to a bound, and ranges with the highest bounds are opened first, so most
documents are never scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.tables import written
from cartwright.llm.text import PLAIN, utf8


@dataclass(frozen=True)
class Settings:
    """A grid covers about ``documents``. So many ``queries`` are searched in one pass over the documents,
    and so many ``ranges`` are opened at a time."""

    documents: int = 16_384
    queries: int = 5_000
    ranges: int = 512


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and all other characters beyond ASCII, A-Z lower-cased."""
    return text.translate(PLAIN).split()


class ImpactGrid:
    """A grid of positive ``impacts`` at different places; ``columns`` counts its documents."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.levels = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        # Cell 0 stands for all empty squares. The other cells follow level by level, single places first.
        best, parts, first = [np.zeros(1, np.int64), impacts], [np.zeros((len(rows) + 1, 4), np.int32)], 1
        for _ in range(self.levels):
            quarter = (rows & 1) * 2 + (columns & 1)
            squares, within = np.unique((rows >> 1) << 32 | columns >> 1, return_inverse=True)
            inside = np.zeros((len(squares), 4), np.int32)
            inside[within, quarter] = np.arange(first, first + len(rows))
            first, greatest = first + len(rows), np.zeros((len(squares), 4), np.int64)
            greatest[within, quarter] = best[-1]
            best.append(greatest.max(axis=1))
            parts.append(inside)
            rows, columns = squares >> 32, squares & 0xFFFFFFFF
        self.best, self.parts = np.concatenate(best), np.concatenate(parts)

    def search(self, rows: np.ndarray, weights: np.ndarray, count: int, together: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` columns with the highest weighted sums of impacts in ``rows``, and those sums. Of
        equal ones the first column wins; columns without impact are left out."""
        cells = np.full((1, len(rows)), len(self.best) - 1, np.int32)
        bounds, starts, levels = self.best[cells] @ weights, np.zeros(1, np.int64), np.full(1, self.levels)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bounds):
            whole = levels == 0
            if whole.any():
                found, scores = np.concatenate([found, starts[whole]]), np.concatenate([scores, bounds[whole]])
                top = np.lexsort((found, -scores))[:count]
                found, scores = found[top], scores[top]
            keep = ~whole & (bounds > 0)
            if len(found) == count:
                keep &= (bounds > scores[-1]) | (bounds == scores[-1]) & (starts < found[-1])
            cells, bounds, starts, levels = cells[keep], bounds[keep], starts[keep], levels[keep]
            if len(bounds) > together:
                order = np.argpartition(-bounds, together)
                cells, bounds, starts, levels = cells[order], bounds[order], starts[order], levels[order]
            opened, below = cells[:together], levels[:together] - 1
            lower = (rows >> below[:, None] & 1) * 2
            halves = np.concatenate([self.parts[opened, lower], self.parts[opened, lower + 1]])
            cells = np.concatenate([halves, cells[together:]])
            bounds = np.concatenate([self.best[halves] @ weights, bounds[together:]])
            starts = np.concatenate([starts[:together], starts[:together] + (1 << below), starts[together:]])
            levels = np.concatenate([below, below, levels[together:]])
        return found, scores


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document with terms: how many, which of the numbered ones, and how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, times = [], [], []
            for text in utf8(batch["text"]):
                found = terms(text)
                known = Counter(map(numbers.get, found))
                known.pop(None, None)
                sizes.append(len(found))
                places.append(list(known))
                times.append(list(known.values()))
            kept = pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())),
                                               pa.array(times, pa.list_(pa.int64()))], ["id", "size", "terms", "times"])
            yield kept.filter(pa.array(np.array(sizes, np.int64) > 0))

    return written(docs.mapInArrow(count, "id long, size long, terms array<int>, times array<long>"), "postings")


def _search(docs: DataFrame, items: list[tuple[int, str]], count: int, settings: Settings) -> DataFrame:
    """The ``count`` best documents of each range of documents for the items."""
    wanted = {id: set(terms(text.encode("utf-8", "replace"))) for id, text in items}
    numbers = {term: at for at, term in enumerate(sorted(set().union(*wanted.values())))}
    postings = _postings(docs, numbers)
    documents, length = postings.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(numbers), np.int64)
    weights[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held["count"].to_pylist()]
    queries = {id: np.array(sorted(map(numbers.get, own)), np.int64) for id, own in wanted.items() if own}

    def best(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("id")
        places = rows["terms"].combine_chunks()
        columns = np.repeat(np.arange(len(rows)), np.diff(places.offsets))
        times, sizes = rows["times"].combine_chunks().flatten().to_numpy(), rows["size"].to_numpy()
        damping = 10 + 90 * sizes * documents // length
        grid = ImpactGrid(places.flatten().to_numpy().astype(np.int64), columns, 1_000_000_000 * times // (1000 * times + 8 * damping[columns]))
        found = [(id, *grid.search(own, weights[own], count, settings.ranges)) for id, own in queries.items()]
        ids = rows["id"].combine_chunks().take(pa.array(np.concatenate([np.zeros(0, np.int64), *[at for _, at, _ in found]])))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat([id for id, _, _ in found], [len(at) for _, at, _ in found]), pa.int64()), ids,
                                           pa.array(np.concatenate([np.zeros(0, np.int64), *[scores for _, _, scores in found]]))], ["item", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= settings.documents:
                yield best(pa.Table.from_batches(held))
                held = []
        if held:
            yield best(pa.Table.from_batches(held))

    return postings.mapInArrow(search, "item long, id long, score long")


def search(docs: DataFrame, id: str, text: str, queries: DataFrame, item: str, words: str, count: int = 10,
           settings: Settings = Settings()) -> DataFrame:
    """For each ``item`` of ``queries``, the ``count`` documents that score highest for its ``words``.

    Returns ``item``, ``rank`` from 1, ``id`` and ``score``; equal scores rank by id. A term weighs more the fewer documents
    hold it, and counts more the oftener a document has it for its length. Null and empty texts have no
    terms, and items without any have no rows. An item in several rows has the terms of all. Ids are whole
    numbers; rows without one are left out, and every row of ``docs`` is a document of its own.
    """
    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    items = (queries.where(F.col(item).isNotNull() & F.col(words).isNotNull()).groupBy(F.col(item).cast("long").alias("item"))
             .agg(F.array_join(F.collect_set(words), "\n").alias("words")).toLocalIterator())
    found = []
    while block := [(row.item, row.words) for row in islice(items, settings.queries)]:
        found.append(_search(texts, block, count, settings))
    if not found:
        found.append(docs.sparkSession.createDataFrame([], "item long, id long, score long"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc()))
    ranked = reduce(DataFrame.union, found).withColumn("rank", place).where(F.col("rank") <= count)
    return ranked.select(F.col("item").alias(item), "rank", F.col("id").alias(id), "score")
