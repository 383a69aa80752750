"""Benchmark decontamination that also catches questions asked again with other parameters.

Numbers, names and units become typed placeholders, in the documents and in the benchmark's
items. Windows of the resulting templates are joined by their hash. Where a document runs through
the windows of an item, each of the item's values must stand for one and the same value of the
document; windows that break this don't count.

Names are told by their capitals, so a copy in other case would have other placeholders. Every text
is therefore also read as if in lower case, where names are ordinary words.

Items too short for a window, or with too few literal words, are looked up word by word instead,
numbers included, as runs of their own length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.llm.tables import written
from cartwright.llm.text import CASED, Memo, utf8, windows

NUMBER, NAME, UNIT = range(3)
#: Words that are units behind a number.
UNITS = frozenset(b"""mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds
ml l liter liters litre litres gallon gallons ms s second seconds min minute minutes h hour hours day days week weeks
month months year years percent degree degrees cent cents dollar dollars euro euros eur usd gbp""".split())
_DIGIT = re.compile(rb"[0-9]")
_IN_NUMBER = re.compile(rb"(?<=[0-9])[.,](?=[0-9])")
_BEHIND_NUMBER = re.compile(rb"(?<=[0-9])(?=[A-Za-z])")
#: Bits of the filter that keeps windows of documents from the join unless the benchmark may have them.
FILTER_BITS = 22
#: Different words each worker remembers.
REMEMBERED_WORDS = 300_000


@dataclass(frozen=True)
class Settings:
    """``width`` words make a window, of which ``literal`` at least are no placeholders. A document
    leaks an item if it has ``share`` or more of the item's windows in one run."""

    width: int = 5
    literal: int = 2
    share: float = 0.8


def _code(word: bytes) -> int:
    """The placeholder of a number or of a word with a capital, which is taken for a name; else a hash."""
    if word.isdigit():
        return NUMBER
    return NAME if word.decode("utf-8", "replace")[0].isupper() else _lower_code(word)


def _lower_code(word: bytes) -> int:
    """The hash of a word in lower case."""
    return xxhash.xxh64_intdigest(word.decode("utf-8", "replace").lower()) | 4


_codes, _lower_codes = Memo(_code, REMEMBERED_WORDS), Memo(_lower_code, REMEMBERED_WORDS // 4)


def template(text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of a text and their codes, a placeholder's number or a hash: with names as
    placeholders, and as if in lower case."""
    numbers = _DIGIT.search(text)
    if numbers:
        text = _BEHIND_NUMBER.sub(b" ", _IN_NUMBER.sub(b"", text))
    words = text.translate(CASED).split()
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    if numbers:
        for at in np.flatnonzero(codes[:-1] == NUMBER) + 1:
            if words[at].lower() in UNITS:
                codes[at] = UNIT
    names, lower = np.flatnonzero(codes == NAME), codes.copy()
    lower[names] = np.fromiter((_lower_codes[words[at]] for at in names.tolist()), np.uint64, len(names))
    return words, codes, lower


def template_windows(codes: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows with enough literal words begin, and their hashes."""
    hashes = windows(codes, settings.width)
    literal = np.concatenate([[0], np.cumsum(codes > UNIT)])
    enough = literal[len(literal) - len(hashes):] - literal[:len(hashes)] >= settings.literal
    return np.flatnonzero(enough), hashes[enough]


def _rows(ids: pa.Array, texts: pa.Array, settings: Settings, wanted: np.ndarray | None) -> pa.RecordBatch:
    """A row for each window: id, whether read in lower case, number of windows, place, hash, and the
    values of its placeholders."""
    rows: list[tuple] = []
    for id, words, codes, lower in ((id, words, codes, lower) for id, text in zip(ids, utf8(texts))
                                    for words, *readings in (template(text),) for lower, codes in enumerate(readings)):
        places, hashes = template_windows(codes, settings)
        total = len(hashes)
        if wanted is not None:
            found = wanted[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
            places, hashes = places[found], hashes[found]
        for place, value in zip(places.tolist(), hashes.view(np.int64).tolist()):
            run = range(place, min(place + settings.width, len(words)))
            values = [words[at].decode("utf-8", "replace") for at in run if codes[at] <= UNIT]
            rows.append((id.as_py(), bool(lower), total, place, value, values))
    kinds = (ids.type, pa.bool_(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string()))
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                      ["id", "lower", "total", "place", "window", "values"])


def _template_rows(table: DataFrame, settings: Settings, wanted: np.ndarray | None = None) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                yield _rows(part["id"], part["text"], settings, wanted)
        for memo in (_codes, _lower_codes):  # workers live on, and the next job needs the memory
            memo.clear()

    kind = (T.StructType().add("id", table.schema["id"].dataType).add("lower", "boolean").add("total", "integer")
            .add("place", "integer").add("window", "long").add("values", T.ArrayType(T.StringType())))
    return table.mapInArrow(rows, kind)


def _word_runs(table: DataFrame, settings: Settings, lengths: list[int] | None = None,
               wanted: np.ndarray | None = None) -> DataFrame:
    """Runs of actual words in any case: ``id``, ``length`` and ``run``, a hash. Without ``lengths``,
    the whole text of each item that has no window of its own."""
    def runs(id: pa.Scalar, text: bytes) -> Iterator[tuple]:
        words, _, lower = template(text)
        if lengths is None and len(words) >= settings.width and len(template_windows(lower, settings)[0]):
            return
        codes = np.fromiter(map(_lower_codes.__getitem__, words), np.uint64, len(words))
        for length in [len(words)] if lengths is None else lengths:
            if 0 < length <= len(words):
                hashes = np.unique(windows(codes, length))
                if wanted is not None:
                    hashes = hashes[wanted[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]]
                yield from ((id.as_py(), length, run) for run in hashes.view(np.int64).tolist())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = [run for id, text in zip(part["id"], utf8(part["text"])) for run in runs(id, text)]
                yield pa.RecordBatch.from_arrays([pa.array([run[at] for run in found], kind) for at, kind in
                                                  enumerate((part["id"].type, pa.int32(), pa.int64()))], ["id", "length", "run"])
        for memo in (_codes, _lower_codes):
            memo.clear()

    kind = T.StructType().add("id", table.schema["id"].dataType).add("length", "integer").add("run", "long")
    return table.mapInArrow(rows, kind)


def _filter(hashes: DataFrame, name: str) -> np.ndarray:
    """Which upper bits occur: at most one row for each place, whatever the benchmark's size."""
    places = hashes.select(F.shiftrightunsigned(name, 64 - FILTER_BITS).alias("at")).distinct().toPandas()["at"]
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[places.to_numpy(np.int64)] = True
    return wanted


def longest_run(matches: list[dict]) -> int:
    """The most windows of an item that a document has in one run with consistent values.

    Each match has the windows' places in the document and in the item, and both sides' values.
    A run ends where the item begins anew.
    """
    most, last, covered, stands_for = 0, -1, set(), {}
    by_place: dict[int, list[dict]] = {}
    for match in matches:
        by_place.setdefault(match["place"], []).append(match)
    for _, here in sorted(by_place.items()):
        ahead = [match for match in here if match["item_place"] > last]
        if not ahead:
            covered, stands_for = set(), {}
        match = min(ahead or here, key=lambda match: match["item_place"])
        last = match["item_place"]
        pairs = list(zip(match["item_values"], match["values"]))
        if all(stands_for.get(item, value) == value for item, value in pairs):
            stands_for.update(pairs)
            covered.add(last)
        most = max(most, len(covered))
    return most


def _rarest(item_windows: DataFrame, share: float) -> DataFrame:
    """Of each item the windows that the fewest items have, just so many that every leak holds one.

    A phrase that many items begin with is thus in none of them, and can't pair each with every
    document that has it.
    """
    own = Window.partitionBy("item", "lower", "total")
    items = F.count("*").over(Window.partitionBy("window", "lower"))
    ranked = item_windows.withColumn("items", items).select(
        "*", F.row_number().over(own.orderBy("items", "window", "item_place")).alias("order"), F.count("*").over(own).alias("rows"))
    return ranked.filter(F.col("order") <= F.col("rows") - F.floor(F.col("total") * share) + 1).select("window", "lower", "item")


def find_leaks(docs: DataFrame, id: str, text: str, items: DataFrame, item_id: str, item_text: str,
               settings: Settings = Settings()) -> DataFrame:
    """The documents that hold an item of the benchmark: columns ``id``, ``item_id`` and ``share``,
    the share of the item's windows that the document has.

    Null and empty texts hold nothing and are in nothing. An item shorter than a window, or without
    enough literal words, is found inside a text only with its own numbers and names. Repeated
    rows give one result.
    """
    items = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).filter("text is not null").distinct()
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    item_windows = written(_template_rows(items, settings), "item-windows")
    found = written(_template_rows(docs, settings, _filter(item_windows, "window")).drop("total"), "document-windows")
    item_windows = item_windows.select("window", "lower", "total", F.col("id").alias("item"), F.col("place").alias("item_place"),
                                       F.col("values").alias("item_values"))
    pairs = found.join(_rarest(item_windows, settings.share), ["window", "lower"]).select(
        F.col("id").alias("pair_id"), F.col("item").alias("pair_item"), F.col("lower").alias("pair_lower")).distinct()
    wanted = (pairs.join(item_windows, F.col("pair_item").eqNullSafe(F.col("item")) & (F.col("pair_lower") == F.col("lower")))
              .drop("pair_item", "lower").withColumnRenamed("window", "item_window"))
    matches = found.join(wanted, F.col("id").eqNullSafe(F.col("pair_id")) & (F.col("window") == F.col("item_window"))
                         & (F.col("lower") == F.col("pair_lower")))
    runs = matches.groupBy("id", "item", "lower", "total").agg(
        F.collect_list(F.struct("place", "item_place", "values", "item_values")).alias("matches"))

    @F.arrow_udf(T.IntegerType())
    def run_length(column: pa.Array) -> pa.Array:
        return pa.array([longest_run(matches.as_py()) for matches in column], pa.int32())

    likely = runs.filter(F.size("matches") >= settings.share * F.col("total"))
    share = (run_length("matches") / F.col("total")).alias("share")
    leaks = likely.select("id", "item", share).filter(F.col("share") >= settings.share)
    short = written(_word_runs(items, settings), "short-items")
    lengths = [row["length"] for row in short.select("length").distinct().collect()]
    if lengths:
        copies = _word_runs(docs, settings, lengths, _filter(short, "run"))
        leaks = leaks.union(copies.join(short.withColumnRenamed("id", "item"), ["length", "run"])
                            .select("id", "item", F.lit(1.0).alias("share")))
    return (leaks.groupBy("id", "item").agg(F.max("share").alias("share"))
            .select(F.col("id").alias(id), F.col("item").alias("item_id"), "share"))
