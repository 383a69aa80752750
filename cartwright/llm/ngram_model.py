"""Language-model scores from an interpolated, modified Kneser-Ney model of word sequences.

Spark counts the longest sequences: tasks count blocks of text, sequences are dealt into buckets,
and each bucket is merged into arrays sorted by hash, written to a folder that all workers see.
What a bucket says of sequences one word shorter is merged in the same way, down to single words.
Scoring maps these files into memory and looks up a block of text at a time by binary search, so
a worker holds only the pages of the model that its texts touch.

Words are the runs between white space, A-Z lower-cased. A text also starts with start marks,
which are only ever context, and ends with an end token, which is predicted like a word. Frequent
words have short numbers, which compress well; all others are told apart by 52 bits of their hash.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.llm.text import mix, utf8, word_hashes
from cartwright.session import scratch_path

START, END = 0, 1
#: Words in the longest sequences that are counted.
ORDER = 3
#: Tokens counted or scored at a time, which bounds a task's memory.
BLOCK_TOKENS = 1_000_000
#: Bytes of text for each bucket of sequences, which bounds the arrays that one task merges.
BUCKET_BYTES = 8 << 20
#: Files of the model that a worker keeps open.
OPEN_FILES = 48
#: Most words that have a number of their own, and the bytes of text in which they are looked for.
NUMBERED, SAMPLE_BYTES = 1 << 18, 32 << 20
#: What is known of a sequence: how often it occurs, behind how many different words, the sum of
#: the counts of the sequences that are one word longer, and how many of those count 1, 2 and more.
OCCURS, PRECEDED, TOTAL, ONCE, TWICE, MORE = range(6)
#: The first number of a row of a saved file that doesn't fit into half a byte with the others.
RARE = 15
_IDS = 52
_ROWS = "bucket int, grams binary, known binary, sums array<bigint>"


def token_ids(text: bytes, order: int) -> np.ndarray:
    """The start marks, the ids of a text's words, and the end token."""
    words = text.lower().split()
    ids = np.full(len(words) + order, START, np.uint64)
    ids[-1] = END
    ids[order - 1:-1] = np.maximum(word_hashes(words) >> np.uint64(64 - _IDS), END + 1 + NUMBERED)
    return ids


def numbered(ids: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The ids with those in the first row of ``frequent``, which is sorted, replaced by the second."""
    if not frequent.size:
        return ids
    at = np.minimum(np.searchsorted(frequent[0], ids), frequent.shape[1] - 1)
    return np.where(frequent[0][at] == ids, frequent[1][at], ids)


def blocks(texts: pa.Array, order: int) -> Iterator[list[np.ndarray]]:
    """The ids of consecutive texts, in lists of about ``BLOCK_TOKENS``."""
    block, size = [], 0
    for text in utf8(texts):
        block.append(token_ids(text, order))
        size += len(block[-1])
        if size >= BLOCK_TOKENS:
            yield block
            block, size = [], 0
    if block:
        yield block


def sequences(ids: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` ids up to each position, as columns. The first ones wrap around, which only
    concerns start marks."""
    return np.stack([np.roll(ids, back) for back in range(length - 1, -1, -1)])


def sequence_keys(grams: np.ndarray, buckets: int) -> np.ndarray:
    """A hash for each sequence, its bucket in the upper 20 bits.

    The others are the lower ones of the hash, as the upper ones already decide on the bucket: so the
    more buckets a larger model has, the more sequences are told apart.

    The bucket follows the last word but one, so that most of what is summed for the next shorter
    sequences meets in one place, save for the most frequent words, as many as there are buckets,
    and start marks: their many sequences go to all buckets.
    """
    key = mix(grams[0])
    for ids in grams[1:]:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + ids)
    place = key
    if len(grams) > 1:
        place = np.where(grams[-2] <= END + buckets, key, mix(grams[-2]))
    bucket = ((place >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return bucket << np.uint64(44) | key & np.uint64((1 << 44) - 1)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with all first bytes first, as the upper bytes are mostly zero."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").reshape(-1, 1).view(np.uint8).T), 1)


def _unpack(packed: bytes, columns: int = 1) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(columns, -1)


def _steps(grams: np.ndarray) -> np.ndarray:
    """The sequences with the last word but one as the step from the row before, mostly zero once sorted."""
    return np.stack([*grams[:-2], *(np.diff(ids, prepend=np.zeros(1, np.uint64)) for ids in grams[-2:-1]), grams[-1]])


def _merged(grams: np.ndarray, known: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys, the different sequences, and the sums of what is known of each."""
    keys = sequence_keys(grams, buckets)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    sums = np.stack([np.add.reduceat(column[order], first) for column in known]) if len(keys) else known
    return keys[first], grams[:, order[first]], sums


def _dealt(grams: np.ndarray, known: np.ndarray, buckets: int) -> list[tuple]:
    """A row for each bucket: its different sequences and what is known of them."""
    keys, grams, known = _merged(grams, known, buckets)
    bucket = keys >> np.uint64(44)
    order = np.lexsort((grams[-1], grams[max(len(grams) - 2, 0)], bucket))  # equal neighbours compress well
    grams, known = grams[:, order], known[:, order]
    ends = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    rows = []
    for own in np.flatnonzero(np.diff(ends)).tolist():
        rows.append((own, _pack(_steps(grams[:, ends[own]:ends[own + 1]])), _pack(known[:, ends[own]:ends[own + 1]]), None))
    return rows


def _table(rows: list[tuple]) -> pa.Table:
    kinds = {"bucket": pa.int32(), "grams": pa.binary(), "known": pa.binary(), "sums": pa.list_(pa.int64())}
    return pa.table({name: pa.array([row[at] for row in rows], kind) for at, (name, kind) in enumerate(kinds.items())})


def _save(folder: str, name: str, keys: np.ndarray, known: np.ndarray) -> None:
    """Write sorted keys and what is known of each to one file, under its final name at once, so that
    a repeated task does no harm.

    Of a key's 44 bits the lower 32 are kept, beside an index of where each value of the upper 12
    begins. Most sequences share what is known of them with many others, so each has the number of
    a row in a table of the different ones, the most shared first. Two such numbers fill a byte; the few
    from ``RARE`` on stand apart, with their places.
    """
    alike = known[0]
    for column in known[1:]:
        alike = mix(alike) + column
    _, first, row, shared = np.unique(alike, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-shared)
    first, row = first[order], np.argsort(order)[row]
    rare = np.flatnonzero(row >= RARE)
    short = np.pad(np.minimum(row, RARE).astype(np.uint8), (0, len(row) % 2))
    upper = (keys >> np.uint64(32)) & np.uint64(0xFFF)
    arrays = [np.searchsorted(upper, np.arange(4097, dtype=np.uint64)), keys.astype(np.uint32),
              short[::2] | short[1::2] << 4, rare.astype(np.uint32), row[rare].astype(np.uint32), *known[:, first]]
    batch = pa.record_batch([pa.LargeListArray.from_arrays([0, len(array)], pa.array(array)) for array in arrays],
                            [str(at) for at in range(len(arrays))])
    part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    with pa.OSFile(part, "wb") as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    os.replace(part, os.path.join(folder, name))


def _find(keys: np.ndarray, starts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key would be in a saved file, and whether it is there."""
    upper = ((keys >> np.uint64(32)) & np.uint64(0xFFF)).astype(np.int64)
    wanted, low, high = keys.astype(np.uint32), starts[upper], starts[upper + 1]
    ends = high
    for _ in range(int((high - low).max()).bit_length()):
        middle = (low + high) >> 1
        before = (low < high) & (lower[np.minimum(middle, len(lower) - 1)] < wanted)
        low, high = np.where(before, middle + 1, low), np.where(before, high, middle)
    at = np.minimum(low, len(lower) - 1)
    return at, (low < ends) & (lower[at] == wanted)


def _rows(at: np.ndarray, short: np.ndarray, places: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """The numbers of the rows that hold what is known of the sequences at these places of a saved file."""
    found = (short[at >> 1] >> (at & 1) * 4 & RARE).astype(np.int64)
    apart = found == RARE
    found[apart] = rare[np.searchsorted(places, at[apart].astype(places.dtype))]
    return found


def _merge(table: pa.Table, length: int, order: int, folder: str, buckets: int) -> pa.Table:
    """Write one bucket's sequences of ``length`` words, and return what they say of shorter ones.

    The first row returned only holds the bucket's sums for the whole model, added to those that
    came with ``table``: for each length how many sequences count 1, 2, 3, 4, and 3 or more, and
    the sum of counts; then how many tokens and different words there are.
    """
    longest = length == order
    grams, known = [np.zeros((length, 0), np.uint64)], [np.zeros((1 if longest else MORE + 1, 0), np.uint64)]
    for sequence, own in zip(table["grams"], table["known"]):
        if sequence.is_valid:
            grams.append(_unpack(sequence.as_py(), length))
            if length > 1:
                np.cumsum(grams[-1][-2], out=grams[-1][-2])
            known.append(_unpack(own.as_py(), len(known[0])))
    keys, grams, known = _merged(np.concatenate(grams, axis=1), np.concatenate(known, axis=1), buckets)
    bucket = table["bucket"][0].as_py()
    occurs, count = known[OCCURS], known[OCCURS if longest else PRECEDED]
    if len(keys):
        said = [count, *([] if longest else known[TOTAL:]), *([occurs] if length == 1 else [])]
        _save(folder, f"{length}-{bucket}", keys, np.stack(said))
    sums = np.zeros(6 * order + 2, np.int64)
    for earlier in table["sums"].drop_null().to_pylist():
        sums += np.array(earlier)
    sums[6 * length - 6:6 * length] = [*((count == times).sum() for times in (1, 2, 3, 4)), (count > 2).sum(), count.sum()]
    rows = [(bucket, None, None, sums.tolist())]
    if length == 1:
        sums[-2:] = occurs.sum(), (occurs > 0).sum()
        return _table([(bucket, None, None, sums.tolist())])
    found = count > 0
    grams, count, occurs = grams[:, found], count[found], occurs[found]
    said = np.zeros((MORE + 1, 2 * len(count)), np.uint64)
    said[TOTAL:, :len(count)] = count, count == 1, count == 2, count > 2
    said[OCCURS, len(count):], said[PRECEDED, len(count):] = occurs, 1
    return _table(rows + _dealt(np.concatenate([grams[:-1], grams[1:]], axis=1), said, buckets))


def discounts(once: int, twice: int, thrice: int, four: int) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more, given how many have 1 to 4."""
    if not (once and twice and thrice):
        return np.array([0, 0.5, 1.0, 1.5])  # too little text to estimate them
    y = once / (once + 2 * twice)
    taken = (1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice)
    return np.array([0, *(min(max(x, 0.1), most) for x, most in zip(taken, (1, 2, 3)))])


class NgramModel:
    """A fitted model: a folder of sorted arrays, and the sums over all of them."""

    def __init__(self, folder: str, order: int, buckets: int, frequent: np.ndarray, sums: list[int]):
        self.folder, self.order, self.buckets, self.frequent = folder, order, buckets, frequent
        self.tokens, self.words = sums[-2:]
        self.discounts = [discounts(*sums[at:at + 4]) for at in range(0, 6 * order, 6)]
        once, twice, _, _, more, self.pairs = sums[:6]
        left = self.discounts[0] @ np.array([0, once, twice, more])
        #: The probability of a word that was never seen, whatever stands before it.
        self.unseen = (left / self.pairs if self.pairs else 1) / (self.words + 1)

    def known(self, ids: np.ndarray, length: int) -> np.ndarray:
        """What the model's files say of the sequence of ``length`` words up to each position."""
        keys, which = np.unique(sequence_keys(sequences(ids, length), self.buckets), return_inverse=True)
        out = np.zeros((1 if length == self.order else 6 if length == 1 else 5, len(keys)))
        bucket = keys >> np.uint64(44)
        starts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] + np.uint64(1)))
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if columns := _mapped(self.folder, f"{length}-{bucket[start]}"):
                at, has = _find(keys[start:end], *columns[:2])
                found = _rows(at[has], *columns[2:5])
                for row, column in zip(out, columns[5:]):
                    row[start:end][has] = column[found]
        return out[:, which]

    def score(self, block: list[np.ndarray]) -> np.ndarray:
        """For each text, as ``token_ids``: tokens, known ones, and the log10 probability by single
        word counts and by the model."""
        ids = numbered(np.concatenate(block), self.frequent)
        taken = lambda count, length: count - self.discounts[length - 1][np.minimum(count, 3).astype(np.int64)]
        shorter = self.known(ids, 1)
        occurs = shorter[-1]
        likely = taken(shorter[0], 1) / max(self.pairs, 1) + self.unseen
        for length in range(2, self.order + 1):
            total, *followers = np.roll(shorter[1:5], 1, axis=1)  # of the words before
            shorter = self.known(ids, length)
            left = self.discounts[length - 1][1:] @ np.stack(followers)
            likely = np.where(total > 0, (taken(shorter[0], length) + left * likely) / np.maximum(total, 1), likely)
        predicted = ids != START
        single = np.log10((occurs + 1) / (self.tokens + self.words + 1))
        starts = np.cumsum([0, *map(len, block[:-1])])
        return np.stack([np.add.reduceat(column, starts) for column in (
            predicted.astype(float), (predicted & (occurs > 0)).astype(float), np.where(predicted, single, 0),
            np.log10(np.where(predicted, likely, 1)))])


@lru_cache(maxsize=OPEN_FILES)
def _mapped(folder: str, name: str) -> list[np.ndarray]:
    """The arrays of a file of the model, mapped into memory; none if no text gave any."""
    if name not in _names(folder):
        return []
    with pa.memory_map(os.path.join(folder, name)) as source:
        return [column.values.to_numpy() for column in pa.ipc.open_file(source).get_batch(0).columns]


@lru_cache(maxsize=2)
def _names(folder: str) -> frozenset[str]:
    """The files of a model; an error where its folder is not mounted."""
    return frozenset(os.listdir(folder))


def _frequent_words(texts: DataFrame, size: int) -> np.ndarray:
    """Ids of the most frequent words in a sample of the texts, sorted, and the numbers they get instead.

    Only how sequences are stored depends on them, never what is counted.
    """
    words = (texts.sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=1)
             .select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")).filter("word != ''"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(NUMBERED).toPandas()["word"]
    ids = token_ids(" ".join(top).encode(), 1)[:-1]
    ids, first = np.unique(ids, return_index=True)
    return np.stack([ids, first.astype(np.uint64) + np.uint64(END + 1)])


def fit(docs: DataFrame, text: str, folder: str | None = None, order: int = ORDER) -> NgramModel:
    """Count the sequences of up to ``order`` words in ``docs``, at least 2, and write the model to ``folder``.

    The folder must be one that every executor has mounted, as workers map its files into memory;
    by default it is a new one in the shared folder that the session names. Null texts read as
    empty, repeated rows count each time, and texts of any length are read whole. Without any text,
    every word is unseen.
    """
    folder = urlparse(folder or scratch_path(docs.sparkSession, "ngram-model"))
    if folder.scheme not in ("", "file"):
        raise ValueError(f"{folder.geturl()} can't be mapped into memory; name a mounted folder")
    folder = folder.path
    os.makedirs(folder, exist_ok=True)
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(size // BUCKET_BYTES + 1, 1 << 20)
    frequent = _frequent_words(texts, size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], order):
                grams = sequences(numbered(np.concatenate(block), frequent), order)
                grams = grams[:, grams[-1] != START]
                yield from _table(_dealt(grams, np.ones((1, grams.shape[1]), np.uint64), buckets)).to_batches()

    def merge(length: int):
        return lambda table: _merge(table, length, order, folder, buckets)

    rows = texts.mapInArrow(count, _ROWS)
    for length in range(order, 0, -1):
        rows = rows.groupBy("bucket").applyInArrow(merge(length), _ROWS)
    total = rows.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    found = {row["at"]: row["value"] for row in total.collect()}
    return NgramModel(folder, order, buckets, frequent, [found.get(at, 0) for at in range(6 * order + 2)])


def score(text: Column | str, model: NgramModel) -> Column:
    """For each text a struct of ``n_tokens``, ``n_known``, ``base_score`` (log10 probability by
    add-one word counts) and ``score`` (log10 probability by the model). Null reads as empty, which
    has one token, the end."""
    kind = T.StructType().add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")

    @F.arrow_udf(kind)
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = np.concatenate([np.zeros((4, 0)), *map(model.score, blocks(texts, model.order))], axis=1)
            yield pa.StructArray.from_arrays([pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)),
                                              pa.array(columns[2]), pa.array(columns[3])], kind.names)

    return score_texts(text)
