"""Draws the documents that look most like a target text collection, by importance weights of their n-grams.

All runs of one to three words fall into hashed buckets. A bucket that is more
common in the target than in the documents adds to a document's weight, a
rarer one takes away. Random noise from a hash of the id turns the highest
scores into a sample without replacement (the Gumbel top-k rule).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import materialize
from agora.functions.shipping import ship_task_code

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
SHARE = 5  # per cent of the documents with enough words
SEED = 42
WORDS_AT_ONCE = 1 << 15
TEXTS_AT_ONCE = 2000
BYTES_AT_ONCE = 8 << 20
# Lower-case letters and digits stay, as does everything beyond ASCII; the rest separates words.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


# The constants of xxhash64.
PRIMES = np.array([
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261,
], np.uint64)
LONG = 32  # n-grams of so many bytes are rare and hashed one by one


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


class Line:
    """Words with single spaces between them; n-grams are stretches of it, handled many at a time."""

    def __init__(self, line: bytes):
        self.line = line
        self.bytes = np.frombuffer(line + bytes(8), np.uint8)
        # The eight bytes from each place on, as one number.
        self.eights = np.ascontiguousarray(np.ndarray(len(line) + 1, "<u8", self.bytes, 0, (1,)))

    def hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The xxhash64 value of each n-gram."""
        p1, p2, p3, p4, p5 = PRIMES
        found = sizes.astype(np.uint64) + p5
        for step in range(0, LONG - 8, 8):
            k = np.flatnonzero(sizes >= step + 8)
            eight = _turned(self.eights[starts[k] + step] * p2, 31) * p1
            found[k] = _turned(found[k] ^ eight, 27) * p1 + p4
        k = np.flatnonzero(sizes & 4)
        four = self.eights[starts[k] + (sizes[k] & ~7)] & np.uint64(0xFFFFFFFF)
        found[k] = _turned(found[k] ^ four * p1, 23) * p2 + p3
        for step in range(3):
            k = np.flatnonzero((sizes & 3) > step)
            one = self.bytes[starts[k] + (sizes[k] & ~3) + step].astype(np.uint64)
            found[k] = _turned(found[k] ^ one * p5, 11) * p1
        found = (found ^ found >> np.uint64(33)) * p2
        found = (found ^ found >> np.uint64(29)) * p3
        found ^= found >> np.uint64(32)
        for k in np.flatnonzero(sizes >= LONG).tolist():
            found[k] = xxhash.xxh64_intdigest(self.line[starts[k] : starts[k] + sizes[k]])
        return found

    def checksums(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The crc32 value of each n-gram, taken a byte of all of them at a time."""
        order = np.argsort(-np.minimum(sizes, LONG).astype(np.int16), kind="stable")
        at, size = starts[order], sizes[order]
        crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
        for step, reach in enumerate(np.searchsorted(-size, -np.arange(min(LONG, size[0]) if len(size) else 0)).tolist()):
            some = crc[:reach]
            crc[:reach] = CRC_TABLE[(some ^ self.bytes[at[:reach] + step]) & np.uint32(255)] ^ some >> np.uint32(8)
        found = np.empty(len(order), np.int64)
        found[order] = ~crc
        for k in np.flatnonzero(sizes > LONG).tolist():
            found[k] = zlib.crc32(self.line[starts[k] : starts[k] + sizes[k]])
        return found

    def equal(self, one: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the bytes from ``one`` and from ``other`` on are the same."""
        same = np.ones(len(one), bool)
        left = np.flatnonzero(one != other)
        for step in range(0, LONG, 8):
            differ = self.eights[one[left] + step] ^ self.eights[other[left] + step]
            unused = np.clip(8 * (step + 8 - sizes[left]), 0, 56).astype(np.uint64)
            same[left] = differ << unused == 0
            left = left[same[left] & (sizes[left] > step + 8)]
        for k in left.tolist():
            same[k] = self.line[one[k] : one[k] + sizes[k]] == self.line[other[k] : other[k] + sizes[k]]
        return same


class Grams:
    """Distinct n-grams of a stretch of words in an open-addressed table.

    ``bucket`` and ``count`` belong to the table's slots; ``slots`` names the
    slot of every occurrence. Keys are xxhash64 values, and the bytes decide
    whether two n-grams are equal.
    """

    def __init__(self, line: Line, starts: np.ndarray, sizes: np.ndarray, buckets: int):
        keys = line.hashes(starts, sizes)
        room = 1 << max(4, (2 * len(keys)).bit_length())
        owner = np.full(room, -1)
        self.slots = (keys & np.uint64(room - 1)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            at = self.slots[left]
            free = owner[at] < 0
            # Of several n-grams that want one free slot, one gets it.
            owner[at[free]] = left[free]
            other = owner[at]
            same = (keys[left] == keys[other]) & (sizes[left] == sizes[other])
            same[same] = line.equal(starts[left[same]], starts[other[same]], sizes[left[same]])
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & (room - 1)
        taken = np.flatnonzero(owner >= 0)
        first = owner[taken]
        self.bucket = np.zeros(room, np.int64)
        self.bucket[taken] = line.checksums(starts[first], sizes[first]) % buckets
        self.count = np.bincount(self.slots, minlength=room)


def grams(texts: list[str | None], buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, Grams]]:
    """The n-grams of whole texts, a stretch of words at a time, each with the number of its text."""
    lines = [(text or "").encode("utf-8").translate(NORMAL) for text in texts]
    raw = np.frombuffer(b" ".join([b"", *lines, b""]), np.uint8)
    solid = raw != 32
    # One space after each word, none elsewhere: n-grams are stretches of what is left.
    kept = solid.copy()
    kept[1:] |= solid[:-1]
    begins = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
    limits = np.cumsum([1] + [len(line) + 1 for line in lines])
    text_of = np.searchsorted(limits, begins, "right") - 1
    line = raw[kept].tobytes()
    ends = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
    for first in range(0, len(starts), WORDS_AT_ONCE):
        owners, froms, tos = [], [], []
        for more in range(LONGEST):
            last = np.arange(first + more, min(first + WORDS_AT_ONCE + more, len(starts)))
            last = last[text_of[last] == text_of[last - more]]
            owners.append(text_of[last])
            froms.append(starts[last - more])
            tos.append(ends[last])
        low, high = froms[0][0], max(to[-1] for to in tos if len(to))
        begins, sizes = np.concatenate(froms), np.concatenate(tos) - np.concatenate(froms)
        yield np.concatenate(owners), Grams(Line(line[low:high]), begins - low, sizes, buckets)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in parts of bounded size; a longer text is a part of its own."""
    for batch in batches:
        row_bytes = max(1, batch.nbytes // max(1, batch.num_rows))
        rows = max(1, min(TEXTS_AT_ONCE, BYTES_AT_ONCE // row_bytes))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. At most ``buckets`` rows reach the driver."""
    ship_task_code("agora.llm.resampling")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in _parts(batches):
            for _, found in grams(part.column(0).to_pylist(), buckets):
                np.add.at(total, found.bucket, found.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("string")).mapInArrow(run, "bucket bigint, n bigint")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much more common it is in the target, rounded down."""
    s_all, t_all = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(documents.tolist(), target.tolist())],
        np.int64,
    )


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``n_features`` (n-grams with repeats) and ``weight``, the sum of their gains."""
    ship_task_code("agora.llm.resampling")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            features, weight = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
            for owners, found in grams(part.column(1).to_pylist(), len(gain)):
                np.add.at(weight, owners, gain[found.bucket][found.slots])
                features += np.bincount(owners, minlength=part.num_rows)
            # Three features a word, without the three that would reach beyond the end.
            words = np.where(features < LONGEST, (features + 1) // 2, features // LONGEST + 1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(words), pa.array(features), pa.array(weight)],
                [id_col, "n_words", "n_features", "weight"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, n_words bigint, n_features bigint, weight bigint"
    )


def draw(weighed: DataFrame, id_col: str = "doc_id", share: int = SHARE, least: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Adds ``score``, the weight with noise, and ``rank`` for the ``share`` per cent of highest scores.

    Only documents with ``least`` words can be drawn; others and those not
    drawn have no rank. Equal scores go to the smaller id, a missing id last.
    Ranks come from one distributed sort: each part numbers its own rows, and
    the sizes of the parts before it are added.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    scored = weighed.select("*", (F.col("weight") + gumbel).cast("long").alias("score"), (F.col("n_words") >= least).alias("_fit"))
    order = [F.desc("_fit"), F.desc("score"), F.asc_nulls_last(id_col), F.asc("n_features")]
    # Stored, so that the places don't change between the two readings.
    placed = materialize(
        scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()),
        "ranked-documents",
    )
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("n"), F.count_if("_fit").alias("fit"))
    before, drawn, offsets = 0, 0, []
    for size in sizes.orderBy("_part").collect():  # one row per part of the sort
        offsets.append((size["_part"], before))
        before, drawn = before + size["n"], drawn + size["fit"]
    first = placed.sparkSession.createDataFrame(offsets, "_part long, _before long")
    rank = F.col("_before") + row + 1
    ranked = placed.withColumn("_part", part).join(F.broadcast(first), "_part")
    return ranked.withColumn("rank", F.when(rank <= share * drawn // 100, rank)).drop("_part", "_before", "_place", "_fit")


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: int = SHARE
) -> DataFrame:
    """Every document with ``n_words``, ``n_features``, ``weight``, ``score`` and, if it is drawn, ``rank``.

    Null and empty texts have no features and weigh 0. An empty target gives
    every bucket the same small count. Repeated rows are documents of their
    own. No documents give no rows.
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target))
    # Stored before it is sorted: a distributed sort reads its input twice.
    return draw(materialize(weigh(docs, gain, id_col, text_col), "weighed-documents"), id_col, share)
