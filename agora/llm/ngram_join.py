"""Finds documents whose sets of five-word shingles overlap by 80 % or more (Jaccard), exactly.

Whatever total order the shingles have, two such sets share one of the first
fifth of their shingles. Orders that put rare shingles first make that a
strong filter, and a candidate pair must pass it under two different orders
before the sets themselves are compared.

1. Count in how many texts each shingle occurs. The most common ones are sent
   to all executors; they only shape the orders, never the result.
2. Index the first shingles of every set under the first order. Equal sets
   count once. Shingles that a single set has are dropped at once.
3. Compare every set with one leading set for each shared shingle. This joins
   large groups of near copies with few comparisons.
4. Compare pairs that share an indexed shingle and still lie in different
   groups: first a share of them, then all that are left. No link between groups can be missing after that.

Pairs of the last step must also have sketches of their whole sets that differ
in few bits. Each comparison begins with the indexed shingles alone: linked sets
have many of them in common. Only the texts of pairs that pass are read again, for the
second order and the exact overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import materialize
from agora.functions.shipping import ship_task_code
from agora.llm import segments as sg
from agora.llm.batches import small_batches
from agora.llm.components import components

WIDTH = 5
COMMON = 3  # texts that hold a shingle, from which on it counts as common
MAX_COMMON = 2_000_000
FLUSH = 1 << 17
SKETCH = ("s0", "s1", "s2", "s3")  # 64 bits each
SHARES = (32, 4, 1)  # of the pairs between groups, one in so many; the last takes all
_TOKEN = np.uint64((1 << 52) - 1)


def _stored(from_texts: DataFrame, name: str) -> DataFrame:
    """A table made from texts in Python, which get there a few megabytes at a time."""
    with small_batches(from_texts.sparkSession):
        return materialize(from_texts, name)


def shingles(chunk: sg.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 52-bit hash of each distinct shingle, sorted; a text of one to four words is one shingle."""
    lower = chunk._replace(data=sg.LOWER[chunk.data])
    words = sg.words(lower)
    word_hash = sg.hashes(lower.data, words)
    first, rolled = sg.windows(words.text, word_hash, WIDTH)
    keys = [sg.tagged(words.text[first], rolled)]
    count = sg.per_text(lower, words.text)
    begin = np.cumsum(count) - count
    for size in range(1, WIDTH):
        short = np.flatnonzero(count == size)
        whole = np.full(len(short), size, np.uint64)
        for k in range(size):
            whole = sg.mixed(whole * np.uint64(31) + word_hash[begin[short] + k])
        keys.append(sg.tagged(short, whole))
    found = np.unique(np.concatenate(keys))
    return (found >> np.uint64(52)).astype(np.int64), found & _TOKEN


def _dealt(arrays: list[np.ndarray], tokens: np.ndarray, parts: int) -> tuple[np.ndarray, list[list[bytes]]]:
    """Cut arrays in the order of their sorted 52-bit tokens into parts; the parts' numbers and their bytes."""
    width = np.uint64(52 - (parts.bit_length() - 1))
    cut = np.searchsorted(tokens, np.arange(parts + 1, dtype=np.uint64) << width)
    some = np.flatnonzero(np.diff(cut))
    return some, [[x[cut[k] : cut[k + 1]].tobytes() for k in some] for x in arrays]


def _joined(batches: Iterator[pa.RecordBatch], **kinds: str) -> list[np.ndarray]:
    """All values of binary columns, as one array for each."""
    found = {name: [b""] for name in kinds}
    for batch in batches:
        for name, values in found.items():
            values += [x for x in batch.column(name).to_pylist() if x]
    return [np.frombuffer(b"".join(found[name]), kind) for name, kind in kinds.items()]


def common_shingles(docs: DataFrame, text_col: str, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles (their first 32 bits, sorted) that many texts hold, with the magnitude of their counts.

    At most ``MAX_COMMON``: where more reach the threshold, it doubles.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _gathered(batches, 0):
            tokens, counts = np.unique((tokens >> np.uint64(20)).astype("<u4"), return_counts=True)
            some, blobs = _dealt([tokens, counts.astype("<u4")], tokens.astype(np.uint64) << np.uint64(20), parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), *(pa.array(x, pa.binary()) for x in blobs)], ["part", "tokens", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = _joined(batches, tokens="<u4", counts="<u4")
        tokens, where = np.unique(tokens, return_inverse=True)
        sums = np.bincount(where, counts, len(tokens))
        often = sums >= COMMON
        level = np.minimum(np.log2(sums[often] / COMMON).astype(np.int32) + 1, 31)
        yield pa.RecordBatch.from_arrays([pa.array(tokens[often].astype(np.int64)), pa.array(level)], ["token", "level"])

    counted = docs.select(text_col).mapInArrow(count, "part int, tokens binary, counts binary")
    often = _stored(counted.repartition("part").mapInArrow(total, "token bigint, level int"), "common-shingles")
    sizes = dict(often.groupBy("level").count().collect())
    least = min((k for k in sizes if sum(n for j, n in sizes.items() if j >= k) <= MAX_COMMON), default=99)
    chosen = often.filter(F.col("level") >= least).orderBy("token").toArrow()
    return (chosen.column("token").to_numpy().astype("<u4"), chosen.column("level").to_numpy().astype(np.uint8))


def _gathered(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[np.ndarray]:
    """Shingles of many texts at a time."""
    waiting, size = [], 0
    for batch in batches:
        for chunk in sg.chunks(batch.column(column)):
            waiting.append(shingles(chunk)[1])
            size += len(waiting[-1])
            if size >= FLUSH:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


class Orders:
    """Total orders of shingles that put common ones last."""

    def __init__(self, common: np.ndarray, level: np.ndarray):
        self.common, self.level = np.append(common, np.uint32(2**32 - 1)), np.append(level, np.uint8(0))

    def levels(self, tokens: np.ndarray) -> np.ndarray:
        short = (tokens >> np.uint64(20)).astype("<u4")
        at = np.searchsorted(self.common[:-1], short)
        return np.where(self.common[at] == short, self.level[at], np.uint8(0)).astype(np.uint64)

    def sort(self, text: np.ndarray, tokens: np.ndarray, order: int) -> np.ndarray:
        """Positions by text and then by rank; ``text`` counts from 0 to 4095."""
        ranked = sg.mixed(tokens + np.uint64(order)) >> np.uint64(12) if order else tokens
        key = (text.astype(np.uint64) << np.uint64(52)) | (self.levels(tokens) << np.uint64(47)) | (ranked >> np.uint64(5))
        return np.argsort(key, kind="stable")


def _set_ids(text: np.ndarray, tokens: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name of each text's set of shingles."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sg.mixed(tokens))])
    end = np.cumsum(np.bincount(text, minlength=size))
    return sg.mixed(sums[end] - sums[np.concatenate([[0], end[:-1]])]).view(np.int64)


def _sketches(text: np.ndarray, tokens: np.ndarray, size: int) -> np.ndarray:
    """For each text 256 bits, each telling whether an odd number of its shingles fall on it.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    bits = 64 * len(SKETCH)
    falls = np.bincount(text * bits + (tokens % np.uint64(bits)).astype(np.int64), minlength=size * bits)
    return np.packbits((falls & 1).astype(np.uint8).reshape(size, bits), axis=1)


def index(docs: DataFrame, orders: Orders, id_col: str, text_col: str, parts: int) -> DataFrame:
    """Rows of two kinds: id, set, size and sketch of every text; and set, size, ``token`` and its ``place`` of shared first shingles."""
    kind = docs.schema[id_col].dataType.simpleString()
    arrow_kind = docs.select(id_col).limit(0).toArrow().schema.field(0).type

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for chunk in sg.chunks(batch.column(1)):
                text, tokens = shingles(chunk)
                count = np.bincount(text, minlength=chunk.size)
                sets = _set_ids(text, tokens, chunk.size)
                yield rows(batch.column(0).slice(chunk.first, chunk.size), sets, count, _sketches(text, tokens, chunk.size))
                order = orders.sort(text, tokens, 0)
                begin = np.cumsum(count) - count
                place = np.arange(len(order)) - begin[text]
                early = place <= count[text] // 5
                chosen = order[early]
                waiting.append((tokens[chosen], sets[text[chosen]], count[text[chosen]], place[early]))
                size += len(chosen)
                if size >= FLUSH:
                    yield from postings(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
        if waiting:
            yield from postings(*map(np.concatenate, zip(*waiting)))

    def rows(ids: pa.Array, sets: np.ndarray, count: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(ids), pa.binary())
        part = pa.array((sets & (parts - 1)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [part, ids, pa.array(sets), pa.array(count.astype(np.int64)), pa.array([x.tobytes() for x in sketches], pa.binary()),
             none, none, none, pa.nulls(len(ids), pa.bool_())],
            names)

    def postings(tokens: np.ndarray, sets: np.ndarray, count: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
        often = orders.levels(tokens) > 0
        for common in (False, True):
            chosen = np.flatnonzero(often == common)
            chosen = chosen[np.argsort(tokens[chosen])]
            columns = [tokens[chosen], sets[chosen], count[chosen].astype("<u4"), place[chosen].astype("<u4")]
            some, blobs = _dealt(columns, tokens[chosen], parts)
            none = len(some)
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), pa.nulls(none, arrow_kind), pa.nulls(none, pa.int64()),
                 pa.nulls(none, pa.int64()), *(pa.array(x, pa.binary()) for x in blobs), pa.array([common] * none, pa.bool_())],
                names)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pass on texts and common shingles; of the rare ones, those that several sets have."""
        rare = []
        for batch in batches:
            common = batch.column("common")
            texts = batch.filter(common.is_null())
            sketches = np.frombuffer(b"".join(texts.column("tokens").to_pylist()), "<i8").reshape(-1, len(SKETCH))
            none = pa.nulls(len(texts), pa.int64())
            yield out(*(texts.column(name) for name in (id_col, "set", "size")), none, none, *map(pa.array, sketches.T))
            yield found(*_joined([batch.filter(pc.fill_null(common, False))], **blob_kinds))
            rare.append(batch.filter(pc.fill_null(pc.invert(common), False)).select(list(blob_kinds)))
        tokens, sets, count, place = _joined(rare, **blob_kinds)
        order = np.lexsort((sets, tokens))
        tokens, sets, count, place = tokens[order], sets[order], count[order], place[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])
        tokens, sets, count, place = tokens[new], sets[new], count[new], place[new]
        same = tokens[1:] == tokens[:-1]
        several = np.append(same, False) | np.append(False, same) if len(tokens) else new[new]
        yield found(tokens[several], sets[several], count[several], place[several])

    def found(tokens: np.ndarray, sets: np.ndarray, count: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        return out(pa.nulls(len(tokens), arrow_kind), pa.array(sets), pa.array(count.astype(np.int64)),
                   pa.array(tokens.astype(np.int64)), pa.array(place.astype(np.int64)))

    def out(ids: pa.Array, sets: pa.Array, size: pa.Array, token: pa.Array, place: pa.Array, *sketch: pa.Array) -> pa.RecordBatch:
        sketch = sketch or (pa.nulls(len(ids), pa.int64()),) * len(SKETCH)
        return pa.RecordBatch.from_arrays(
            [ids, sets, size, token, place, *sketch], [id_col, "set", "size", "token", "place", *SKETCH])

    blob_kinds = {"tokens": "<u8", "sets": "<i8", "sizes": "<u4", "places": "<u4"}
    names = ["part", id_col, "set", "size", *blob_kinds, "common"]
    return (
        docs.select(id_col, text_col)
        .mapInArrow(first_shingles, f"part int, `{id_col}` {kind}, `set` bigint, size bigint, tokens binary, sets binary, "
                                    "sizes binary, places binary, common boolean")
        .repartition("part")
        .mapInArrow(shared, f"`{id_col}` {kind}, `set` bigint, size bigint, token bigint, place bigint, "
                            + ", ".join(f"{name} bigint" for name in SKETCH))
    )


def _whole_sets(docs: DataFrame, orders: Orders, text_col: str) -> DataFrame:
    """``set``, and its shingles in the second order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in sg.chunks(batch.column(0)):
                text, tokens = shingles(chunk)
                sets = _set_ids(text, tokens, chunk.size)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=chunk.size))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(tokens[orders.sort(text, tokens, 1)].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(sets), lists], ["set", "tokens"])

    return docs.select(text_col).mapInArrow(run, "`set` bigint, tokens array<bigint>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that pass the second order's filter and overlap by ``percent``."""
    first = F.slice("tokens", F.lit(1), F.floor(F.size("tokens") / 5).cast("int") + 1)
    for shown in (first, F.col("tokens")):
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("set").alias(side), shown.alias(f"_{side}")), side)
        both = F.size(F.array_intersect("_a", "_b"))
        alike = 100 * both >= percent * (F.size("_a") + F.size("_b") - both)
        pairs = pairs.filter(F.arrays_overlap("_a", "_b") if shown is first else alike).select("a", "b")
    return pairs.distinct()


def _early(indexed: DataFrame) -> DataFrame:
    """Each set's size and those of its first shingles that other sets have too."""
    rows = indexed.filter(F.col("token").isNotNull())
    return rows.groupBy("set").agg(F.first("size").alias("size"), F.collect_set("token").alias("tokens"))


def _share_enough(pairs: DataFrame, early: DataFrame) -> DataFrame:
    """Pairs with as many first shingles in common as an overlap of 80 % implies.

    Of two sets, take the one whose first shingles end earlier in the order. All
    of them that the other set has are among the other's first ones too, so the
    rest are shingles that the other set lacks, and these are few.
    """
    for side in "ab":
        pairs = pairs.join(early.select(F.col("set").alias(side), F.struct("size", "tokens").alias(f"_{side}")), side)
    later = "greatest(_a.size - _a.size div 5, _b.size - _b.size div 5) - 1"
    overlap = f"size(array_intersect(_a.tokens, _b.tokens)) + {later}"
    return pairs.filter(f"9 * ({overlap}) >= 4 * (_a.size + _b.size)").select("a", "b")


def _texts_of(pairs: DataFrame, docs: DataFrame, holders: DataFrame, id_col: str) -> DataFrame:
    """One text for each set in ``pairs``. Their ids are stored first, so that Spark knows how many there are."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    chosen = materialize(nodes.join(holders, "set").select("_id").distinct(), "set-holders")
    texts = docs.join(chosen, F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")
    return texts.withColumn("_text", F.xxhash64("text")).dropDuplicates([id_col, "_text"])


def _may_link(x: str, y: str) -> str:
    """Whether the sizes allow an overlap of 80 %, and so do the shingles before the shared one, which differ.

    For the first shared shingle of a pair, none before it is in the other set,
    and linked sets differ in a ninth of their shingles at most.
    """
    return (f"5 * {x}.size >= 4 * {y}.size and 5 * {y}.size >= 4 * {x}.size "
            f"and 9 * ({x}.place + {y}.place) <= {x}.size + {y}.size")


def _differ_little(x: str, y: str) -> str:
    """Whether the sketches allow an overlap of 80 %: linked sets differ in a ninth of their summed sizes at most."""
    return f"9 * ({' + '.join(f'bit_count({x}.{name} ^ {y}.{name})' for name in SKETCH)}) <= {x}.size + {y}.size"


def _with_partners(shared: DataFrame) -> DataFrame:
    """Drop rows that ``_may_link`` lets pair with no other row of their shingle."""
    slack = F.col("size") - 9 * F.col("place")
    most = shared.groupBy("token").agg(F.max(slack).alias("most"))
    able = shared.join(most, "token").filter(slack + F.col("most") >= 0).drop("most")
    several = able.groupBy("token").agg(F.count("*").alias("several")).filter("several > 1")
    return able.join(several.select("token"), "token")


def _between(shared: DataFrame, part_of: DataFrame) -> DataFrame:
    """All pairs of sets that share an indexed shingle, fit in size, and lie in different components."""
    placed = shared.join(part_of.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    most = placed.groupBy("token", "component").count().groupBy("token").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("several"))
    mixed = placed.join(most.filter("several > 1"), "token")
    # One side leaves out the largest component, so that its rows never meet each other.
    return (
        mixed.filter("component != largest").alias("x")
        .join(mixed.alias("y"), "token")
        .filter("x.component != y.component and (y.component = y.largest or x.`set` < y.`set`)")
        .filter(_may_link("x", "y"))
        .filter(_differ_little("x", "y"))
        .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"))
        .distinct()
    )


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that links of 80 % overlap lead to.
    Letters A to Z count as lower case; equal texts and texts with equal sets
    are linked. Rows without words are linked with nothing and keep their own
    id; so do null ids, which never become the id of others. Rows with
    repeated ids stay, each judged by its own text.
    """
    ship_task_code("agora.llm.segments", "agora.llm.ngram_join")
    docs = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 1 << max(6, (4 * partitions - 1).bit_length())
    orders = Orders(*common_shingles(docs, "text", parts))
    indexed = _stored(index(docs, orders, id_col, "text", parts), "shingle-index")
    texts = indexed.filter(F.col("token").isNull())
    shared = indexed.filter(F.col("token").isNotNull()).select("token", "set", "size", "place").distinct()
    sketches = texts.filter("size > 0").groupBy("set").agg(*[F.first(name).alias(name) for name in SKETCH])
    shared = materialize(_with_partners(shared).join(sketches, "set"), "shared-shingles")

    holders = texts.groupBy("set").agg(F.min(id_col).alias("_id"))
    early = materialize(_early(indexed), "early-shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        close = materialize(_share_enough(pairs, early), "close-pairs")
        return _links(close, _stored(_whole_sets(_texts_of(close, docs, holders, id_col), orders, "text"), "shingle-sets"), 80)

    # The text that others were copied from has the fewest shingles of its own: it leads its copies.
    holding = shared.groupBy("token").agg(F.count("*").alias("holders"))
    central = shared.join(holding, "token").groupBy("set").agg(F.avg("holders").alias("central"))
    leading = shared.join(central, "set").groupBy("token").agg(
        F.max(F.struct("central", "set", "size", "place")).alias("lead"))
    led = shared.alias("own").join(leading, "token").filter("own.`set` != lead.`set`").filter(_may_link("own", "lead"))
    first_pairs = led.select(F.col("lead.set").alias("a"), F.col("set").alias("b")).distinct()
    part_of = components(materialize(linked(first_pairs), "shingle-links"))

    # A share of the pairs joins most of what belongs together; in the end, all pairs between what is left follow.
    for share in SHARES:
        pairs = _between(shared, part_of).filter(F.pmod(F.xxhash64("a", "b"), F.lit(share)) == 0)
        links = materialize(linked(pairs), "shingle-links")
        if not links.isEmpty():
            # The groups so far stand for the links that made them.
            part_of = components(part_of.union(links))
    joined = texts.join(part_of.withColumnRenamed("node", "set"), "set", "left")
    joined = joined.withColumn("component", F.when(F.col("size") > 0, F.coalesce("component", "set")))
    least = joined.filter("component is not null").groupBy("component").agg(F.min(id_col).alias("_least"))
    own = F.when(F.col(id_col).isNotNull(), F.coalesce("_least", id_col))
    return joined.join(least, "component", "left").select(
        id_col, F.col("size").alias("n_shingles"), own.alias("component_id"))
