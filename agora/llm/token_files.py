"""Token ids in bit-packed binary files, for training jobs that read them at random.

Every id takes the fewest bits that hold the vocabulary. A file is::

    magic | packed blocks | document ids | id counts summed up | block offsets | trailer

A block packs ``BLOCK_IDS`` ids, so it starts on a whole byte and can be
unpacked alone with numpy; block offsets lead to any span of ids. The trailer
holds the sizes needed to find the other parts. Files follow the order of the
document ids, within and between files.

A task writes its file under a name of its own and reports it; only reported
files count. A task that runs again after a lost executor thus leaves no
wrong or repeated ids, at most an unused file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.functions.lineage import materialize
from agora.functions.shipping import ship_task_code
from agora.llm.shared import built, share
from agora.llm.vocabulary import as_list, gather

MAGIC = b"TOKBITS1"
TRAILER = "<IIQQQ"  # bits of an id, ids of a block, documents, ids, check sum of the index
BLOCK_IDS = 1 << 15
REMEMBERED = 700_000
TEXTS_AT_ONCE = 1000
MANIFEST = "number int, file string, documents bigint, ids bigint"


def _places(bits: int) -> Iterator[tuple[int, int, np.uint64, np.uint64 | None]]:
    """For each of 64 ids: its number, its first word, its place there, and what is left for the next word, if any."""
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        yield k, word, np.uint64(shift), np.uint64(64 - shift) if shift + bits > 64 else None


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, the lowest bit first; the last byte is filled with zeros."""
    columns = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    columns.ravel()[: len(ids)] = ids
    packed = np.zeros((len(columns), bits), "<u8")
    for k, word, shift, rest in _places(bits):
        packed[:, word] |= columns[:, k] << shift
        if rest is not None:
            packed[:, word + 1] |= columns[:, k] >> rest
    return packed.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    groups = -(-count // 64)
    words = np.frombuffer(packed.ljust(8 * groups * bits, b"\0"), "<u8").reshape(groups, bits)
    ids = np.empty((groups, 64), "<u4")
    mask = np.uint64((1 << bits) - 1)
    for k, word, shift, rest in _places(bits):
        value = words[:, word] >> shift
        if rest is not None:
            value |= words[:, word + 1] << rest
        ids[:, k] = value & mask
    return ids.ravel()[:count]


class WordEncoder:
    """Encodes UTF-8 texts with a tokenizer that drops white space, remembering the ids of words.

    No token spans white space, or a letter from A to Z and a full stop or
    comma after it, so the tokenizer sees each new word once. Tokenizers that
    join words are refused.
    """

    # Combining accents, whose order lower case could change, begin with one of the first two. The last could be a marker.
    KEEP_CASE = (b"\xcc", b"\xcd", b"<|")
    LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
    WORDS_AT_ONCE = 200
    MARK = "\x01"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[bytes, bytes] = {}
        if self._ids("Two words, a\tmark. ") != [x for word in ("two", "words", ",", "a", "mark", ".") for x in self._ids(word)]:
            raise ValueError("this tokenizer doesn't encode word by word in lower case")
        mark = self._ids(self.MARK)
        self.mark = mark[0] if len(mark) == 1 else None

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(pa.array(map(self._lowered, texts), pa.string()))
        ids, ends = gather(split.values, self._ids_of)
        return np.split(ids, ends[split.offsets.to_numpy()[1:-1]])

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of these different words."""
        found = list(map(self.words.get, words))
        if None in found:
            asked = {word for word, ids in zip(words, found) if ids is None}
            if len(self.words) + len(asked) > REMEMBERED:
                self.words, asked = {}, set(words)
            self._learn(asked)
            found = list(map(self.words.__getitem__, words))
        return found

    def _lowered(self, text: bytes) -> bytes:
        return text if any(sign in text for sign in self.KEEP_CASE) else text.translate(self.LOWER)

    def _learn(self, words: set[bytes]) -> None:
        ended = [word for word in words if word.endswith((b".", b",")) and word[-2:-1].isalpha()]
        whole = words.difference(ended).union([word[:-1] for word in ended], [b".", b","] if ended else [])
        new = [word.decode() for word in whole.difference(self.words)]
        apart = [word for word in new if self.mark is None or self.MARK in word]
        for word, found in zip(apart, self.tokenizer.encode_batch_fast(apart, add_special_tokens=False)):
            self.words[word.encode()] = np.array(found.ids, "<u4").tobytes()
        # Many words in one text, with marks between them, cost less than a text for each.
        together = new if not apart else [word for word in new if self.MARK not in word and self.mark is not None]
        groups = [together[k : k + self.WORDS_AT_ONCE] for k in range(0, len(together), self.WORDS_AT_ONCE)]
        lines = [f" {self.MARK} ".join([*group, ""]) for group in groups]
        found = [np.array(line.ids, "<u4") for line in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        if found:
            ids = np.concatenate(found)
            marks = ids == self.mark
            # Where the ids of each word end once the marks are gone.
            ends = np.flatnonzero(marks) - np.arange(len(together))
            places = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32))
            each = pa.Array.from_buffers(pa.binary(), len(together), [None, places, pa.py_buffer(ids[~marks])])
            self.words.update(zip((word.encode() for word in together), as_list(each)))
        for word in ended:
            self.words[word] = self.words[word[:-1]] + self.words[word[-1:]]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        fs.LocalFileSystem(), folder)


def write(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, add ``end_id``, and write the ids to ``folder`` in ascending order of ``id_col``.

    Returns the stored manifest: one row per file, in order. ``folder`` must
    be one that all executors share. A null text counts as empty: its document
    has the end id alone. Repeated rows are documents of their own, in the order of their texts; a null id
    comes first and is stored as the smallest long. An empty table gives no file.
    """
    ship_task_code("agora.llm.token_files", "agora.llm.shared", "agora.llm.vocabulary")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    bits = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id, 1).bit_length()
    vocabulary = share(docs.sparkSession, definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = built(vocabulary, WordEncoder)
        names, counts, waiting, offsets = [], [], [], [len(MAGIC)]
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        number = TaskContext.get().partitionId()
        name = f"tokens-{number:06d}-{uuid.uuid4().hex}.bin"
        out = None
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                if out is None:
                    out = system.open_output_stream(f"{root}/{name}")
                    out.write(MAGIC)
                names += part.column(0).to_pylist()
                for ids in encoder.encode([text or b"" for text in part.column(1).to_pylist()]):
                    counts.append(len(ids) + 1)
                    waiting += [ids, np.array([end_id], "<u4")]
                joined = np.concatenate(waiting)
                whole = len(joined) - len(joined) % BLOCK_IDS
                for at in range(0, whole, BLOCK_IDS):
                    offsets.append(offsets[-1] + out.write(pack(joined[at : at + BLOCK_IDS], bits)))
                waiting = [joined[whole:].copy()]
        if out is None:
            return
        if len(waiting[0]):
            offsets.append(offsets[-1] + out.write(pack(waiting[0], bits)))
        index = b"".join(np.array(x, "<i8").tobytes() for x in (names, np.cumsum(counts), offsets))
        out.write(index)
        out.write(struct.pack(TRAILER, bits, BLOCK_IDS, len(names), sum(counts), zlib.crc32(index)))
        out.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int32()), pa.array([name]), pa.array([len(names)]), pa.array([sum(counts)])],
            ["number", "file", "documents", "ids"],
        )

    ordered = (
        docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    return materialize(ordered.mapInArrow(run, MANIFEST), "token-manifest")


class TokenFile:
    """One file, opened for reading: its documents, and any span of its ids."""

    def __init__(self, folder: str, name: str):
        system, root = _open(folder)
        self.file = system.open_input_file(f"{root}/{name}")
        size = self.file.size()
        self.bits, self.block, documents, self.ids, check = struct.unpack(
            TRAILER,
            self.file.read_at(struct.calcsize(TRAILER), size - struct.calcsize(TRAILER)))
        blocks = -(-self.ids // self.block)
        length = 8 * (2 * documents + blocks + 1)
        index = self.file.read_at(length, size - struct.calcsize(TRAILER) - length)
        if zlib.crc32(index) != check:
            raise ValueError(f"{name} is damaged")
        self.names, self.ends, self.offsets = np.split(np.frombuffer(index, "<i8"), [documents, 2 * documents])

    def span(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive) of the file; reads the blocks that hold them."""
        if end <= start:
            return np.zeros(0, "<u4")
        first, last = start // self.block, (end - 1) // self.block
        found = []
        for k in range(first, last + 1):
            packed = self.file.read_at(int(self.offsets[k + 1] - self.offsets[k]), int(self.offsets[k]))
            found.append(unpack(packed, self.bits, min(self.block, self.ids - k * self.block)))
        return np.concatenate(found)[start - first * self.block : end - first * self.block]


def read(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Documents from the files of ``manifest``: id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the
    ids as little-endian unsigned 32-bit integers. One task reads each file,
    a few blocks at a time.
    """
    ship_task_code("agora.llm.token_files", "agora.llm.shared", "agora.llm.vocabulary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                begins = np.concatenate([[0], file.ends[:-1]])
                first = 0
                while first < len(begins):
                    last = max(first + 1, int(np.searchsorted(file.ends, begins[first] + 32 * file.block, "right")))
                    ids = file.span(int(begins[first]), int(file.ends[last - 1])).tobytes()
                    at = begins[first : last + 1] if last < len(begins) else np.append(begins[first:], file.ends[-1])
                    cut = pa.array(((at - at[0]) * 4).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(file.names[first:last]), pa.array(begins[first:last] + row["before"]),
                        pa.array(np.diff(at)),
                        pa.Array.from_buffers(pa.binary(), last - first, [None, cut.buffers()[1], pa.py_buffer(ids)]),
                    ], [id_col, "start", "n_tokens", "ids"])
                    first = last

    # One row per file: far fewer than documents.
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    located = manifest.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    spread = located.repartitionByRange(max(1, manifest.count()), "number")
    return spread.mapInArrow(run, f"`{id_col}` bigint, start bigint, n_tokens bigint, ids binary")
