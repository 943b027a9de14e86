"""SentencePiece BPE encoding through a table of last tokens, and decoding.

Every prefix of a text has exactly one last token in its BPE encoding. An
Aho-Corasick automaton lists the pieces that end at a position; the one that
fits the last token of the prefix before it is the last token there. The ids
are then read off backwards. No merge queue is kept, so the work grows with
the length of the text alone.

Two pieces fit when encoding their joined text gives these two pieces again,
which their merge histories decide.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from agora.functions.shipping import ship_task_code
from agora.llm.shared import built, share
from agora.llm.vocabulary import gather

SPACE = "\u2581"
LETTER = "[A-Za-z\u00c0-\u024f]"
NORMAL, BYTE = 1, 6
BPE = 2
ROWS_PER_BATCH = 1000
REMEMBERED = 700_000


class PieceEncoder:
    """Encodes as the sentencepiece library does with the same BPE model.

    Takes models without a character map whose unknown characters fall back to
    bytes. Encodings of words are remembered, up to a fixed number.
    """

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        if (trainer.model_type != BPE or not trainer.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or trainer.treat_whitespace_as_suffix):
            raise ValueError("only BPE models with byte fallback and plain white space are supported")
        self.text = [p.piece for p in proto.pieces]
        self.size = [len(t) for t in self.text]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        normal = [i for i, p in enumerate(proto.pieces) if p.type == NORMAL]
        self.time = {self.text[i]: -proto.pieces[i].score for i in normal}
        self.known = {self.text[i] for i in normal if self.size[i] == 1}
        self.automaton = ahocorasick.Automaton()
        # How a piece came about, at its left and right edge: (time, text), the last merge first.
        self.left, self.right = {}, {}
        for i in sorted(normal, key=lambda i: self.size[i]):
            text = self.text[i]
            halves = self._halves(text)
            if halves is None:
                continue
            self.left[text] = [(self.time[text], text), *(self.left[halves[0]] if halves else [])]
            self.right[text] = [(self.time[text], text), *(self.right[halves[1]] if halves else [])]
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.chunk = self._chunk_pattern(normal)
        self.fitting: dict[int, bool] = {}
        self.words = _Remembered(self._encode_chunk)

    def _halves(self, text: str) -> tuple[str, ...] | None:
        """The two pieces merged last to form ``text``; () for one character, None if merging never gives it."""
        parts = list(text)
        while len(parts) > 2:
            times = [self.time.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            k = int(np.argmin(times))
            if times[k] == np.inf:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return tuple(parts) if len(parts) == 2 else ()

    def _chunk_pattern(self, normal: list[int]) -> re.Pattern:
        """Cuts text where no piece reaches across: before spaces, around line feeds, between words and marks."""
        pairs = {pair for i in normal for pair in zip(self.text[i], self.text[i][1:])}
        if "\n" in self.known or any(a != SPACE == b for a, b in pairs):
            raise ValueError("pieces with inner spaces or line feeds are not supported")
        marks = {"\n", *string.punctuation} - {b for a, b in pairs if re.match(LETTER, a)}
        ends = "".join(map(re.escape, sorted(marks)))
        return re.compile(f"{SPACE}*{LETTER}+(?=[{ends}])|\n+|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")

    def _fit(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart: no merge across their border comes before those on either side."""
        ends, begins = self.right[self.text[a]], self.left[self.text[b]]
        i, j = len(ends) - 1, len(begins) - 1
        while True:
            next_end = ends[i - 1][0] if i else np.inf
            next_begin = begins[j - 1][0] if j else np.inf
            across = self.time.get(ends[i][1] + begins[j][1])
            if across is not None and across < next_end and across <= next_begin:
                return False
            if not i and not j:
                return True
            if next_end <= next_begin:
                i -= 1
            else:
                j -= 1

    def _encode_known(self, text: str) -> list[int]:
        last = [-1] * (len(text) + 1)
        size, fitting = self.size, self.fitting
        for end, piece in self.automaton.iter(text):
            if last[end + 1] >= 0:
                continue
            start = end + 1 - size[piece]
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 32 | piece
                fits = fitting.get(pair)
                if fits is None:
                    if len(fitting) >= REMEMBERED:
                        fitting.clear()
                    fits = fitting[pair] = self._fit(before, piece)
                if not fits:
                    continue
            last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= size[last[at]]
        ids.reverse()
        return ids

    def _encode_chunk(self, text: str) -> list[int]:
        if self.known.issuperset(text):
            return self._encode_known(text)
        ids, known = [], ""
        for c in text:
            if c in self.known:
                known += c
                continue
            ids += self._encode_known(known) + [self.bytes[b] for b in c.encode("utf-8")]
            known = ""
        return ids + self._encode_known(known)

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where those of each text begin; the end comes last."""
        # All that stands for a space is one here, so no run of spaces is cut.
        marked = [b" " + text.replace(SPACE, " ").encode("utf-8") if text else b"" for text in texts]
        begins = np.cumsum([0, *map(len, marked)])
        data = np.frombuffer(b"".join(marked), np.uint8)
        space, feed = data == ord(" "), data == ord("\n")
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = (space[1:] & ~space[:-1]) | (feed[1:] != feed[:-1])
        cut[begins] = True
        places = np.flatnonzero(cut).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
        ids, ends = gather(words, self._ids_of)
        return ids.view(np.int32), ends[np.searchsorted(places, begins)]

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        ids = self.words.__getitem__
        return [b"".join(map(ids, self.chunk.findall(word.decode().replace(" ", SPACE)))) for word in words]


class _Remembered(dict):
    """Ids of recent short chunks, as the bytes of 32-bit integers."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        found = array("i", self.encode(chunk)).tobytes()
        if len(chunk) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = found
        return found


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array<int>) of every whole text, without begin or end ids.

    A null text counts as empty and has no ids. Repeated rows are encoded each;
    other columns are not read.
    """
    ship_task_code("agora.llm.piece_encoding", "agora.llm.shared", "agora.llm.vocabulary")
    with open(model_path, "rb") as file:
        model = share(docs.sparkSession, file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = built(model, PieceEncoder)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(first, ROWS_PER_BATCH)
                found, begins = encoder.encode_all([text or "" for text in part.column(1).to_pylist()])
                ids = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(found))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``ids`` and the ``text`` that the ids stand for; null ids give an empty text."""
    with open(model_path, "rb") as file:
        model = share(encoded.sparkSession, file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = built(model, _processor)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(first, ROWS_PER_BATCH)
                texts = [processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids) else "" for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [id_col, "ids", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, text string")
