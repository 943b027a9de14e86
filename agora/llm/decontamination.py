"""Finds passages of benchmark items in documents with Aho-Corasick automata.

Questions and answers are normalised to lower-case words; every run of
``width`` words, or the whole of a shorter item, becomes a pattern. A document
is normalised the same way and scanned. Matches are mapped back to word
numbers and to places in the original text.

A benchmark whose automaton would outgrow its share of memory is searched with
several, one after another, and each document's matches are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.shipping import ship_task_code
from agora.llm.shared import built, share

WIDTH = 10
MAX_AUTOMATON_BYTES = 256 << 20
OWNER_BYTES = 300  # of the item ids that a pattern keeps, at most
BYTES_AT_ONCE = 64 << 20  # of documents, for which each of several automata is built again
ROWS_PER_BATCH = 1000
# Lower-case letters and digits stay, as does everything beyond ASCII; the rest separates words.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def normalised(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(NORMAL).split(b" ")


def _joined(words: list[bytes]) -> str:
    """One character per byte, each word with a space before and after it."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _merged(runs: list[tuple[int, int]], more: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of both lists; those that touch or overlap become one."""
    if not runs or not more:
        return runs or more
    merged: list[tuple[int, int]] = []
    for first, end in sorted(runs + more):
        if merged and merged[-1][1] >= first:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


class Passages:
    """The windows of all items, in one automaton if ``most`` bytes can hold it (``whole``), else in several."""

    def __init__(self, items: list[tuple[str | None, str]], width: int = WIDTH, most: int = MAX_AUTOMATON_BYTES):
        self.items, self.width, self.most, self.whole = items, width, most, False
        next(self.load())

    def load(self) -> Iterator[None]:
        """Build one automaton after another; only the latest is kept, and ``scan`` uses it."""
        if self.whole:
            yield
            return
        self.automaton = ahocorasick.Automaton()
        windows, unmeasured, several = 0, 0, False
        for item, text in self.items:
            words = [word for word in normalised(text) if word]
            for k in range(max(1, len(words) - self.width + 1) if words else 0):
                if unmeasured > self.most >> 8:
                    unmeasured = 0
                    if self.automaton.get_stats()["total_size"] + OWNER_BYTES * windows > self.most:
                        several = True
                        self.automaton.make_automaton()
                        yield
                        self.automaton, windows = ahocorasick.Automaton(), 0
                window = words[k : k + self.width]
                pattern = _joined(window)
                known = self.automaton.get(pattern, None)
                if known is None:
                    known = (len(pattern), len(window), set())
                    self.automaton.add_word(pattern, known)
                if item is not None:
                    known[2].add(item)
                windows += 1
                unmeasured += len(pattern)
        self.automaton.make_automaton()
        self.whole = not several
        yield

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, runs of hit words (first, end), and the items found, by the automaton loaded last."""
        words = [word for word in normalised(text) if word]
        runs: list[tuple[int, int]] = []
        found: set[str] = set()
        if not words or not len(self.automaton):
            return len(words), runs, found
        line = _joined(words)
        at, word = 0, 0
        for end, (length, count, items) in self.automaton.iter(line):
            # Matches come by their end; the spaces before it number the words.
            word += line.count(" ", at, end)
            at = end
            found |= items
            first = word - count
            while runs and runs[-1][1] >= first:
                first = min(first, runs.pop()[0])
            runs.append((first, word))
        return len(words), runs, found

    @staticmethod
    def places(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Runs of words as code-point ranges of the original text."""
        if not runs:
            return []
        raw = text.encode("utf-8")
        starts, ends, at = [], [], 0
        for piece in raw.translate(NORMAL).split(b" "):
            if piece:
                starts.append(at)
                ends.append(at + len(piece))
            at += len(piece) + 1
        found, byte, point = [], 0, 0
        for edge in (edge for first, last in runs for edge in (starts[first], ends[last - 1])):
            point += len(raw[byte:edge].decode("utf-8"))
            byte = edge
            found.append(point)
        return list(zip(found[::2], found[1::2]))


def _groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[list[pa.RecordBatch]]:
    """Small batches in groups of ``least`` bytes or a little more; the last may have less."""
    group, size = [], 0
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_PER_BATCH):
            group.append(batch.slice(first, ROWS_PER_BATCH))
            size += group[-1].nbytes
            if size >= least:
                yield group
                group, size = [], 0
    if group:
        yield group


def find(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH
) -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit``, ``items`` (sorted ids) and ``places`` in the text.

    The benchmark's text is sent to all executors, which hold one automaton of
    ``MAX_AUTOMATON_BYTES`` at a time for each task. Null and empty texts have
    no words and no hits; an empty benchmark hits nothing; repeated rows and
    items change no result. Items without an id count as hits, but ``items``
    can't name them.
    """
    ship_task_code("agora.llm.decontamination", "agora.llm.shared")
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna(subset=["text"])
    questions = share(docs.sparkSession, [tuple(row) for row in items.collect()], width, MAX_AUTOMATON_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = built(questions, Passages)
        for group in _groups(batches, 0 if passages.whole else BYTES_AT_ONCE):
            hits = [[(0, [], set())] * part.num_rows for part in group]
            for _ in passages.load():
                for part, before in zip(group, hits):
                    for k, text in enumerate(part.column(1).to_pylist()):
                        count, runs, found = passages.scan(text)
                        before[k] = (count, _merged(before[k][1], runs), before[k][2] | found)
            for part, scanned in zip(group, hits):
                rows = [
                    (count, sum(b - a for a, b in runs), sorted(found),
                     passages.places(part.column(1)[k].as_py(), runs) if runs else [])
                    for k, (count, runs, found) in enumerate(scanned)
                ]
                count, hit, found, places = zip(*rows)
                spans = pa.array([[{"start": a, "end": b} for a, b in x] for x in places],
                                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(count, pa.int64()), pa.array(hit, pa.int64()),
                     pa.array(found, pa.list_(pa.string())), spans],
                    [id_col, "n_words", "n_hit", "items", "places"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, n_words bigint, n_hit bigint, items array<string>, "
             "places array<struct<start: bigint, end: bigint>>")
