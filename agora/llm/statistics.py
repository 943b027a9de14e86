"""Statistics of whole texts that quality models and rules are built on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.shipping import ship_task_code
from agora.llm import segments as sg

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_chars", "n_lines", "n_upper", "n_digits", "n_punctuation", "n_distinct_words", "n_short_words",
)
FEATURES = (
    "log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "line_length",
    "upper_share", "digit_share", "punctuation_share", "distinct_share", "short_word_share",
)


def _class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def count(chunk: sg.Chunk) -> np.ndarray:
    """One row of COUNTS for each text."""
    data = chunk.data
    words = sg.words(chunk)
    word_hash = sg.hashes(data, words)

    def total(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[chunk.offsets[1:]] - sums[chunk.offsets[:-1]]

    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    size = points[words.end] - points[words.start]

    lines = sg.lines(chunk)
    first_word = np.searchsorted(words.start, lines.start)
    spoken = np.append(words.start, len(data) + 1)[first_word] < lines.end
    said = sg.Segments(*(x[spoken] for x in lines))
    kept = np.unique(sg.tagged(said.text, sg.hashes(data, said)))
    n_lines = sg.per_text(chunk, said.text)
    distinct_lines = sg.per_text(chunk, (kept >> np.uint64(52)).astype(np.int64))

    first, rolled = sg.windows(words.text, word_hash, WINDOW)
    key = sg.tagged(words.text[first], rolled)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(word_hash) + WINDOW + 1, np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + WINDOW, -1)
    repeated = np.cumsum(cover)[: len(word_hash)] > 0

    distinct = np.unique(sg.tagged(words.text, word_hash))
    return np.stack([
        sg.per_text(chunk, words.text),
        sg.per_text(chunk, words.text, size),
        total(_class(SYMBOLS)[data]),
        n_lines - distinct_lines,
        sg.per_text(chunk, words.text, repeated),
        total((data & 0xC0) != 0x80),
        n_lines,
        total((data >= 65) & (data <= 90)),
        total((data >= 48) & (data <= 57)),
        total(_class(b"!?.,;:-\"'()")[data]),
        sg.per_text(chunk, (distinct >> np.uint64(52)).astype(np.int64)),
        sg.per_text(chunk, words.text, size <= 2),
    ], axis=1)


def features(counts: np.ndarray) -> np.ndarray:
    """FEATURES of each row of COUNTS; all finite, also for empty texts."""
    c = dict(zip(COUNTS, counts.astype(np.float64).T))
    some_words, some_chars, some_lines = (np.maximum(c[k], 1) for k in ("n_words", "n_chars", "n_lines"))
    return np.stack([
        np.log1p(c["n_words"]),
        np.log1p(c["word_chars"] / some_words),
        c["n_symbols"] / some_chars,
        c["n_dup_lines"] / some_lines,
        c["n_repeat_words"] / some_words,
        np.log1p(c["n_words"] / some_lines),
        c["n_upper"] / some_chars,
        c["n_digits"] / some_chars,
        c["n_punctuation"] / some_chars,
        c["n_distinct_words"] / some_words,
        c["n_short_words"] / some_words,
    ], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [count(chunk) for chunk in sg.chunks(batch.column(1))]
        table = np.concatenate(found) if found else np.zeros((0, len(COUNTS)), np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T.copy())], ["id", *COUNTS])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """COUNTS of every whole text, with the id as ``id``; one pass, no shuffle.

    A null text counts as empty (all zero). Repeated rows and null ids give
    one row each; other columns are not read.
    """
    ship_task_code("agora.llm.segments", "agora.llm.statistics")
    kind = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{name} bigint" for name in COUNTS)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        _measure, f"id {kind}, {columns}"
    )
