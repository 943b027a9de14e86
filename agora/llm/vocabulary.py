"""Token ids of many words, each different word looked up once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def as_list(values: pa.Array) -> list[bytes]:
    """As ``to_pylist``, which takes several times as long."""
    return values.to_numpy(zero_copy_only=False).tolist()


def gather(words: pa.Array, ids_of: Callable[[list[bytes]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``words`` in one array, and where those of each word begin; the end comes last.

    ``ids_of`` gets the different words and returns the ids of each, as the bytes of 32-bit integers.
    """
    coded = words.cast(pa.binary()).dictionary_encode()
    found = pa.array(ids_of(as_list(coded.dictionary)), pa.large_binary()).take(coded.indices)
    _, places, ids = found.buffers()
    ends = np.frombuffer(places, np.int64, len(found) + 1) // 4
    return np.frombuffer(ids or b"", np.uint32, ends[-1]), ends
