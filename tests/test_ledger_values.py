"""Columns of the fold's input become the same Python values however they are converted."""

import pyarrow as pa
import pytest

from agora.operators import ledger

BIG = 2**62 + 1  # not exact as a float


@pytest.mark.parametrize("kind, values", [
    (pa.int64(), [1, BIG, -BIG]),
    (pa.int64(), [None, BIG, -BIG, None]),
    (pa.int64(), [None, None]),
    (pa.int64(), []),
    (pa.int32(), [1, None]),
    (pa.bool_(), [True, False]),
    (pa.bool_(), [True, None, False]),
    (pa.string(), ["BID", None, ""]),
    (pa.large_string(), ["BID", None]),
])
def test_values_of_a_column(kind, values):
    for column in (pa.array(values, kind), pa.array([None, *values], kind).slice(1)):
        found = ledger.python_values(column)
        assert found == values
        assert [type(value) for value in found] == [type(value) for value in values]
