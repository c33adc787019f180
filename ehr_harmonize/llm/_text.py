"""Words, lines and their hashes for whole text columns, computed on the UTF-8 bytes.

The separators that matter here are ASCII, and no byte of a longer UTF-8 character is ASCII, so a
text can be cut at them without decoding it. Everything works on whole arrays of bytes; memory
stays bounded because :func:`pieces` cuts a batch into groups of rows of about a megabyte of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_table(members: bytes) -> np.ndarray:
    """A lookup from byte value to whether it is one of ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_table(SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def plain_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator that passes its input's columns on also take names with dots in them.

    Spark reads a dot as access to a field, so such columns have other names while the operator runs.
    """
    @wraps(operator)
    def run(documents: DataFrame, *args, **kwargs) -> DataFrame:
        inner = {name: f"_dotted_{i}" for i, name in enumerate(documents.columns) if "." in name}
        if not inner:
            return operator(documents, *args, **kwargs)
        outer = {name: dotted for dotted, name in inner.items()}
        out = operator(documents.toDF(*(inner.get(n, n) for n in documents.columns)), *args, **kwargs)
        return out.toDF(*(outer.get(n, n) for n in out.columns))

    return run


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2**64."""
    if len(_powers[base]) <= n:
        steps = np.full(max(n, 1 << 21) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][: n + 1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a NULL is an empty text."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(
            column.type) else b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset: column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]: at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str,
           size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``size`` bytes of ``column``, one row at least."""
    for batch in batches:
        _, at = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(at, at[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number per row of the unbroken runs of ``inside`` that stay in one row."""
    border = np.zeros(len(inside) + 1, bool)
    border[offsets] = True
    border[1:-1] |= inside[1:] != inside[:-1]
    border[[0, -1]] = True
    starts = np.flatnonzero(inside & border[:-1])
    ends = np.flatnonzero(inside & border[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each range ``[start, end)`` of a sequence of 64-bit values.

    Equal sequences have equal hashes wherever they lie. The cost does not depend on how far the
    ranges overlap, since each is a difference of two running sums.
    """
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(_BASE, n)[:n], out=total[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((total[ends] - total[starts]) * _power(_INVERSE, n)[starts] + lengths)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the space-separated words, and the offsets of each row's words among them."""
    starts, ends, counts = spans(~IS_SPACE[data], offsets)
    return range_hashes(BYTE_CODES[data], starts, ends), np.concatenate([[0], np.cumsum(counts)])


def windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions of all ``width`` consecutive items in one row, and the row of each."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - before[rows] + offsets[rows], rows
