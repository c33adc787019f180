"""Documents that hold benchmark passages, found with the q-gram lemma.

If a document holds a passage of ``m`` characters with at most ``k`` edits, the two share at least
``m + 1 - q * (k + 1)`` substrings of ``q`` characters, all on neighbouring diagonals (position in
the document minus position in the passage). Shared q-grams are counted in bands of diagonals that
overlap by half, bands below the bound are ruled out, and the rest is aligned within its band.

Positions are counted by blocks as wide as half a band, so a q-gram that repeats often in both texts
costs one entry for each pair of blocks and not one for each pair of places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ehr_harmonize.llm import _text
from ehr_harmonize.session import store

Q = 12
# Benchmark text that one pass over the documents can look for, in bytes.
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22
# Cells that bands aligned together may have in a row, and pairs of blocks counted together.
_CELLS = 1 << 20
_OUTSIDE = 256
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_FOUND = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("edits", T.IntegerType())]))


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of white space as one blank; the new offsets; each byte's origin."""
    space = _text.IS_SPACE[data]
    kept = np.ones(len(data), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    if len(data):
        kept[offsets[:-1][offsets[:-1] < len(data)]] = True
    origin = np.flatnonzero(kept)
    out = data[origin]
    out[space[origin]] = 32
    return out, np.searchsorted(origin, offsets), origin


def _qgrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, rows = _text.windows(offsets, Q)
    return _text.range_hashes(_text.BYTE_CODES[data], starts, starts + Q), starts, rows


def banded_distances(passage: np.ndarray, text: np.ndarray, lows: np.ndarray, width: int,
                     limit: int) -> np.ndarray:
    """For each band of diagonals ``[low, low + width)``, the fewest edits that turn ``passage`` into a part of ``text``.

    Only alignments within the band count. Where there is none with up to ``limit`` edits, the result is
    some number above it.
    """
    found = np.full(len(lows), limit + 1, np.int64)
    alive = np.arange(len(lows))
    steps = np.arange(width, dtype=np.int32)
    row = np.zeros((len(lows), width), np.int32)
    around = np.full(len(passage) + width, _OUTSIDE, np.int16)
    regions = sliding_window_view(np.concatenate([around, text, around]), width)
    for i, c in enumerate(passage):
        best = row + (regions[lows[alive] + len(around) + i] != c)
        np.minimum(best[:, :-1], row[:, 1:] + 1, out=best[:, :-1])
        best -= steps
        row = np.minimum.accumulate(best, axis=1, out=best)
        row += steps
        near = row.min(axis=1) <= limit
        if not near.all():
            alive, row = alive[near], row[near]
            if not len(alive):
                return found
    found[alive] = row.min(axis=1)
    return found


@dataclass(frozen=True)
class _Grams:
    """How often each q-gram starts in each block of ``1 << shift`` places of the items that have this shift."""

    shift: int
    hashes: np.ndarray
    items: np.ndarray
    blocks: np.ndarray
    counts: np.ndarray


def _counted(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct rows, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = tuple(c[order] for c in columns)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    return (*(c[first] for c in columns), np.diff(np.append(first, len(order))))


@dataclass(frozen=True)
class Passages:
    """Benchmark items of one block, prepared for lookup."""

    ids: list[int | None]
    texts: list[np.ndarray]
    budgets: np.ndarray
    bounds: np.ndarray
    shifts: np.ndarray
    grams: list[_Grams]
    filter: np.ndarray
    short: dict[int, dict[bytes, list[int]]]

    @classmethod
    def build(cls, ids: list[int | None], texts: list[str], edit_rate: float) -> Passages:
        column = pa.array([t.strip() for t in texts], pa.large_string())
        data, offsets, _ = plain(*_text.utf8(pc.utf8_lower(column)))
        hashes, starts, items = _qgrams(data, offsets)
        sizes = np.diff(offsets)
        # The lemma needs a positive bound, so short items may have fewer edits.
        budgets = np.maximum(np.minimum((edit_rate * sizes).astype(np.int64), sizes // Q - 1), 0)
        shifts = np.ceil(np.log2(budgets + 1)).astype(np.int64)
        places, grams = starts - offsets[items], []
        for shift in np.unique(shifts[items]).tolist():
            own = shifts[items] == shift
            grams.append(_Grams(shift, *_counted(hashes[own], items[own], places[own] >> shift)))
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        passages = [data[a:b] for a, b in zip(offsets, offsets[1:])]
        short: dict[int, dict[bytes, list[int]]] = {}
        for i in np.flatnonzero((sizes > 0) & (sizes < Q)).tolist():
            short.setdefault(int(sizes[i]), {}).setdefault(passages[i].tobytes(), []).append(i)
        return cls(ids, passages, budgets, np.maximum(sizes + 1 - Q * (budgets + 1), 1), shifts, grams,
                   known, short)

    def find(self, column: pa.Array) -> list[list[tuple[int | None, int, int]]]:
        """For each text the items found in it: id, first character, number of edits."""
        raw, raw_offsets = _text.utf8(pc.utf8_lower(column))
        data, offsets, origin = plain(raw, raw_offsets)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
        for r, i, bands in self._likely(data, offsets):
            match = self._align(i, data[offsets[r]: offsets[r + 1]], bands)
            if match:
                found[r].append((i, *match))
        for r, i, at in self._whole_words(data, offsets):
            found[r].append((i, at, 0))

        def start(r: int, at: int) -> int:
            begin = raw[raw_offsets[r]: origin[offsets[r] + at]]
            return int(np.count_nonzero((begin & 0xC0) != 0x80))

        return [self._best([(i, start(r, at), edits) for i, at, edits in f]) for r, f in enumerate(found)]

    def _likely(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Rows and items that share enough q-grams, with the numbers of the bands in which they do."""
        hashes, starts, rows = _qgrams(data, offsets)
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        hashes, rows = hashes[maybe], rows[maybe]
        places = starts[maybe] - offsets[rows]
        for known in self.grams:
            gram, row, block, count = _counted(hashes, rows, places >> known.shift)
            low = np.searchsorted(known.hashes, gram, "left")
            many = np.searchsorted(known.hashes, gram, "right") - low
            sums: list[tuple[np.ndarray, ...]] = []
            first, ends = 0, np.cumsum(many)
            while first < len(many):
                last = max(int(np.searchsorted(ends, ends[first] - many[first] + _CELLS, "right")), first + 1)
                n = many[first:last]
                hit = np.repeat(np.arange(first, last), n)
                entry = np.arange(len(hit)) - np.repeat(np.cumsum(n) - n, n) + low[hit]
                shared = np.minimum(count[hit], known.counts[entry])
                # Diagonals of a band lie up to one block below or above the difference of the blocks.
                apart = block[hit] - known.blocks[entry]
                sums.append(self._summed(np.tile(row[hit], 3), np.tile(known.items[entry], 3),
                                         np.concatenate([apart, apart - 1, apart - 2]), np.tile(shared, 3)))
                first = last
            if not sums:
                continue
            row, item, band, shared = self._summed(*(np.concatenate(c) for c in zip(*sums)))
            enough = shared >= self.bounds[item]
            row, item, band = row[enough], item[enough], band[enough]
            borders = np.flatnonzero((row[1:] != row[:-1]) | (item[1:] != item[:-1])) + 1
            for bands, at in zip(np.split(band, borders), [0, *borders.tolist()]):
                if len(bands):
                    yield int(row[at]), int(item[at]), bands

    @staticmethod
    def _summed(row: np.ndarray, item: np.ndarray, band: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((band, item, row))
        row, item, band, shared = row[order], item[order], band[order], shared[order]
        if not len(row):
            return row, item, band, shared
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1])
                                         | (band[1:] != band[:-1])))
        return row[first], item[first], band[first], np.add.reduceat(shared, first)

    def _align(self, item: int, text: np.ndarray, bands: np.ndarray) -> tuple[int, int] | None:
        """Where in ``text`` the item lies and with how many edits, if its budget allows them."""
        passage, budget = self.texts[item], int(self.budgets[item])
        at = text.tobytes().find(passage.tobytes())
        if at >= 0 or not budget:
            return (at, 0) if at >= 0 else None
        block = 1 << int(self.shifts[item])
        best = (budget + 1, 0)
        step = max(_CELLS // (2 * block), 1)
        for first in range(0, len(bands), step):
            lows = bands[first: first + step] * block
            edits = banded_distances(passage, text, lows, 2 * block, budget)
            best = min(best, (int(edits.min()), int(np.clip(lows[edits.argmin()], 0, len(text) - 1))))
        return (best[1], best[0]) if best[0] <= budget else None

    def _whole_words(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Rows that hold an item shorter than a q-gram as whole words, the item and its first place."""
        if not self.short or not len(data):
            return
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = _IN_WORD[data[1:]] & _IN_WORD[data[:-1]]
        joined[offsets] = False
        for size, items in self.short.items():
            starts, rows = _text.windows(offsets, size)
            whole = ~joined[starts] & ~joined[starts + size]
            starts, rows = starts[whole], rows[whole]
            wanted = np.frombuffer(b"".join(items), np.uint8)
            ends = np.arange(0, len(wanted) + 1, size)
            known = _text.range_hashes(_text.BYTE_CODES[wanted], ends[:-1], ends[1:])
            hits = np.isin(_text.range_hashes(_text.BYTE_CODES[data], starts, starts + size), known)
            seen = set()
            for at, r in zip(starts[hits].tolist(), rows[hits].tolist()):
                for i in items.get(data[at: at + size].tobytes(), ()):
                    if (r, i) not in seen:
                        seen.add((r, i))
                        yield r, i, at - int(offsets[r])

    def _best(self, matches: list[tuple[int, int, int]]) -> list[tuple[int | None, int, int]]:
        """One match for each id, the one with the fewest edits, then the first; all items without an id."""
        best: dict[tuple, tuple[int | None, int, int]] = {}
        for i, start, edits in sorted(matches, key=lambda m: (m[2], m[1], m[0])):
            key = (1, i) if self.ids[i] is None else (0, self.ids[i])
            best.setdefault(key, (self.ids[i], start, edits))
        return [best[key] for key in sorted(best)]


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list[int | None], list[str]]]:
    """The benchmark's items in blocks of bounded size; rows without text are left out."""
    ids, texts, held = [], [], 0
    rows = (benchmark.select(F.col(item).cast("long").alias("i"), F.col(text).alias("t"))
            .dropna(subset=["t"]).distinct().orderBy("i", "t"))
    for row in rows.toLocalIterator():
        ids.append(row.i)
        texts.append(row.t)
        held += len(row.t.encode())
        if held >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


@_text.plain_names
def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                            item: str = "item_id", item_text: str = "text",
                            edit_rate: float = 0.05) -> DataFrame:
    """Add ``leaks``: for each benchmark item that a document holds, its id, place and edits.

    Case and the amount of white space don't matter. Up to ``edit_rate`` edits for each
    byte of the item are allowed. Items shorter than 12 bytes have to occur unchanged and as whole
    words. Items without an id are looked for as well and found with a NULL id; those without text
    are not. ``start`` is the first character of the region in which the passage starts, exactly that
    of the passage if it has no edits. A NULL or empty text has no leaks. A column named ``leaks`` is
    replaced.

    One pass over the documents looks for 8 MB of benchmark text, which is what an executor holds.
    Between passes the documents are stored with what has been found.
    """
    kept = documents.drop("leaks")
    field = next(f.name for f in kept.schema if f.name.lower() == text.lower())
    schema = T.StructType([*kept.schema.fields, T.StructField("leaks", _FOUND)])
    out = kept.withColumn("leaks", F.array().cast(_FOUND))
    for number, (ids, texts) in enumerate(_blocks(benchmark, item, item_text)):
        passages = kept.sparkSession.sparkContext.broadcast(Passages.build(ids, texts, edit_rate))

        def run(batches: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            for piece in _text.pieces(batches, field):
                found = [[{"item_id": i, "start": s, "edits": e} for i, s, e in f]
                         for f in passages.value.find(piece.column(field))]
                before = piece.column("leaks").to_pylist()
                leaks = pa.array([b + f for b, f in zip(before, found)], piece.column("leaks").type)
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], leaks], names=schema.names)

        out = (store(out) if number else out).mapInArrow(run, schema)
    return out
