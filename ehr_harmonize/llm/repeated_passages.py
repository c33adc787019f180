"""Removal of passages of at least 20 words that occur earlier in the corpus.

The windows of 20 words are the edges of a De Bruijn graph, far too many to shuffle one by one.
Neighbouring windows that share an anchor, their six words with the smallest hash, travel as one
row, and only those whose anchor occurs again go on: equal windows have equal anchors. Where the
whole stretch of text around the anchor occurs again too, the path through the graph does not
branch; it stays compacted and is settled as a whole, by its first source. Only the first source of
each path at a branching anchor is taken apart into single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehr_harmonize.llm import _text
from ehr_harmonize.session import store

ANCHOR_WORDS = 6
# A place is one number: the first window's position, and how many windows follow in a row. Places
# in one document sort by position. A document is known by its key and its twin, a hash of its text
# that tells rows with the same key apart.
_POSITION = 1 << 8
_PLACE = ["key", "twin", "place"]
_LAST_KEY = (1 << 63) - 1


def _anchored(words: np.ndarray, offsets: np.ndarray, width: int):
    """Runs of windows with the same anchor: anchor, path, first window, number of windows, row."""
    starts, rows = _text.windows(offsets, width)
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    at = np.arange(len(words) - ANCHOR_WORDS + 1)
    grams = _text.range_hashes(words, at, at + ANCHOR_WORDS)
    chosen = starts + sliding_window_view(grams, width - ANCHOR_WORDS + 1)[starts].argmin(1)
    first = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (rows[1:] != rows[:-1])))
    counts = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    paths = _text.range_hashes(words, begin, begin + counts + width - 1)
    return grams[chosen[first]], paths, begin, counts, rows[first]


def _anchor_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _text.pieces(batches, "text"):
            words, offsets = _text.word_hashes(*_text.utf8(piece.column("text")))
            anchors, paths, begin, counts, rows = _anchored(words, offsets, width)
            place = (begin - offsets[rows]) * _POSITION + counts
            rows = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(paths.view(np.int64)),
                 piece.column("key").take(rows), piece.column("twin").take(rows), pa.array(place)],
                names=["anchor", "path", *_PLACE])

    return run


def _window_rows(width: int):
    """Each window of the listed runs as a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _text.pieces(batches, "text"):
            words, offsets = _text.word_hashes(*_text.utf8(piece.column("text")))
            runs = piece.column("runs")
            row = np.repeat(np.arange(piece.num_rows), np.asarray(runs.value_lengths()))
            place = np.asarray(runs.flatten())
            counts = place % _POSITION
            each = np.repeat(np.arange(len(place)), counts)
            step = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = offsets[row[each]] + place[each] // _POSITION + step
            single = place[each] - counts[each] + step * _POSITION + 1
            rows = pa.array(row[each])
            yield pa.RecordBatch.from_arrays(
                [pa.array(_text.range_hashes(words, start, start + width).view(np.int64)),
                 piece.column("key").take(rows), piece.column("twin").take(rows), pa.array(single)],
                names=["path", *_PLACE])

    return run


def _cut(width: int, text: str, names: list[str]):
    """Remove the words that the listed windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for value, runs in zip(batch.column(text), batch.column("_runs")):
                words = (value.as_py() or "").encode().split()
                n_words.append(len(words))
                if runs.is_valid:
                    place = np.asarray(runs.values)
                    begin = place // _POSITION
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + place % _POSITION + width - 1, -1)
                    stays = (np.cumsum(change)[:-1] == 0).tolist()
                    words = [w for w, s in zip(words, stays) if s]
                texts.append(b" ".join(words).decode())
                n_removed.append(n_words[-1] - len(words))
            new = {text: pa.array(texts, pa.string()), "n_words": pa.array(n_words, pa.int64()),
                   "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.RecordBatch.from_arrays(
                [new[n] if n in new else batch.column(n) for n in names], names=names)

    return run


def _later(rows: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """The first source of each group, and the rows that are not their group's first source."""
    firsts = rows.groupBy(*by).agg(F.min(F.struct(*_PLACE)).alias("first"), F.count("*").alias("n"))
    repeated = firsts.filter("n > 1").select(*by, "first")
    later = rows.join(repeated, by).filter(F.struct(*_PLACE) > F.col("first"))
    return firsts, later.select(*_PLACE)


def _runs(places: DataFrame) -> DataFrame:
    """The places of each document in one list, no longer than its text."""
    return places.groupBy("key", "twin").agg(F.collect_list("place").alias("runs"))


def _order(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(_LAST_KEY))


@_text.plain_names
def cut_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          window: int = 20) -> DataFrame:
    """The same rows with repeated passages removed, and ``n_words`` and ``n_removed``.

    Words are what white space separates. A word goes if a ``window`` of consecutive words around
    it also starts earlier: in a document with a smaller key (a whole number; NULL comes last), or
    earlier in the same one. Windows are judged on the input, not on what is left. The text that
    stays has single blanks between its words; a NULL text becomes an empty one. Rows that repeat
    both key and text count as one document. Columns that have the two new names are replaced.
    """
    if not ANCHOR_WORDS < window < _POSITION:
        raise ValueError(f"a window has between {ANCHOR_WORDS + 1} and {_POSITION - 1} words")
    kept = documents.drop("n_words", "n_removed")
    field = next(f.name for f in kept.schema if f.name.lower() == text.lower())
    twin = F.xxhash64(F.col(field))
    texts = kept.select(_order(key).alias("key"), twin.alias("twin"),
                        F.coalesce(F.col(field), F.lit("")).alias("text"))
    anchors = texts.mapInArrow(
        _anchor_rows(window), "anchor long, path long, key long, twin long, place long")
    again = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    rows = store(anchors.join(again, "anchor", "left_semi"))

    firsts, later_paths = _later(rows, ["anchor", "path"])
    branching = firsts.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    apart = firsts.join(branching, "anchor", "left_semi").select("first.*")
    windows = store(texts.join(_runs(apart), ["key", "twin"])
                    .mapInArrow(_window_rows(window), "path long, key long, twin long, place long"))
    _, later_windows = _later(windows, ["path"])

    removed = _runs(later_paths.union(later_windows)).withColumnRenamed("runs", "_runs")
    joined = (kept.withColumns({"_key": _order(key), "_twin": twin})
              .join(removed.withColumnsRenamed({"key": "_key", "twin": "_twin"}),
                    ["_key", "_twin"], "left"))
    schema = (kept.withColumns({field: F.coalesce(field, F.lit("")), "n_words": F.lit(0).cast("long"),
                                "n_removed": F.lit(0).cast("long")}).schema)
    return joined.select(*kept.columns, "_runs").mapInArrow(
        _cut(window, field, schema.names), schema)
