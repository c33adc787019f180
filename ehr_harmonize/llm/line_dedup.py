"""Removal of lines that many documents share.

Only hashes of lines travel. They are range-partitioned by (line, document), so a line that fills a
third of the corpus is spread over several partitions, and sorted by line, document and position.
One pass counts the first occurrence in every document and lets the lines of common keys through.
A key that may go on beyond the rows at hand is left open; what little that concerns is settled by
one more count. The result is a compressed bitmap for each document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ehr_harmonize.llm import _text
from ehr_harmonize.session import store

_NEWLINE = 10


def line_borders(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line, and the number of lines in each row (an empty text has one)."""
    breaks = np.flatnonzero(data == _NEWLINE)
    counts = np.diff(np.searchsorted(breaks, offsets)) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    return starts, ends, counts


def line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line without outer white space and with A-Z in lower case; which have any text."""
    ink = np.append(np.flatnonzero(~_text.IS_SPACE[data]), len(data))
    first, beyond = np.searchsorted(ink, starts), np.searchsorted(ink, ends)
    filled = beyond > first
    left, right = ink[first[filled]], ink[beyond[filled] - 1] + 1
    keys = _text.range_hashes(_text.BYTE_CODES[_text.LOWER[data]], left, right)
    return keys, filled


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in _text.pieces(batches, "text"):
        data, offsets = _text.utf8(piece.column("text"))
        starts, ends, counts = line_borders(data, offsets)
        keys, filled = line_keys(data, starts, ends)
        number = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        document = np.repeat(np.asarray(piece.column("document")), counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(document[filled]),
             pa.array(number[filled].astype(np.int32))], names=["line", "document", "number"])


def _common_lines(min_documents: int):
    """A pass over sorted rows: the rows of common lines, and the open rows at the borders.

    The first and last key of a batch may go on in its neighbours. Unless it is common within the
    batch already its rows leave as open ones (not ``sure``), fewer than ``min_documents``
    documents' worth. If it is, an open row without a document tells the neighbours.
    """

    def emit(line, document, number, sure):
        return pa.RecordBatch.from_arrays(
            [pa.array(line, pa.int64()), pa.array(document, pa.int64()),
             pa.array(number, pa.int32()), pa.array(np.full(len(line), sure))],
            names=["line", "document", "number", "sure"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = line, document, _ = [np.asarray(batch.column(i)) for i in range(3)]
            new_line = np.append(True, line[1:] != line[:-1])
            first_occurrence = new_line | np.append(True, document[1:] != document[:-1])
            key = np.cumsum(new_line) - 1
            common = np.bincount(key[first_occurrence]) >= min_documents
            outer = np.zeros(len(common), bool)
            outer[[0, -1]] = True
            yield emit(*(x[common[key]] for x in rows), True)
            yield emit(*(x[(outer & ~common)[key]] for x in rows), False)
            told = line[new_line][outer & common]
            yield emit(told, [None] * len(told), [None] * len(told), False)

    return run


@F.pandas_udf(T.BinaryType())
def _keep_bitmap(dropped: pd.Series) -> pd.Series:
    """A bit for each line up to the last dropped one (in whole bytes), set if it stays; deflated."""
    def pack(numbers) -> bytes:
        keep = np.ones(-(-(max(numbers) + 1) // 8) * 8, bool)
        keep[numbers] = False
        return zlib.compress(np.packbits(keep, bitorder="little").tobytes())

    return dropped.map(pack)


def _identity(key: str, text: str) -> F.Column:
    """Rows that repeat both key and text count as one document."""
    return F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit("")))


def keep_bitmaps(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 min_documents: int = 10) -> DataFrame:
    """``document`` and ``keep`` for each document that has lines found in many documents.

    A line's key is the line without white space at its ends and with A-Z in lower case; empty
    keys are never common. ``document`` is a hash of key and text; ``keep`` is a deflated bitmap,
    lowest bit first, in which lines beyond the end stay.
    """
    texts = documents.select(_identity(key, text).alias("document"),
                             F.coalesce(F.col(text), F.lit("")).alias("text"))
    lines = texts.mapInArrow(_hash_lines, "line long, document long, number int")
    found = store(lines.repartitionByRange("line", "document")
                  .sortWithinPartitions("line", "document", "number")
                  .mapInArrow(_common_lines(min_documents),
                              "line long, document long, number int, sure boolean"))
    open_rows = found.filter(~F.col("sure"))
    common = (open_rows.groupBy("line")
              .agg(F.count_distinct("document").alias("n"),
                   F.max(F.col("document").isNull()).alias("told"))
              .filter((F.col("n") >= min_documents) | F.col("told")).select("line"))
    settled = open_rows.filter("document IS NOT NULL").join(common, "line", "left_semi")
    return (found.filter("sure").unionByName(settled)
            .groupBy("document").agg(F.collect_set("number").alias("dropped"))
            .select("document", _keep_bitmap("dropped").alias("keep")))


def _apply_bitmaps(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            texts, n_lines, n_dropped = [], [], []
            for value, packed in zip(batch.column(text), batch.column("_keep")):
                whole = value.as_py()
                lines = (whole or "").split("\n")
                if packed.is_valid:
                    bits = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)
                    keep = np.unpackbits(bits, bitorder="little")[: len(lines)].tolist()
                    keep += [1] * (len(lines) - len(keep))
                    kept = [line for line, stays in zip(lines, keep) if stays]
                    whole = "\n".join(kept)
                texts.append(whole)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept) if packed.is_valid else 0)
            columns = [pa.array(texts, c.type) if n == text else c
                       for n, c in zip(names, batch.columns) if n != "_keep"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                names=[*(n for n in names if n != "_keep"), "n_lines", "n_dropped"])

    return run


@_text.plain_names
def drop_common_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                      min_documents: int = 10) -> DataFrame:
    """The same rows with common lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    A line goes from every document if its key is found in at least ``min_documents`` documents.
    The others stay as they are, joined by line feeds. Documents that lose nothing keep their
    text, NULL included; one that loses all lines has an empty text. A NULL or empty text counts
    as one line. Columns that have the two new names are replaced.
    """
    kept = documents.drop("n_lines", "n_dropped")
    field = next(f.name for f in kept.schema if f.name.lower() == text.lower())
    bitmaps = keep_bitmaps(documents, key, text, min_documents)
    joined = (kept.withColumn("_document", _identity(key, text))
              .join(bitmaps.select(F.col("document").alias("_document"), F.col("keep").alias("_keep")),
                    "_document", "left").drop("_document"))
    schema = kept.withColumns({"n_lines": F.lit(0).cast("long"),
                               "n_dropped": F.lit(0).cast("long")}).schema
    return joined.select(*kept.columns, "_keep").mapInArrow(_apply_bitmaps(field), schema)
