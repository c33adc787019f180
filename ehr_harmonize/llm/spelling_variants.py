"""Words grouped with the usual spelling that they are one edit away from.

Two words are near if one inserted, deleted or replaced code point makes them equal. Instead of
comparing words with words, every possible edit of a word is looked up in Bloom filters of the
vocabulary: one edit can only lead to words of the same length or one shorter (longer words find the
word themselves), so filters are kept by length and each edit probes one of them. Only edits that a filter
lets through are shuffled, to a join with the vocabulary that removes the false positives.

A filter consists of 64-bit blocks, and a word sets up to four bits in one block. So filters are
built by a plain aggregation with ``bit_or``. They are broadcast in parts of bounded size: a large
vocabulary takes several passes over its words, not larger broadcasts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehr_harmonize.llm import _text
from ehr_harmonize.session import store

# A filter's blocks hold 64 bits for so many words on average.
WORDS_PER_BLOCK = 2
# Blocks broadcast at once: 8 bytes each.
MAX_BLOCKS = 1 << 23


def _points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row and the offsets of the words among them."""
    values = words.to_pylist()
    flat = np.frombuffer("".join(values).encode("utf-32-le"), np.uint32)
    return flat, np.append(0, np.cumsum([len(v) for v in values], dtype=np.int64))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n + 1, 0x9E3779B97F4A7C15, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _codes(points: np.ndarray) -> np.ndarray:
    return _text.mix(points.astype(np.uint64) + np.uint64(0x2545F4914F6CDD1D))


def _hashes(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word, the sum of its code points' values, each times a power of its place."""
    lengths = np.diff(offsets)
    place = np.arange(len(points)) - np.repeat(offsets[:-1], lengths)
    total = np.append(np.uint64(0), np.cumsum(
        _codes(points) * _powers(int(lengths.max(initial=0)))[place], dtype=np.uint64))
    return total[offsets[1:]] - total[offsets[:-1]]


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Up to four bits of a 64-bit block for each hash."""
    spread = _text.mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    mask = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        mask |= np.uint64(1) << (spread >> np.uint64(shift) & np.uint64(63))
    return mask


def _places(hashes: np.ndarray, lengths: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The block of each hash, among those that belong to words of its length; -1 if there are none."""
    lengths = np.minimum(lengths, len(sizes) - 1)
    size = sizes[lengths]
    block = _text.mix(hashes) % np.maximum(size, 1).astype(np.uint64)
    return np.where(size > 0, starts[lengths] + block.astype(np.int64), -1)


def _fill(starts: np.ndarray, sizes: np.ndarray):
    """The block and bits of every word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, offsets = _points(batch.column("word"))
            hashes = _hashes(points, offsets)
            blocks = _places(hashes, np.diff(offsets), starts, sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks), pa.array(_bits(hashes).view(np.int64))], names=["block", "bits"])

    return run


def _probe(starts: np.ndarray, sizes: np.ndarray, letters: np.ndarray, first: int, shared):
    """Words and those of their edits that the filter blocks from ``first`` on let through."""
    def edits(points: np.ndarray, powers: np.ndarray, codes: np.ndarray):
        """Hashes of all deletions and replacements in a word; place and letter of each (0: deleted)."""
        n = len(points)
        terms = _codes(points) * powers[:n]
        before = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
        moved = np.append(np.uint64(0), np.cumsum(_codes(points[1:]) * powers[: n - 1], dtype=np.uint64))
        deleted = before[:n] + moved[-1] - moved[:n]
        other = before[n] - terms[:, None] + codes[None, :] * powers[:n, None]
        # Of two words that differ in one letter, the one with the smaller letter finds the other.
        place, letter = np.nonzero(letters[None, :] > points[:, None])
        once = np.append(True, points[1:] != points[:-1])  # deleting either of two equal letters is one edit
        return (np.concatenate([deleted[once], other[place, letter]]),
                np.concatenate([np.full(int(once.sum()), n - 1), np.full(len(place), n)]),
                np.concatenate([np.flatnonzero(once), place]),
                np.concatenate([np.zeros(int(once.sum()), np.uint32), letters[letter]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, codes = shared.value, _codes(letters)
        for batch in batches:
            found: list[tuple[str, str]] = []
            words = batch.column("word").to_pylist()
            powers = _powers(max(map(len, words), default=0) + 1)
            for word in words:
                points = np.frombuffer(word.encode("utf-32-le"), np.uint32)
                hashes, lengths, places, changed = edits(points, powers, codes)
                at = _places(hashes, lengths, starts, sizes) - first
                inside = np.flatnonzero((at >= 0) & (at < len(blocks)))
                bits = _bits(hashes[inside])
                hits = inside[blocks[at[inside]] & bits == bits]
                found += [(word, word[:i] + (chr(c) if c else "") + word[i + 1:])
                          for i, c in zip(places[hits].tolist(), changed[hits].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.string()), pa.array([e for _, e in found], pa.string())],
                names=["word", "edit"])

    return run


def words(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``word`` for every run of Latin letters in the texts, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(r"[A-Za-z\u00C0-\u00FF]+"), F.lit(0))
    upper = "".join(map(chr, range(65, 91)))
    return documents.select(F.col(f"`{key}`").alias(key), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower()))


def near_words(vocabulary: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """All pairs of words in the column ``word`` (distinct, not NULL) that are one edit apart.

    Each pair comes once, as ``word`` and ``edit``. Words of 256 code points or more share a filter.
    """
    spark = vocabulary.sparkSession
    words = vocabulary.select("word")
    length = F.least(F.char_length("word"), F.lit(256))
    counts = {r.length: r["count"] for r in words.groupBy(length.alias("length")).count().collect()}
    sizes = np.array([-(-counts.get(n, 0) // WORDS_PER_BLOCK) for n in range(257)], np.int64)
    starts = np.cumsum(sizes) - sizes
    letters = np.array(sorted(ord(r.letter) for r in words.select(
        F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).filter("letter != ''")
        .distinct().collect()), np.uint32)
    filled = store(words.mapInArrow(_fill(starts, sizes), "block long, bits long")
                   .groupBy("block").agg(F.bit_or("bits").alias("bits")))
    found = None
    for first in range(0, max(int(sizes.sum()), 1), max_blocks):
        part = filled.filter(F.col("block").between(first, first + max_blocks - 1)).toArrow()
        blocks = np.zeros(min(max_blocks, int(sizes.sum()) - first), np.uint64)
        blocks[part.column("block").to_numpy() - first] = part.column("bits").to_numpy().view(np.uint64)
        hits = words.mapInArrow(_probe(starts, sizes, letters, first, spark.sparkContext.broadcast(blocks)),
                                "word string, edit string")
        found = hits if found is None else found.union(hits)
    return found.join(words.select(F.col("word").alias("edit")), "edit").select("word", "edit")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Every round doubles how far a word looks ahead. Each form is at least twice as frequent as
    its word, so chains are short and end.
    """
    ahead = store(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = store(ahead.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        ahead = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return ahead


def spelling_variants(occurrences: DataFrame, word: str = "word", min_length: int = 5, min_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """For every frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    The input has a row for every occurrence of a word. Words of at least ``min_length`` code points
    and ``min_count`` occurrences (``n``) count; NULL and empty ones never do. ``n_near`` is the
    number of words one edit away. The most frequent of them (of equals the first in code-point order)
    is the word's ``form`` if it occurs at least ``ratio`` times as often, else ``form`` is NULL.
    ``root`` is the last of a chain of forms, or the word itself. An empty table has an empty result.
    """
    if ratio < 2:
        raise ValueError("chains of forms end only if a form is more frequent than its word")
    vocabulary = store(occurrences.select(F.col(f"`{word}`").alias("word"))
                       .filter(F.char_length("word") >= max(min_length, 1))
                       .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))
    pairs = store(near_words(vocabulary))
    both = pairs.union(pairs.select("edit", "word"))
    best = (both.join(vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("near_n")), "edit")
            .groupBy("word").agg(F.count("*").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("less"), "edit")).alias("best")))
    near_n = -F.col("best.less")
    forms = store(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(near_n >= ratio * F.col("n"), F.struct(F.col("best.edit").alias("form"), near_n.alias("form_n")))
        .alias("chosen")).select("word", "n", "n_near", "chosen.form", "chosen.form_n"))
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
