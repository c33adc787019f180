"""How usual each document's wording is, by a stupid-backoff model of word sequences.

The model's counts come from all documents, less the one being scored. The count tables are
partitioned by the n-gram's hash, and documents are dealt into blocks of bounded size that ask each
partition for their different n-grams at once. Most n-grams stand in one block only, whose own count
is then the total. So blocks first name theirs by a few bits of the hash, and send the rest of the
hash and their counts only for those that another block may hold too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehr_harmonize.llm import _text
from ehr_harmonize.session import store

# Text in a block, and in a partition of the count tables, in bytes.
BLOCK_BYTES = 32 << 20  # divided by the order, since each order has n-grams of its own
# Bits that name an n-gram within a partition: some ten times as many names as n-grams. With the
# hash's lower half they tell n-grams apart.
_MARK_BITS = 25
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _ngrams(column: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each length up to ``order`` the hashes of the n-grams that each word ends, the number of
    words before it in its row, and the offsets of the rows.

    Where a row has too few words before, the hash is that of the word itself.
    """
    words, offsets = _text.word_hashes(*_text.utf8(column))
    before = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    grams = [words]
    for n in range(1, order):
        longer = words.copy()
        longer[1:] = _text.mix(grams[-1][:-1] * _PAIR + words[1:])
        grams.append(np.where(before >= n, longer, words))
    return grams, before, offsets


def _block_counts(table: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a block in order, and how often each occurs."""
    found = []
    for piece in _text.pieces(iter(table.select(["text"]).to_batches()), "text"):
        grams, before, _ = _ngrams(piece.column("text"), order)
        found += [g[before >= n] for n, g in enumerate(grams)]
    hashes = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    return hashes[first], np.diff(np.append(first, len(hashes)))


def _pack(numbers: np.ndarray) -> bytes:
    """Compress the lowest bytes of all numbers, then the next ones: high bytes are mostly equal."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    data = pa.decompress(packed, size * width, "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(width, size).T.copy().view(kind).ravel()


def _flags(packed: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=size).astype(bool)


def _by(table: pa.Table, column: str) -> list[dict]:
    return table.sort_by(column).to_pylist()


def _cuts(hashes: np.ndarray, partitions: int) -> list[tuple[int, int]]:
    """Where each partition's share of the sorted hashes begins and ends."""
    borders = np.array([i * ((1 << 64) // partitions) for i in range(partitions)], np.uint64)
    cuts = np.append(np.searchsorted(hashes, borders), len(hashes)).tolist()
    return list(zip(cuts, cuts[1:]))


_MARKS = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("size", pa.int64()), ("marks", pa.binary())])
_SHARED = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("shared", pa.binary())])
_COUNTS = pa.schema([*_SHARED, ("low", pa.binary()), ("counts", pa.binary())])
_OTHERS = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("size", pa.int64()), ("others", pa.binary())])


def _name(partitions: int, order: int):
    """Tell each partition the marks of a block's n-grams, as steps from one to the next."""
    shift = np.uint64(64 - _MARK_BITS - (partitions.bit_length() - 1))

    def run(table: pa.Table) -> pa.Table:
        hashes, _ = _block_counts(table, order)
        block, rows = table.column("block")[0].as_py(), []
        for part, (a, b) in enumerate(_cuts(hashes, partitions)):
            if b > a:
                marks = (hashes[a:b] >> shift) & np.uint64((1 << _MARK_BITS) - 1)
                steps = np.diff(marks, prepend=np.uint64(0)).astype(np.uint32)
                rows.append({"block": block, "part": part, "size": b - a, "marks": _pack(steps)})
        return pa.Table.from_pylist(rows, _MARKS)

    return run


def _marks(row: dict) -> np.ndarray:
    return np.cumsum(_unpack(row["marks"], row["size"], np.uint32), dtype=np.int64)


def _share(table: pa.Table) -> pa.Table:
    """Tell each block which of its marks another block has too."""
    once, twice = np.zeros(1 << _MARK_BITS, bool), np.zeros(1 << _MARK_BITS, bool)
    named = table.to_pylist()
    for row in named:
        marks = _marks(row)
        twice[marks] |= once[marks]
        once[marks] = True
    return pa.Table.from_pylist([{"block": row["block"], "part": row["part"],
                                  "shared": np.packbits(twice[_marks(row)]).tobytes()} for row in named], _SHARED)


def _count(partitions: int, order: int):
    """Send the rest of the hash and the block's count for n-grams that others may hold too."""
    def run(texts: pa.Table, shared: pa.Table) -> pa.Table:
        hashes, counts = _block_counts(texts, order)
        cuts, rows = _cuts(hashes, partitions), []
        for row in shared.to_pylist():
            a, b = cuts[row["part"]]
            asked = _flags(row["shared"], b - a)
            rows.append(row | {"low": hashes[a:b][asked].astype(np.uint32).tobytes(),
                               "counts": _pack(counts[a:b][asked].astype(np.uint32))})
        return pa.Table.from_pylist(rows, _COUNTS)

    return run


def _total(named: pa.Table, counted: pa.Table) -> pa.Table:
    """Add up one partition's counts and tell each block how often the others hold its n-grams."""
    named, counted = _by(named, "block"), _by(counted, "block")
    asked = [_flags(c["shared"], n["size"]) for n, c in zip(named, counted)]
    low = [np.frombuffer(c["low"], np.uint32) for c in counted]
    hashes = np.concatenate([_marks(n)[a].astype(np.uint64) << np.uint64(32) | rest
                             for n, a, rest in zip(named, asked, low)])
    counts = np.concatenate([_unpack(c["counts"], len(rest), np.uint32) for c, rest in zip(counted, low)])
    order = np.argsort(hashes)
    ordered = hashes[order]
    group = np.empty(len(hashes), np.int64)
    group[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[: len(hashes)])
    others = np.bincount(group, counts)[group].astype(np.int64) - counts
    rows = []
    for n, a, part in zip(named, asked, np.split(others, np.cumsum([len(rest) for rest in low])[:-1])):
        everywhere = np.zeros(n["size"], np.int64)
        everywhere[a] = part
        rows.append({"block": n["block"], "part": n["part"], "size": n["size"], "others": _pack(everywhere)})
    return pa.Table.from_pylist(rows, _OTHERS)


def _finder(hashes: np.ndarray):
    """A function that gives the places of values among sorted hashes that hold them all."""
    shift = np.uint64(64 - max(len(hashes).bit_length(), 1))
    ends = np.cumsum(np.bincount((hashes >> shift).astype(np.int64), minlength=1 << (64 - int(shift))))
    starts = np.append(0, ends[:-1]).astype(np.int32)

    def find(values: np.ndarray) -> np.ndarray:
        places = starts[values >> shift]
        missed = np.flatnonzero(hashes[places] != values)
        while len(missed):
            places[missed] += 1
            missed = missed[hashes[places[missed]] != values[missed]]
        return places

    return find


def _score(backoff: float, order: int):
    """Sum the logarithms for each document, all but those of the corpus size."""
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        out = {"key": [], "n_words": [], "log_count": [], "n_backed_off": []}
        hashes, counts = _block_counts(texts, order)
        totals = counts + np.concatenate([np.zeros(0, np.int64)] + [
            _unpack(row["others"], row["size"], np.int64) for row in _by(answers, "part")])
        find = _finder(hashes)
        for piece in _text.pieces(iter(texts.to_batches()), "text"):
            grams, before, offsets = _ngrams(piece.column("text"), order)
            sizes = np.diff(offsets)
            rows = np.repeat(np.arange(len(sizes)), sizes)

            def others(grams: np.ndarray) -> np.ndarray:
                """How often other documents hold each n-gram."""
                place = find(grams)
                own = np.ones(len(place), np.int64)
                again = np.flatnonzero(counts[place] > 1)
                key = rows[again] * len(hashes) + place[again]
                by_key = np.argsort(key)
                ordered = key[by_key]
                first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(key)])
                runs = np.diff(np.append(first, len(key)))
                own[again[by_key]] = np.repeat(runs, runs)
                return totals[place] - own

            if len(before):
                shorter = others(grams[0])
                logs, seen = np.log(np.maximum(shorter, 1)), np.zeros(len(before), bool)
                for n, longer in enumerate(grams[1:], 1):
                    inner = before >= n
                    both = np.where(inner, others(longer), 0)
                    found = both > 0
                    context = np.append(1, shorter[:-1])
                    logs = np.where(found, np.log(np.maximum(both, 1)) - np.log(np.maximum(context, 1)),
                                    logs + np.where(inner, np.log(backoff), 0))
                    seen |= found
                    shorter = both
                out["log_count"].append(np.bincount(rows, logs, len(sizes)))
                out["n_backed_off"].append(np.bincount(rows, ~seen, len(sizes)).astype(np.int64))
            else:
                out["log_count"].append(np.zeros(len(sizes)))
                out["n_backed_off"].append(np.zeros(len(sizes), np.int64))
            out["n_words"].append(sizes)
            out["key"].append(piece.column("key"))
        return pa.table({"key": pa.chunked_array(out.pop("key"), texts.schema.field("key").type),
                         **{k: np.concatenate(v) for k, v in out.items()}})

    return run


def backoff_scores(documents: DataFrame, key: str = "doc_id", text: str = "text",
                   backoff: float = 0.4, order: int = 3) -> DataFrame:
    """``n_words``, ``log_score`` (natural logarithm) and ``mean_log_score`` for every row.

    A word scores the share of the occurrences of the ``order - 1`` words before it that it follows,
    counted in the other documents. If no other document holds that sequence, the word scores
    ``backoff`` times what it does after one word less, down to its share of all words; a word
    unknown elsewhere counts as if it occurred once. The first words of a text have fewer words
    before them and start from those. Words are what white space separates, as written. Texts
    without words, NULL included, have the score 0 and no mean.
    """
    if order < 1:
        raise ValueError("the order is the length of the longest word sequence, at least 1")
    whole = F.coalesce(F.col(text), F.lit(""))
    size = documents.agg(F.sum(F.octet_length(whole))).first()[0] or 0
    blocks = size * order // BLOCK_BYTES + 1
    texts = documents.select(F.col(key).alias("key"), whole.alias("text"),
                             F.pmod(F.xxhash64(F.col(key), whole), F.lit(blocks)).alias("block"))
    kind = dict(texts.dtypes)["key"]
    partitions = 1 << (blocks - 1).bit_length()
    by_block = texts.groupBy("block")
    named = by_block.applyInArrow(_name(partitions, order), "block long, part long, size long, marks binary")
    shared = named.groupBy("part").applyInArrow(_share, "block long, part long, shared binary")
    counted = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        _count(partitions, order), "block long, part long, shared binary, low binary, counts binary")
    answers = named.groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(
        _total, "block long, part long, size long, others binary")
    scored = store(by_block.cogroup(answers.groupBy("block")).applyInArrow(
        _score(backoff, order), f"key {kind}, n_words long, log_count double, n_backed_off long"))
    n = scored.agg(F.sum("n_words")).first()[0] or 0
    rest = F.greatest(F.lit(n) - F.col("n_words"), F.lit(1))
    score = F.col("log_count") - F.col("n_backed_off") * F.log(rest)
    return scored.select(F.col("key").alias(key), "n_words", score.alias("log_score"),
                         F.when(F.col("n_words") > 0, score / F.col("n_words")).alias("mean_log_score"))
