"""Benchmark passages in documents, compared with a plain search for the fewest edits."""

from __future__ import annotations

import random
import re

import llm_rows
import pyarrow as pa
import pytest

from ehr_harmonize.llm import bpe, decontamination
from ehr_harmonize.llm.decontamination import Passages, find_benchmark_passages
from ehr_harmonize.llm.line_dedup import drop_common_lines
from ehr_harmonize.llm.near_duplicates import drop_near_duplicates
from ehr_harmonize.llm.repeated_passages import cut_repeated_passages


def _edits(passage: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(last + (c != d), row[j] + 1, row[j - 1] + 1)
    return min(row)


def _changed(rng: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "z", "zz" + text[at]]) + text[at + 1:]
    return text


@pytest.mark.parametrize("letters", ["abcdefgh ", "ab", "-"])
def test_same_items_as_a_plain_search(letters):
    """Few letters make q-grams repeat in both texts."""
    rng = random.Random(len(letters))
    items = ["".join(rng.choice(letters) for _ in range(n)).strip() for n in (15, 23, 27, 60, 120, 200, 260)]
    items = [i for i in (re.sub(" +", " ", i) for i in items) if len(i) >= decontamination.Q]
    texts = [_changed(rng, "".join(rng.choice(letters) for _ in range(rng.randrange(80))) + item + "x" * 5, n)
             for item in items for n in (0, 1, 3, 6, 10, 14)]
    texts = [re.sub(" +", " ", t) for t in texts] + ["", "-" * 11]
    passages = Passages.build(list(range(len(items))), items, 0.05)
    got = passages.find(pa.array(texts))
    for text, found in zip(texts, got):
        edits = {i: _edits(item.encode(), text.encode()) for i, item in enumerate(items)}
        assert [(i, e) for i, _, e in found] == [(i, e) for i, e in edits.items() if e <= passages.budgets[i]]


def test_one_character_repeated_a_million_times():
    items = ["-" * 80 + " the end of a table " + "-" * 80, "-" * 150 + "x" * 40]
    text = "-" * 1_000_000
    passages = Passages.build([1, 2], items, 0.05)
    assert passages.find(pa.array([text, text + " the end of a tabel " + text])) == [[], [(1, pytest.approx(
        1_000_000 - 80, abs=16), 2)]]


def test_short_items_are_found_as_whole_words():
    passages = Passages.build([1, None, None, 2], ["6 x 7", "é", "é ", ""], 0.05)
    got = passages.find(pa.array(["is 6  X 7?", "16 x 7", "6 x 77", "É, 6 x 7", "éa", None]))
    assert got == [[(1, 3, 0)], [], [], [(1, 3, 0), (None, 0, 0), (None, 0, 0)], [], []]


def test_benchmarks_of_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    items = [(i, llm_rows.words(100 + i, 30)) for i in range(5)]
    df = spark.createDataFrame([(i, f"a {items[i][1]} b {items[(i + 2) % 5][1]}") for i in range(5)],
                               "doc_id long, text string")
    got = find_benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in got} == {i: sorted([i, (i + 2) % 5]) for i in range(5)}


def test_column_names_with_dots(spark):
    df = llm_rows.documents(spark).withColumnRenamed("lang", "source.lang")
    benchmark = df.limit(0).selectExpr("doc_id AS item_id", "text")
    for result in (drop_common_lines(df), cut_repeated_passages(df), drop_near_duplicates(df),
                   find_benchmark_passages(df, benchmark), bpe.encode(df, bpe.vocabulary_path())):
        assert result.columns[:5] == df.columns
        assert result.filter("`source.lang` IS NULL").count() == result.count() > 0
