"""Exact copies, near copies, common lines and repeated passages against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import llm_rows
import pytest

from ehr_harmonize.llm import near_duplicates as near_duplicates_module
from ehr_harmonize.llm.exact_duplicates import exact_duplicates
from ehr_harmonize.llm.line_dedup import drop_common_lines
from ehr_harmonize.llm.near_duplicates import connected, drop_near_duplicates, near_duplicates
from ehr_harmonize.llm.repeated_passages import cut_repeated_passages

SPACE = " \t\n\x0b\x0c\r"


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, drop_near_duplicates,
                                      drop_common_lines, cut_repeated_passages])
def test_empty_tables_have_empty_results(spark, operator):
    assert operator(llm_rows.empty(spark)).count() == 0


@pytest.mark.parametrize("fan_in", [2, 16])
def test_exact_copies_keep_the_longest_then_the_smallest(spark, fan_in):
    df = llm_rows.documents(spark)
    groups: dict[str, list] = {}
    for key, text in llm_rows.known(df):
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((-len(text or ""), key is None, key or 0))
    expected = Counter()
    for rows in groups.values():
        _, none, keep = min(rows)
        expected.update((None if n else k, None if none else keep, len(rows)) for _, n, k in rows)
    got = exact_duplicates(df, fan_in=fan_in).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)


def _shingles(text: str) -> set:
    words = re.split(r"[\x20\x09-\x0D]+", (text or "").strip(SPACE))
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _near_groups(rows: list) -> tuple[Counter, int]:
    """Key, smallest key and size of the group for every row, and the number of groups."""
    sets = [_shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and len(a & b) >= 0.8 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    members: dict[int, list] = {}
    for (key, _), g in zip(rows, group):
        members.setdefault(g, []).append((key is None, key or 0))
    expected = Counter()
    for keys in members.values():
        none, first = min(keys)
        expected.update((None if n else k, None if none else first, len(keys)) for n, k in keys)
    return expected, len(members)


def test_near_copies_are_the_connected_texts(spark):
    df = llm_rows.documents(spark)
    expected, n_groups = _near_groups(llm_rows.known(df))
    got = near_duplicates(df).collect()
    assert Counter((r.doc_id, r.group_id, r.group_size) for r in got) == expected
    assert sum(r.kept for r in got) == n_groups
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert left.count() == n_groups


@pytest.mark.parametrize("with_original", [True, False])
def test_texts_around_a_crowd_of_near_copies_keep_their_own_links(spark, with_original):
    """Many copies of a text differ a little from it, others too much, and some of those are copied."""
    draw = random.Random(5)
    original = [f"w{i}" for i in range(150)]
    texts = [original] * with_original
    for i in range(300):
        changed = list(original)
        for at in draw.sample(range(150), draw.choice([1, 2, 3, 5, 6, 7])):
            changed[at] = f"x{i}-{at}"
        texts.append(changed)
        if i % 10 == 0:
            again = list(changed)
            again[draw.randrange(150)] = f"y{i}"
            texts += [again, changed[: draw.choice([125, 140])]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    expected, n_groups = _near_groups(rows)
    assert 20 < n_groups < 250
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.group_id, r.group_size) for r in got) == expected


def test_texts_that_just_miss_a_crowd_are_compared_in_one_more_round(spark, monkeypatch):
    """They stay in the crowd's buckets after the first round, and no two of them are linked."""
    draw = random.Random(6)
    rows = []
    for i in range(300):
        changed = [f"w{at}" for at in range(150)]
        for at in range(draw.randrange(20), 150, 30 if i % 2 else 150):
            changed[at] = f"x{i}-{at}"
        rows.append((i, " ".join(changed)))
    rounds = []
    settle = near_duplicates_module._unsettled
    monkeypatch.setattr(near_duplicates_module, "_unsettled", lambda *a: rounds.append(1) or settle(*a))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.group_id, r.group_size) for r in got) == _near_groups(rows)[0]
    assert len(rounds) == 1


def test_rows_without_words_are_nobodys_copies(spark):
    rows = [(None, None)] * 3 + [(None, "")] * 2 + [(1, " \n")] * 2 + [(2, "one two")] * 2
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(llm_rows.known(left)) == Counter(rows[:-1])


def test_near_copies_that_repeat_a_line_more_often(spark):
    """Pairs with set similarities of 0.82 and 1 that differ in how often a line occurs."""
    rows = []
    for i in range(0, 120, 2):
        text, line = llm_rows.words(1000 + i, 60), llm_rows.words(1001 + i, 8)
        few, many = [(0, 50), (2, 300)][i % 4 // 2]
        rows += [(i, " ".join([text] + [line] * few)), (i + 1, " ".join([text] + [line] * many))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: i - i % 2 for i in range(120)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    labels = {r.node: r.component for r in connected(links).collect()}
    assert labels == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_common_lines_leave_every_document(spark):
    df = llm_rows.documents(spark)
    rows = llm_rows.known(df)
    found: dict[str, set] = {}
    for row in rows:
        for line in (row[1] or "").split("\n"):
            found.setdefault(line.strip(SPACE).lower(), set()).add(row)
    expected = Counter()
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not x.strip(SPACE) or len(found[x.strip(SPACE).lower()]) < 10]
        expected[key, text if len(kept) == len(lines) else "\n".join(kept), len(lines),
                 len(lines) - len(kept)] += 1
    got = drop_common_lines(df)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == expected
    assert sum(n for (*_, n), _ in expected.items()) == 24


def test_lines_that_go_on_over_many_batches(spark):
    """Keys in the middle and at the borders of small batches are counted alike."""
    rows = [(i, "\n".join(f"line {j}" for j in range(12) if i % (j + 1) == 0)) for i in range(90)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.doc_id: r.text for r in drop_common_lines(df).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    common = {j for j in range(12) if len(range(0, 90, j + 1)) >= 10}
    assert got == {i: "\n".join(f"line {j}" for j in range(12) if i % (j + 1) == 0 and j not in common)
                   for i, _ in rows}


@pytest.mark.parametrize("window", [7, 20])
def test_passages_that_start_earlier_are_cut(spark, window):
    df = llm_rows.documents(spark)
    rows = sorted(set(llm_rows.known(df)), key=lambda r: (r[0] is None, r[0] or 0))
    got = {(r.doc_id, r.n_words): r for r in cut_repeated_passages(df, window=window).collect()
           if r.doc_id != 13}
    seen: set = set()
    for key, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        if key != 13:
            row = got[key, len(words)]
            assert row.n_removed == len(gone)
            assert row.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_passages_are_cut_from_the_right_ones_of_many_rows_without_key(spark):
    """Every second text starts with the same passage; the others have nothing in common."""
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(None, f"{passage} a{i}" if i % 2 else f"b{i} " * (i % 3 + 1)) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(r.text for r in cut_repeated_passages(df).collect())
    first = [t for t in got if t.startswith("p0 ")]
    assert len(first) == 1
    expected = Counter(f"a{i}" if i % 2 else " ".join([f"b{i}"] * (i % 3 + 1)) for i in range(4000))
    assert got - Counter(first) == expected - Counter([first[0].split()[-1]])
