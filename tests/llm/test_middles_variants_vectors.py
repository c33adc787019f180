"""Fill-in-the-middle texts, spelling variants and near vectors against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import llm_rows
import pytest
from pyspark.sql import functions as F

from ehr_harmonize.llm import fill_in_middle as fim
from ehr_harmonize.llm.near_vectors import near_vectors, tables_for
from ehr_harmonize.llm.spelling_variants import spelling_variants, words


def _arranged(key, text) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i: i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return key, n, "plain", None, None, text
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h4 % 100 < 20:
        return key, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_by_their_keys_and_can_be_restored(spark):
    texts = ["a<P>b", "<S", "M>", "x<M", "\n\n", "é𝄞\r\n" * 3000, "$1\\2{3}" * 50, "𝄞", "z" * 4096, "z" * 8193]
    odd = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts * 8)], "doc_id long, text string")
    df = llm_rows.documents(spark).unionByName(odd, allowMissingColumns=True).withColumn("a.b", F.lit(1))
    got = fim.fill_in_middle(df)
    assert Counter(map(tuple, got.collect())) == Counter(_arranged(*row) for row in llm_rows.known(df))
    restored = got.select("doc_id", fim.restore(F.col("output"), F.col("form")).alias("text"))
    assert Counter(map(tuple, restored.collect())) == Counter((k, t or "") for k, t in llm_rows.known(df))
    assert {r.form for r in got.collect()} == {"psm", "spm", "plain"}


def _edits(word: str, letters: str) -> set:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def _variants(counts: dict) -> dict:
    known = {w: n for w, n in counts.items() if w and len(w) >= 5 and n >= 3}
    letters, found = "".join({c for w in known for c in w}), {}
    for word, n in known.items():
        near = sorted((-known[e], e) for e in _edits(word, letters) if e in known)
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        found[word] = [form, n, len(near), known.get(form)]
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        row.insert(1, root)
    return found


@pytest.mark.parametrize("max_blocks", [1 << 23, 7])
def test_words_follow_the_most_frequent_word_one_edit_away(spark, max_blocks, monkeypatch):
    from ehr_harmonize.llm import spelling_variants as module
    near = module.near_words
    monkeypatch.setattr(module, "near_words", lambda vocabulary: near(vocabulary, max_blocks))
    draw = random.Random(3)
    counts = {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaab": 24, "baaaaaab": 48, "tiess": 7, "tiesz": 7,
              "tiesa": 3, "ten": 50, "tense": 2, "𝄞𝄞𝄞𝄞𝄞": 3, "𝄞𝄞𝄞𝄞": 9, "𝄞𝄞𝄞𝄞é𝄞": 9, "x" * 300: 4, "x" * 299: 9, "": 5}
    for _ in range(150):
        word = "".join(draw.choice("abé") for _ in range(draw.randint(4, 8)))
        counts[word] = draw.randint(1, 40)
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 4
    got = spelling_variants(spark.createDataFrame(rows, "word string").repartition(3)).collect()
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in got} == _variants(counts)
    assert len(got) == len({r.word for r in got})


def test_words_are_runs_of_latin_letters(spark):
    df = spark.createDataFrame([(1, "Éa ÀB×c-1d ſ"), (None, "X"), (2, None), (3, "")], "doc_id long, text string")
    assert set(map(tuple, words(df).collect())) == {(1, "d"), (1, "Éa"), (1, "Àb×c"), (None, "x")}


def _cosine(a: list, b: list) -> float:
    return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))


@pytest.mark.parametrize("spread", [0.05, 0.25])
def test_vectors_are_linked_by_their_cosine(spark, spread):
    """Groups so tight that all members are linked, and loose ones in which only some are."""
    draw = random.Random(4)
    rows = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [1.0, None]), (1004, [float("nan")] * 8),
            (1005, [float("inf")] + [1.0] * 7), (1006, [1.0, 0.0]), (1007, [2.0, 0.0]), (None, [3.0, 0.0]),
            (1008, [-1.0, -0.0]), (1009, [-1.0, 0.0]), (1009, [-1.0, 0.0])]
    for group in range(12):
        centre = [draw.gauss(0, 1) for _ in range(8)]
        rows += [(100 * group + i, [x + draw.gauss(0, spread) for x in centre]) for i in range(25)]
        rows.append((100 * group + 50, rows[-1][1]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("vector", F.lit(1))

    def sound(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    links = [[j for j, (_, b) in enumerate(rows) if i != j and sound(a) and sound(b) and len(a) == len(b)
              and _cosine(a, b) >= 0.9] for i, (_, a) in enumerate(rows)]
    group = list(range(len(rows)))
    for i, others in enumerate(links):
        for j in others:
            if group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in group}
    expected = Counter((key, len(others), first[g], key == first[g]) for (key, _), others, g in zip(rows, links, group))
    assert Counter(map(tuple, near_vectors(df.repartition(3), recall=0.999999).collect())) == expected


def test_tables_find_pairs_equally_well_at_any_size():
    for n in (0, 10, 10**4, 10**7, 10**10):
        bits, tables = tables_for(n, 0.9, 0.99)
        assert 1 - (1 - (1 - math.acos(0.9) / math.pi) ** bits) ** tables >= 0.99


def test_empty_tables_have_empty_results(spark):
    assert fim.fill_in_middle(llm_rows.empty(spark)).count() == 0
    assert spelling_variants(words(llm_rows.empty(spark))).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
