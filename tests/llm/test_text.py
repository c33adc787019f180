"""Tokens, addresses, benchmark leaks, toxicity, wording scores and chat pairs."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import llm_rows
import numpy as np
import pyarrow as pa
import pytest

from ehr_harmonize.llm import backoff_scores as wording, bpe
from ehr_harmonize.llm.backoff_scores import backoff_scores
from ehr_harmonize.llm.decontamination import find_benchmark_passages
from ehr_harmonize.llm.preference_chat import assemble, preference_pairs, preference_turns
from ehr_harmonize.llm.toxicity import fit, grade_severity
from ehr_harmonize.llm.url_filter import Rule, judge_urls


def test_tokens_equal_those_of_the_vocabulary_library(spark):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path(os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_file(path)
    rng = random.Random(7)
    texts = [None, "", "a" * 3000, "I'LL can't <|endoftext|>x ½ Σας İI é日本 👍🏽", "a\x1cb\x85c\u3000d"]
    texts += ["".join(rng.choice("aeinstrohl  éß'.,0\n") for _ in range(60)) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = bpe.decode(bpe.encode(df, path), path).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    odd = llm_rows.documents(spark)
    assert bpe.encode(odd, path).count() == odd.count()
    assert bpe.encode(llm_rows.empty(spark), path).count() == 0


def test_the_longest_rule_decides(spark):
    rules = [Rule.parse(*r) for r in [("allow", "org/"), ("block", "a.org/en/"), ("allow", "a.org/en/1"),
                                      ("block", "org/bad"), ("allow", "org/bad")]]
    cases = {"http://x.A.org/en/12?q": ("x.a.org", "/en/12", "a.org/en/1", "allow"),
             "http://a.org/en/2#x/1": ("a.org", "/en/2", "a.org/en/", "block"),
             "http://a.org/en": ("a.org", "/en", "org/", "allow"),
             "http://b.org/badly/so": ("b.org", "/badly/so", "org/bad", "block"),
             "http://b.org": ("b.org", "", None, "allow"), "http://aorg/": ("aorg", "/", None, "allow"),
             "org/bad": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "a://b.org/x://c.net/": ("b.org", "/x://c.net/", "org/", "allow")}
    df = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, rules).collect()}
    assert got == cases
    assert judge_urls(df.limit(0), rules).count() == 0


def test_leaks_with_edits_are_found_and_others_are_not(spark):
    item = llm_rows.words(50, 40)
    at = item.index("a", 100)
    edited = item[:at].replace(" ", "\n", 3) + "q" + item[at + 1:]
    far = " ".join(reversed(item.split()))
    rows = [(1, llm_rows.words(51, 50) + " " + item.replace("a", "A").replace("é", "É") + " end"), (2, "é " + edited), (3, far),
            (4, item[: len(item) // 2]), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "short"), (9, None), (None, item)],
                                      "item_id long, text string")
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks]
           for r in find_benchmark_passages(df, benchmark).collect()}
    assert got[1] == [(7, 0), (None, 0)] and got[2] == [(7, 1), (None, 1)]
    assert not any(got[i] for i in (3, 4, 5, 6))
    assert find_benchmark_passages(df, benchmark.limit(0)).filter("size(leaks) > 0").count() == 0
    odd = llm_rows.documents(spark)
    assert find_benchmark_passages(odd, benchmark).count() == odd.count()


def test_toxicity_on_texts_held_out(spark):
    """Insults are invented words here."""
    rng = random.Random(3)
    bad = ["grumf", "zibbel", "quorx", "plonkid"]
    rows = []
    for i in range(900):
        n = rng.choice([0, 0, 0, 1, 2, 4])
        text = llm_rows.words(1000 + i, 40).split() + rng.sample(bad, n)
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(n > 0), n))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, n int")
    model = fit(df.filter("doc_id < 600"), df.select("doc_id", "toxic"), grade="toxic")
    held_out = grade_severity(df.filter("doc_id >= 600").withColumnRenamed("toxic", "label"), model)
    got = held_out.collect()
    assert np.mean([r.toxic == bool(r.label) for r in got]) > 0.97
    mean = [np.mean([r.severity for r in got if r.n == n]) for n in (0, 1, 4)]
    assert mean[0] < mean[1] < mean[2]
    unlabelled = fit(df, df.select("doc_id", "toxic").limit(0), grade="toxic")
    odd = llm_rows.documents(spark)
    assert grade_severity(odd, unlabelled).filter("toxic").count() == 0
    assert grade_severity(odd, model).count() == odd.count()


@pytest.mark.parametrize("order", [2, 3, 4])
def test_wording_scores(spark, order):
    df = llm_rows.documents(spark).union(spark.createDataFrame(
        [(50 + i, t, None, "x", 1) for i, t in enumerate(["a b c d", "b c d a", "c a b d a b", "a b d"])],
        llm_rows.SCHEMA))
    rows = [(k, (t or "").encode().split()) for k, t in llm_rows.known(df)]

    def grams(w):
        return Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))

    total, n_words = Counter(), sum(len(w) for _, w in rows)
    for _, w in rows:
        total.update(grams(w))
    expected = []
    for key, w in rows:
        own, rest, score = grams(w), max(n_words - len(w), 1), 0.0
        for i in range(len(w)):
            first = max(0, i - order + 1)
            factor = 1.0
            while first < i and total[tuple(w[first:i + 1])] <= own[tuple(w[first:i + 1])]:
                first, factor = first + 1, factor * 0.4
            gram = tuple(w[first:i + 1])
            count = max(total[gram] - own[gram], 1)
            score += math.log(factor * count / (total[gram[:-1]] - own[gram[:-1]] if first < i else rest))
        expected.append((key or -1, len(w), round(score, 3)))
    got = [(r.doc_id or -1, r.n_words, round(r.log_score, 3)) for r in backoff_scores(df, order=order).collect()]
    for a, b in zip(sorted(got), sorted(expected)):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2], abs=0.01)
    assert len(got) == len(expected)
    assert backoff_scores(llm_rows.empty(spark)).count() == 0


def test_wording_scores_do_not_depend_on_the_blocks(spark, monkeypatch):
    df = llm_rows.documents(spark)

    def scores():
        return sorted((r.doc_id or -1, r.n_words, round(r.log_score, 6)) for r in backoff_scores(df).collect())

    whole = scores()
    monkeypatch.setattr(wording, "BLOCK_BYTES", 1 << 17)
    assert scores() == whole


def test_blocks_exchange_few_bytes_for_sequences_of_their_own():
    """Most word sequences stand in one block only; their whole hashes and counts stay there."""
    blocks = [pa.table({"block": [i], "text": [llm_rows.words(70 + i, 40_000)]}) for i in range(2)]
    named = [wording._name(1, 3)(b) for b in blocks]
    shared = wording._share(pa.concat_tables(named))
    counted = [wording._count(1, 3)(b, shared.slice(i, 1)) for i, b in enumerate(blocks)]
    totals = wording._total(pa.concat_tables(named), pa.concat_tables(counted))
    sequences = sum(len(wording._block_counts(b, 3)[0]) for b in blocks)
    assert sum(t.nbytes for t in [*named, shared, *counted, totals]) < 3 * sequences


def test_usual_pairs_in_an_unusual_order_score_lower(spark):
    texts = ["a b c", "a b c", "x b d", "x b d", "a b c", "a b d"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.log_score for r in backoff_scores(df).collect()}
    assert got[5] < got[4] - 0.5


def test_shared_turns_are_rendered_once(spark):
    """The chat turns are made up for this test."""
    schema = "conv_id long, turn long, role string, text string, part string"
    start = [(1, 0, "system", "s", "x"), (1, 1, "user", "q", "x")]
    chosen = start + start + [(1, 2, "assistant", "good", "x"), (1, 3, "user", None, "x"),
                              (2, 0, None, "same", "x"), (None, 0, "user", "lost", "x"), (1, None, "user", "last", "x")]
    rejected = start + [(1, 2, "assistant", "bad", "x"), (2, 0, "user", "same", "x"), (3, 0, "user", "q", "x")]
    turns = preference_turns(*(spark.createDataFrame(x, schema) for x in (chosen, rejected)))
    got = {r.conv_id: r for r in assemble(turns).collect()}
    assert got[1].prompt == "<|system|>\ns\n<|user|>\nq\n"
    assert got[1].chosen == "<|assistant|>\ngood\n<|user|>\n\n<|user|>\nlast\n"
    assert got[1].rejected == "<|assistant|>\nbad\n"
    assert [(m.n_chars, m.trained) for m in got[1].chosen_mask] == [(19, True), (10, False), (14, False)]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == ("<|user|>\nsame\n", "", "")
    assert (got[3].prompt, got[3].chosen) == ("", "") and got[3].rejected
    assert preference_turns(*(spark.createDataFrame([], schema) for _ in range(2))).count() == 0


@pytest.mark.parametrize("chunk_chars", [100, 1 << 22])
def test_turns_with_the_same_number_all_stay(spark, chunk_chars):
    """The chat turns are made up for this test; the first conversation is long and repeats numbers."""
    schema = "conv_id long, turn long, role string, text string"
    start = [(1, i // 3, "user", f"question {i:02}") for i in range(40)]
    ends = [[(1, 20, "assistant", f"{side} {i:02}") for i in range(30)] for side in ("good", "bad")]
    short = [(2, 0, "user", "q"), (2, 0, "assistant", "a")]
    sides = [spark.createDataFrame(start + end + short, schema) for end in ends]
    rows = preference_pairs(*sides, chunk_chars=chunk_chars).orderBy("conv_id", "chunk").collect()
    chunks = [r for r in rows if r.conv_id == 1]
    assert [r.chunk for r in chunks] == list(range(len(chunks)))
    assert (len(chunks) > 10) == (chunk_chars == 100)
    if chunk_chars == 100:
        assert max(len(r.prompt + r.chosen + r.rejected) for r in chunks) < 130
    assert "".join(r.prompt for r in chunks) == "".join(f"<|user|>\n{t}\n" for *_, t in start)
    for side, end in zip(("chosen", "rejected"), ends):
        assert "".join(r[side] for r in chunks) == "".join(f"<|assistant|>\n{t}\n" for *_, t in end)
        assert sum(m.trained for r in chunks for m in r[f"{side}_mask"]) == 30
    assert [r.prompt for r in rows if r.conv_id == 2] == ["<|assistant|>\na\n<|user|>\nq\n"]
