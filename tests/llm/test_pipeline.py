"""The stages from raw documents to tokens on a small table with known faults."""

from __future__ import annotations

import random

import llm_rows

import corpus_pipeline


def test_each_fault_is_mended_and_clean_documents_stay(spark, tmp_path):
    """Insults are invented words here."""
    rng = random.Random(5)
    item = llm_rows.words(1, 40)
    rows = [(i, llm_rows.words(100 + i, 60)) for i in range(300)]
    for i in range(300, 400):
        said = llm_rows.words(100 + i, 40).split() + rng.choices(["grumf", "zibbel", "quorx"], k=8)
        rows.append((i, " ".join(rng.sample(said, len(said)))))
    rows += [(400, rows[0][1] + " end"), (401, llm_rows.words(2, 20) + " " + item), (402, None), (403, "")]
    rows = [(i, "Menu\n" + t if 10 <= i < 30 else t) for i, t in rows]
    columns = "doc_id long, text string, toxic string, `n.lines` string, n_lines string, leaks string"
    spark.createDataFrame([(*r, "a", "b", None, "c") for r in rows], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 300)) for i in range(400) if i % 2], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(300), 402, 403}
    assert {tuple(r)[2:6] for r in got.values()} == {("a", "b", None, "c")}
    assert all(got[i].text == rows[i][1].removeprefix("Menu\n") for i in range(300))
    assert got[5].n_tokens > 60 and got[403].n_tokens == 0
