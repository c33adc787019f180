"""Small made-up documents with everything that tables of texts can hold wrongly."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, document string, key int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark):
    """Copies, near copies, repeated rows and keys, NULLs, empty and very long texts.

    Two columns have names that the operators use inside.
    """
    base = words(1, 120)
    texts = [(1, base), (2, base), (3, base.replace(" ", "  ") + " \n"), (4, base + " changed"),
             (5, words(2, 90) + "\n" + words(1, 40)), (6, ""), (7, None), (8, " \t\n "), (None, base),
             (None, None), (9, "one"), (10, "one"), (11, words(3, 30_000)), (12, "x" * 50_000),
             (13, words(4, 60)), (13, words(4, 60)), (13, words(5, 60)), (14, "a\n\nb\r\n\x1c c\u00a0d")]
    texts += [(20 + i, f"Shared LINE \n{words(30 + i, 8)}\n\tshared line") for i in range(12)]
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in texts], SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def known(df) -> list[tuple]:
    return [(r.doc_id, r.text) for r in df.collect()]
