from __future__ import annotations

import random
from collections import Counter

import pytest

from sessionflow.llm import spelling
from sessionflow.llm.spelling import group_spellings, text_words


def apart_by_one(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: list[str], length: int, least: int, times: int) -> dict:
    """Every pair compared."""
    n = {w: k for w, k in Counter(words).items() if len(w) >= length and k >= least}
    near = {w: [v for v in n if apart_by_one(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= times * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("most", [1000, 3])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "MOST_WORDS", most)
    rnd = random.Random(most)
    # made-up words over few letters, so that many are near each other; two of them long
    base = {"".join(rnd.choices("abé", k=rnd.choice([2, 3, 4, 5]))) for _ in range(120)} | {"a" * 3000, "a" * 3001}
    words = [w for w in sorted(base) for _ in range(rnd.choice([1, 2, 3, 12, 70]))]
    rows = [(w, "x", 1) for w in words] + [(None, "y", 2), ("", "y", 2)]
    table = spark.createDataFrame(rows, "word string, near string, n int").repartition(5)
    found = group_spellings(table, least_length=3, least_count=2, times=5).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(words, 3, 2, 5)


def test_words_of_texts_and_an_empty_table(spark):
    docs = spark.createDataFrame(
        [(1, "Été ÉTÉ été2can't", "w"), (2, None, "w"), (3, "", None)], "doc_id long, text string, word string"
    )
    assert [tuple(r) for r in text_words(docs).collect()] == [(1, w) for w in ("Été", "ÉtÉ", "été", "can", "t")]
    assert group_spellings(text_words(docs.limit(0))).collect() == []
