from __future__ import annotations

import random

import pytest

from sessionflow.llm import repeats
from sessionflow.llm.repeats import remove_repeats, window_lengths


def expected(rows: list[tuple], size: int) -> list[tuple]:
    """Every window looked up by its words."""
    split = [(d, (t or "").encode().split()) for d, t, *_ in rows]
    order = lambda d: float("inf") if d is None else d
    first: dict[tuple, float] = {}
    for d, words in split:
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            first[window] = min(first.get(window, float("inf")), order(d))
    out = []
    for d, words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i : i + size])] < order(d):
                gone.update(range(i, i + size))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((d, len(words), len(gone), kept))
    return sorted(out, key=str)


def texts(seed: int) -> list[tuple]:
    """Made-up texts that share passages of many lengths, some of them all."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["a", "b", "C", "c", "dé"]) + rnd.choice("xyz")
    passages = [[word() for _ in range(rnd.randint(3, 60))] for _ in range(12)]
    out = []
    for i in range(150):
        words = [word() for _ in range(rnd.randint(0, 25))]
        for _ in range(rnd.randint(0, 3)):
            passage = rnd.choice(passages)
            cut = rnd.randint(0, len(passage))
            at = rnd.randint(0, len(words))
            words[at:at] = passage[cut // 2 :]
        out.append((i * 7 % 150, rnd.choice([" ", "\n", " \t"]).join(words)))
    same = " ".join(["ha"] * 70)
    out += [(500, same), (501, same), (501, same), (None, same), (None, same), (502, None), (503, ""), (504, " \n")]
    return [(*r, None, "x") for r in out]


@pytest.mark.parametrize(("words", "shortest"), [(12, 20), (12, 3), (13, 1), (50, 20), (1, 20)])
def test_kept_words_equal_those_of_a_direct_search(spark, monkeypatch, words, shortest):
    monkeypatch.setattr(repeats, "SHORTEST", shortest)
    monkeypatch.setattr(repeats, "BATCH_CHARS", 2_000)
    rows = texts(words)
    docs = spark.createDataFrame(rows, "doc_id long, text string, batch string, bucket string").repartition(4)
    found = sorted((tuple(r) for r in remove_repeats(docs, words).collect()), key=str)
    assert found == expected(rows, words)
    assert any(r[2] for r in found)


def test_lengths_double_up_to_the_asked_one_and_an_empty_table_is_kept(spark):
    assert window_lengths(50) == [25, 50]
    assert window_lengths(170) == [22, 43, 85, 170]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
