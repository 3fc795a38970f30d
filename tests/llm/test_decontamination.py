from __future__ import annotations

import random
import re
import string

import pytest

from sessionflow.llm import decontamination
from sessionflow.llm.decontamination import find_benchmark_words, remove_contaminated

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS, ITEMS = "doc_id long, text string, hits string, items int", "item_id long, text string"


def words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def brute(docs: list, items: list, window: int) -> dict:
    found = {}
    for doc_id, text, *_ in docs:
        own, hits, ids = words(text), set(), set()
        for item_id, item in items:
            of = words(item)
            n = min(window, len(of))
            known = {tuple(of[i : i + n]) for i in range(len(of) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in known:
                    hits |= set(range(i, i + n))
                    ids.add(str(item_id))
        found[doc_id] = (len(own), sorted(hits), sorted(ids))
    return found


@pytest.mark.parametrize(("most_broadcast", "shortest"), [(1_000_000, 12), (1_000_000, 1), (0, 6)])
def test_same_hits_as_comparing_every_window(spark, monkeypatch, most_broadcast, shortest):
    monkeypatch.setattr(decontamination, "MOST_BROADCAST", most_broadcast)
    rnd = random.Random(shortest)
    word = lambda: "".join(rnd.choices("abcÉé1", k=3))
    items = [(i, " ".join(word() for _ in range(rnd.randint(shortest, 25)))) for i in range(12)] + [(99, None), (98, "-")]
    docs = []
    for i in range(150):
        text = [word() for _ in range(rnd.randint(0, 60))]
        if i % 2:
            part = words(rnd.choice(items[:12])[1])
            begin = rnd.randrange(len(part))
            at = rnd.randint(0, len(text))
            text[at:at] = [w.upper() if w.isascii() else w for w in part[begin : begin + rnd.randint(5, 20)]]
        docs.append((i, ", ".join(text), "x", 1))
    docs += [(1000, None, "x", 1), (1001, "", "x", 1)]
    table, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    rows = find_benchmark_words(table, benchmark).collect()
    found = {r.doc_id: (r.n_words, sorted(r.hits), r["items"]) for r in rows}
    assert len(rows) == len(docs) and found == brute(docs, items, 10)
    kept = {r.doc_id for r in remove_contaminated(table, benchmark).collect()}
    assert kept == {d for d, (_, hits, _) in found.items() if not hits}


def test_short_items_need_not_remove_documents(spark):
    docs = spark.createDataFrame([(1, "well yes of course", "", 1), (2, "so it is one two three four", "", 1)], DOCS)
    items = spark.createDataFrame([(1, "Yes"), (2, "one two three four")], ITEMS)
    left = lambda **least: {r.doc_id for r in remove_contaminated(docs, items, window=4, **least).collect()}
    assert left() == set() and left(least=4) == {1}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c", "", 1), (None, "a b c", "", 1), (2, "x", "", 1)], DOCS)
    items = spark.createDataFrame([(None, "b c")], ITEMS)
    found = sorted((r.n_words, r.hits, r["items"]) for r in find_benchmark_words(docs, items).collect())
    assert found == [(1, [], []), (3, [1, 2], []), (3, [1, 2], [])]
    assert find_benchmark_words(docs, items.limit(0)).count() == 3
    assert find_benchmark_words(docs.limit(0), items).count() == 0
