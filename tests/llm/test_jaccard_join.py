from __future__ import annotations

import random
import time
import tracemalloc
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from sessionflow.llm import jaccard_join
from sessionflow.llm.jaccard_join import find_links, link_documents, one_per_group

SCHEMA = "doc_id long, text string, keys string, block long"


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list[tuple]) -> dict:
    """Every pair compared, groups merged until nothing changes."""
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {d: d for d in sets}
    links = [
        (a, b) for a, b in combinations(sets, 2) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    while changed := [(a, b) for a, b in links if group[a] != group[b]]:
        for a, b in changed:
            group[a] = group[b] = min(group[a], group[b])
    return {d: (len(sets[d]), group[d]) for d in sets}


def texts(seed: int, bases: int, copies: int) -> list[tuple]:
    """Made-up texts: variants of a few texts with more and more words changed, near the threshold."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdefg", k=3))
    shared = [word() for _ in range(40)]
    out = []
    for _ in range(bases):
        base = [word() for _ in range(rnd.choice([3, 5, 8, 40, 120]))]
        base += shared if rnd.random() < 0.5 else []
        for _ in range(rnd.randint(1, copies)):
            text = list(base)
            for _ in range(rnd.randint(0, 4)):
                text[rnd.randrange(len(text))] = word()
            out.append(rnd.choice([" ", "\n", "\t "]).join(text))
    rnd.shuffle(out)
    return [(i * 3 + 1, t, None, 7) for i, t in enumerate(out)]


@pytest.mark.parametrize("part_shingles", [2_000_000, 300])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part_shingles):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part_shingles)
    monkeypatch.setattr(jaccard_join, "BUCKET_CHARS", 9_000)
    monkeypatch.setattr(jaccard_join, "BATCH_CHARS", 5_000)
    rows = texts(part_shingles, 60, 12)
    rows += [(10_001, None, None, 1), (10_002, "", "x", 1), (10_003, " \n", "x", 1), (10_004, "One two", "", 1), (10_005, "one\ttwo ", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    assert found == expected(rows)
    kept = {r.doc_id for r in one_per_group(docs).collect()}
    assert kept == {d for d, (_, c) in found.items() if c == d}


def test_one_row_stays_whatever_its_id(spark):
    text, other = " ".join(map(str, range(50))), " ".join(map(str, range(100, 150)))
    rows = [(None, text, "a", 1), (None, text, "b", 1), (5, text, "c", 1), (5, text, "d", 1), (None, other, "e", 1), (None, other, "e", 1)]
    rows += [(7, None, "f", 1), (7, None, "f", 1)]
    kept = one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, other), (5, text), (7, ""), (7, "")]


def test_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    rows = [(None, text, None, 1), (5, text, None, 1), (5, text, None, 1), (9, text.replace("49", "x"), None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in link_documents(docs).collect())
    assert found == [(0, 46, None), (5, 46, 5), (5, 46, 5), (9, 46, 5)]
    assert link_documents(docs.limit(0)).collect() == []


def test_many_near_copies_are_gathered_without_comparing_all_pairs():
    """Made-up variants of one text, half of them too far from all others to link."""
    rnd, n = np.random.default_rng(1), 1_500
    base, sets = np.sort(rnd.integers(0, 1 << 63, 400, np.uint64)), []
    for _ in range(n):
        kept = np.ones(404, bool)
        for at in rnd.integers(0, 400, rnd.integers(0, 25)):
            kept[at : at + 5] = False
        sets.append(base[kept[:400]])
    began = time.process_time()
    links = find_links(np.arange(n), np.full(n, 400), sets, 75)
    assert time.process_time() - began < 15
    held = np.array([np.isin(base, s) for s in sets], np.float32)
    linked = 175 * (held @ held.T) >= 75 * 800
    found, true = np.arange(n), np.arange(n)
    for a, b in links:
        assert linked[a, b]
        found[found == found[a]] = found[b]
    while (least := np.where(linked, true, n).min(axis=1).clip(max=true)).tolist() != true.tolist():
        true = least
    assert len(set(zip(found.tolist(), true.tolist()))) == len(set(found.tolist())) == len(set(true.tolist()))


def test_packing_shingles_takes_little_memory(monkeypatch):
    context = SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0))
    monkeypatch.setattr(jaccard_join, "TaskContext", context)
    docs, words = 50, 20_000
    made_up = [" ".join(map(str, range(i * words, (i + 1) * words))) for i in range(docs)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(docs)), "text": made_up})
    send = jaccard_join._send_shingles(5, 8)
    next(send(iter([batch.slice(0, 1)])))  # makes the tables that stay
    tracemalloc.start()
    for _ in send(iter([batch])):
        peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * docs * words


def test_long_texts_reach_workers_in_small_batches(spark, tmp_path, monkeypatch):
    made = jaccard_join._send_shingles

    def noting(words, buckets):
        def send(batches):
            def noted():
                for batch in batches:
                    (tmp_path / f"{batch.column('doc_id')[0]}").write_text(str(batch.nbytes))
                    yield batch

            return made(words, buckets)(noted())

        return send

    monkeypatch.setattr(jaccard_join, "_send_shingles", noting)
    docs = spark.range(0, 16, 1, 1).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 150000) as text")
    assert link_documents(docs).count() == 16
    sizes = [int(p.read_text()) for p in tmp_path.iterdir()]
    assert len(sizes) > 1 and max(sizes) < 8_000_000
