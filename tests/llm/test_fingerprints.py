from __future__ import annotations

import random

from pyspark.sql import functions as F

from sessionflow.llm.fingerprints import build_lexicon, fingerprint, likeness


def test_likeness_of_edits_and_strangers(spark):
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(3000)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.choice([60, 300, 2000]))) for _ in range(300)]
    rows = [(i, t, t[: len(t) * 9 // 10] + " new words", texts[i - 1], "x") for i, t in enumerate(texts)]
    rows += [(900, None, "", "", "x"), (901, "zz", "zz", None, "x"), (901, "zz", "zz", None, "x"), (None, texts[0], texts[0], "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string, term string")
    prints = fingerprint(docs, ["text", "edited", "other"], build_lexicon(docs, 0.001, 0.9))
    near = [likeness(F.col("text"), F.col(c)).alias(f"near_{c}") for c in ("edited", "other")]
    found = prints.select("doc_id", "text", *near).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) and by_id[None].text == by_id[0].text
    assert by_id[900].near_edited == by_id[901].near_edited == by_id[None].near_edited == 1.0
    edits, others = ([r[c] for r in found if r.doc_id is not None and r.doc_id < 900] for c in ("near_edited", "near_other"))
    assert sum(edits) / 300 > 0.4 and sum(others) / 300 < 0.05
    assert fingerprint(docs.limit(0), ["text"], build_lexicon(docs.limit(0))).collect() == []
