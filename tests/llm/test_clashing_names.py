from __future__ import annotations

from sessionflow.llm.decontamination import remove_contaminated
from sessionflow.llm.jaccard_join import one_per_group

NAMES = "doc_id long, text string, gone string, copy string, hit string, kept string"


def test_filters_keep_columns_of_any_name(spark):
    text = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in enumerate([text, text, "other words"])], NAMES)
    benchmark = spark.createDataFrame([("q", text)], "item_id string, text string")
    clean, single = remove_contaminated(docs, benchmark), one_per_group(docs)
    assert clean.columns == single.columns == docs.columns
    assert [r.doc_id for r in clean.collect()] == [2]
    assert sorted(r.doc_id for r in single.collect()) == [0, 2]
