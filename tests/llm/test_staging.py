from __future__ import annotations

from sessionflow.llm.staging import Stage


def test_forgotten_tables_leave_their_paths_taken(spark):
    stage = Stage(spark, "staging-test")
    for n in range(12):  # each table is garbage before the next is written
        assert stage.keep(spark.range(n), "rows").count() == n
    kept, gone = stage.keep(spark.range(3), "rows"), stage.keep(spark.range(4), "rows")
    stage.drop(gone)
    assert kept.count() == 3
