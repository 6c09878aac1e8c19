"""Ranked search against its SQL statement and hand-made cases."""

import os

from lapselab.llm import search
from lapselab.llm.tables import read
from tests.llm.helpers import rows, sql_rows

DOCUMENTS = "doc_id long, text string, rank int, score string, item string"


def test_ranks_equal_sql_on_stored_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    want = sql_rows(search.BENCHMARK_NEIGHBOURS, **{t: f"{root}/{t}.parquet" for t in ("documents", "benchmark")})
    assert rows(search.benchmark_neighbours(spark, root)) == rows(want)


def test_ranks_equal_sql_on_odd_rows(spark, monkeypatch):
    # Made-up documents: ties, copies, other alphabets, blanks, a null text and one long text.
    texts = ["blue heron", "blue heron", "Blue-Heron, blue!", None, "", " .. ", "ÉTÉ été 語", "x1 y2", "heron " * 50_000, "tern"]
    documents = spark.createDataFrame([(i, t, 1, "s", "i") for i, t in enumerate(texts * 3)], DOCUMENTS)
    asked = [(1, "Blue heron heron"), (2, None), (3, ""), (4, "ÉTÉ 語"), (5, "nowhere"), (1, "Blue heron heron")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    want = rows(sql_rows(search.BENCHMARK_NEIGHBOURS, documents=documents, benchmark=items))
    assert {r[0] for r in want} == {1, 4}
    for block_bytes, cells in ((1 << 20, 1 << 20), (5, 7)):
        monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(search, "CELLS", cells)
        assert rows(search.best_documents(documents.repartition(4), items)) == want


def test_missing_keys_come_last_and_empty_tables_find_nothing(spark):
    documents = spark.createDataFrame([(None, "blue heron"), (7, "blue heron"), (8, "grey gull"), (9, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "heron")], "item_id long, text string")
    found = search.best_documents(documents, items).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(None, 1, 7), (None, 2, None)]
    assert search.best_documents(documents.limit(0), items).count() == 0
    assert search.best_documents(documents, items.limit(0)).count() == 0
