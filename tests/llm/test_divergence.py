"""Source divergence against its SQL statement."""

import os

import numpy as np

from lapselab.llm import divergence
from tests.llm.helpers import rows, sql_rows


def test_stored_documents_equal_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    want = sql_rows(divergence.SOURCE_DIVERGENCE, documents=f"{root}/documents.parquet")
    assert rows(divergence.document_sources(spark, root)) == rows(want)


def test_odd_documents_equal_sql(spark):
    # Made-up documents: null fields, a group without terms, a language without common terms, copies and ties.
    random = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "abcdé" for b in "xyzÉ語"]
    texts = [(i, " ".join(random.choice(words[i % 4 :], 30)), "en", f"s{i * i % 7}", "t", 1) for i in range(120)]
    texts += [(1, "ax Ay 12", None, None, "t", 1)] * 12 + [(2, None, "en", "silent", "t", 1), (3, "rare", "fr", "a", "t", 1), (None, "", "fr", None, "t", 1)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, term string, n int")
    want = sql_rows(divergence.SOURCE_DIVERGENCE, documents=documents)
    assert rows(divergence.source_divergence(documents.repartition(5))) == rows(want)
    assert divergence.source_divergence(documents.limit(0)).count() == 0
