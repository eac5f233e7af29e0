import os

import corpus_pipeline
from tidemark.llm.tables import read_table


def test_stages_keep_the_columns_of_documents(spark, sf0001, odd_docs, no_docs):
    docs = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, odd_docs, no_docs):
            assert stage(spark, table, sf0001).columns == table.columns, name
    assert os.path.basename(corpus_pipeline.__file__) == "corpus_pipeline.py"


def test_run(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert 100 < len({r.doc_id for r in rows}) < 200
    assert sorted(r.start for r in rows)[0] == 0
