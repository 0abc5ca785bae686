"""The corpus pipeline from end to end, on small tables made up here."""

import corpus_pipeline
from tests.llm.test_operators import text_of

SCHEMA = "doc_id bigint, text string, lang string, row_key int"


def test_each_stage_drops_what_it_should(spark, tmp_path):
    first, other, item = text_of(1, 200), text_of(2, 150), text_of(3, 30)
    docs = [(1, first, "en", 7), (2, first.replace(" ", "\n ", 3), "en", 7), (3, first + " more", None, None),
            (4, f"{text_of(4, 80)} {item} {text_of(5, 80)}", "en", 7), (5, "123 456", "en", 7), (6, None, "en", 7),
            (7, "", None, 7), (8, other, "en", 7)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {1, 8}


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
