import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns
        assert 0.5 * left < docs.count() <= left
        left = docs.count()
    pieces = corpus_pipeline.run(spark, tables)
    assert pieces.select("doc_id").distinct().count() == left
