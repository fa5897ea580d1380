"""The stages of the corpus pipeline on small invented tables."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_unlabelled_documents_are_an_error(spark):
    docs = spark.createDataFrame([(i, "the cat and the dog", None, None, 1) for i in range(3)], SCHEMA)
    with pytest.raises(ValueError, match="label some"):
        corpus_pipeline.known_language(spark, docs, "")
    assert corpus_pipeline.known_language(spark, docs.where("false"), "").count() == 0


def test_one_document_of_each_text_stays(spark):
    docs = spark.createDataFrame([(1, "a b", None, "x", 3), (2, "a  b", None, "y", 4), (3, "c", None, None, 1)], SCHEMA)
    kept = corpus_pipeline.distinct_texts(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}


def test_one_document_of_each_content_stays(spark):
    words = [f"w{i * i % 97}" for i in range(400)]
    texts = [" ".join(words), " ".join(words) + " end", "something else", None]
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.distinct_contents(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 2, 3}
