"""Stages of the corpus pipeline on rows whose ids are missing or shared."""

import corpus_pipeline
from statloom.llm import queries, toxicity

SCHEMA = "doc_id long, text string, source string"


def test_only_toxic_rows_are_rejected(spark, monkeypatch):
    # A harmless stand-in for abuse, made up for the test.
    def model(spark, folder, docs):
        return toxicity.Lexicon({"turnip": 9.0}, -1.0, 0.0), toxicity.Restorer.from_counts(toxicity.trigram_counts(docs))

    monkeypatch.setattr(queries, "toxicity_model", model)
    rows = [(None, "a turnip", "a"), (None, "a river", "a"), (1, "one turnip", "b"), (1, "one river", "b"), (2, None, None)]
    kept = corpus_pipeline.reject_toxic(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "source"]
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]}


def test_one_row_of_each_near_copy_stays(spark):
    # Texts that differ in case alone have one fingerprint.
    rows = [(None, "One two three four five", "a"), (None, "one two three four five", "a"), (3, "ONE two three four five", "a"),
            (3, "other words stand in this text here", "a"), (None, "six seven eight nine ten", "b"), (None, "Six seven eight nine ten", "b"),
            (7, "red green blue white black", "c"), (7, "Red green blue white black", "c")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "")
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept.collect()) == [
        (0, rows[4][1]), (3, rows[0][1].lower()), (3, rows[3][1]), (7, rows[6][1])]
