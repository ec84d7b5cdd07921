"""Each stage of the corpus pipeline on odd rows, clashing column names and an empty table."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from arenalake.llm import jaccard_join

# Names that operators use for columns of their own.
CLASHING = ["drops", "stays", "n_lines", "n_dropped", "quality_score", "row", "line", "component_id", "n_shingles", "key", "start", "a.b"]

PROSE = "the river runs past the old mill and the people of the village walk there every evening with their dogs"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; every clashing column holds 777."""
    texts = [PROSE, PROSE, None, "", f"Terms apply\n{PROSE} and then go home by the road along the fields", "Terms apply", "password = hX93kd82Lq\nmore text", *["Terms apply\nown %d" % i for i in range(10)]]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n_chars", F.char_length("text").cast("long"))
    return table.withColumns({c: F.lit(777) for c in CLASHING})


def _texts(kept, docs):
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(r[c] == 777 for r in rows for c in CLASHING)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_good_documents_keep_their_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({c: F.lit(777) for c in CLASHING})
    kept = pipeline.good_documents(spark, docs, odd)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count() and kept.exceptAll(docs).count() == 0


def test_shared_lines_stay_in_one_document(spark, docs):
    kept = _texts(pipeline.without_shared_lines(spark, docs, ""), docs)
    assert sum("Terms apply" in t for t in kept.values()) == 1
    assert kept[0] == PROSE and kept[2] == "" and kept[3] == "" and {f"own {i}" for i in range(10)} <= {t.split("\n")[-1] for t in kept.values()}


def test_one_of_each_group_stays(spark, docs):
    kept = _texts(pipeline.one_of_each_group(spark, docs, ""), docs)
    assert set(kept) == set(range(17)) - {1}


def test_no_text_is_lost_where_rows_share_an_id(spark):
    docs = spark.createDataFrame([(1, PROSE), (5, PROSE), (5, "quite another text that only this row has"), (6, PROSE)], "doc_id long, text string")
    kept = {r["text"] for r in pipeline.one_of_each_group(spark, docs, "").collect()}
    assert kept == {PROSE, "quite another text that only this row has"}
    assert jaccard_join.near_duplicates(docs).count() == 4


def test_secrets_go_and_prose_stays(spark, docs):
    """The credentials are made up."""
    assert _texts(pipeline.without_secrets(spark, docs, ""), docs)[6] == "[secret]\nmore text"
    harmless = ["the secret: understanding people", "password=getpass.getpass()", "token = settings.SECRET_KEY"]
    secret = ["password=Tr0ub4dor&3x", "api_key: 9f8e7d6c5b4a", "secret = kqzxvwjq", "pwd=xK9#vQ2!mZ7p"]
    rows = spark.createDataFrame(list(enumerate(harmless + secret)), "doc_id long, text string")
    got = [r["text"] for r in pipeline.without_secrets(spark, rows, "").orderBy("doc_id").collect()]
    assert got[:3] == harmless and all(t.startswith("[secret]") for t in got[3:])


def test_sequences_hold_every_document(spark, docs):
    packed = pipeline.training_sequences(spark, docs, "")
    assert {r[0] for r in packed.select("doc_id").collect()} == set(range(17))


def test_stages_after_the_first_take_an_empty_table(spark, docs):
    for _, stage in pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), "").count() == 0
