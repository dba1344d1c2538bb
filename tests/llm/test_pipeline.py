"""Test the corpus pipeline end to end. "Grubwort" is a made-up insult used as toxic content."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from barloom.llm.documents import use_small_batches
from tests.llm.corpus import documents, random_text, sorted_rows, with_typos

FOOTER = "\nSubscribe to our newsletter"


def write_corpus(spark, data_dir, rows, labels):
    docs = documents(spark, rows, ("doc_id", "text", "lang", "source"), clashing=True)
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    rows = [
        (n, random_text(n, 80) + " grubwort" * (n % 5 == 0) + FOOTER, "en", "ab"[n % 2])
        for n in range(150)
    ]
    rows += [
        (200, with_typos(random_text(1, 80), 0, 1), "en", "a"),
        (201, None, None, None),
        (202, "", "en", "a"),
    ]
    rows += [
        (None, random_text(203, 30), "en", "b"),
        (204, random_text(204, 30), "en", "b"),
        (204, random_text(204, 30), "en", "b"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(120)]
    )
    tokens = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()

    stages = [
        spark.read.parquet(f"{data_dir}/out/{name}/attempt-0000")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage.schema == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        for stage in stages
    )
    non_toxic, line_deduped, doc_deduped, mixed = (stage.collect() for stage in stages)
    assert {row[0] for row in rows} - {row.doc_id for row in non_toxic} == set(
        range(0, 150, 5)
    )
    assert len(line_deduped) == len(non_toxic) and [
        row.doc_id for row in line_deduped if FOOTER in row.text
    ] == [1]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert len(doc_deduped) == len(line_deduped) - 3 and not {200, 202} & {
        row.doc_id for row in doc_deduped
    }
    word_counts = {
        source: sum(len(row.text.split()) for row in mixed if row.source == source)
        for source in "ab"
    }
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.03)
    assert sorted_rows([row.doc_id] for row in tokens) == sorted_rows(
        [row.doc_id] for row in mixed
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in tokens)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").count() == len(
        tokens
    )


def test_limits_arrow_batch_size_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    use_small_batches(session)
    texts = session.range(0, 24, 1, 1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    assert max(row.n for row in sizes.collect()) <= 5
    session.conf.set(config_key, "9m")
    use_small_batches(session)
    assert session.conf.get(config_key) == "9m"


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
