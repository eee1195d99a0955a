"""Tests for the corpus pipeline and reports, using synthetic documents and a fake credential."""

import subprocess
import sys
from unittest import mock

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.tables import read_corpus_table
from shelfcast.sources.scratch import materialize
from tests.llm.corpora import SYLLABLES, make_documents, generate_text

PYTHON_UDF_JOBS = [
    queries.contamination_report,
    queries.archived_pages,
    queries.repeat_report,
    queries.language_report,
    queries.simhash_groups,
    queries.embedding_groups,
]


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "benchmark", "pages", "embeddings", "conversations"):
        df = read_corpus_table(spark, small_dir, name)
        df.limit(0).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_or_redacts_only_expected_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 40)
    secret = "0123456789abcdef" * 2
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    languages = enumerate([*SYLLABLES] * 20)
    clean_rows = [
        (n, generate_text(n, 300, lang), lang, f"s{n % 4}") for n, lang in languages
    ]
    clean_rows += [(60, generate_text("long", 50000), None, None)]
    dirty_rows = [
        (100, None, "ka", "s0"),
        (101, "", "ka", "s0"),
        (102, "1 2 3", "ka", "s0"),
        (103, clean_rows[0][1].upper(), "ka", "s1"),
        (104, clean_rows[60][1] + " more", "ka", "s1"),
        (None, generate_text("no id", 50), "ka", "s1"),
        clean_rows[1],
        (
            105,
            f"{generate_text(105, 200)} {benchmark_text.replace(' ', ' um ', 4)}",
            "ka",
            "s2",
        ),
        (106, f"{generate_text(106, 200)} token={secret}", "ka", "s3"),
    ]
    input_df = docs_df = make_documents(spark, clean_rows + dirty_rows)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids.append({row.doc_id for row in dropped_df.collect()})
    assert dropped_ids == [{100, 101, 102}, {103, 104, None, 1}, {105}, set()]
    (redacted,) = docs_df.exceptAll(input_df).collect()
    assert redacted.text == f"{generate_text(106, 200)} token=[REDACTED]"
    assert redacted.n_chars == len(redacted.text)


def test_pipeline_output_has_no_secrets_or_duplicates_within_epoch(spark, small_dir):
    mixed_pdf = corpus_pipeline.run(spark, small_dir).toPandas()
    assert set(mixed_pdf.epoch) == {0, 1}
    assert not mixed_pdf.duplicated(["text", "epoch"]).any()
    assert not mixed_pdf.text.str.contains("[0-9a-f]{24}").any()
    assert mixed_pdf.doc_id.nunique() > 120


@pytest.mark.parametrize("query", [*PYTHON_UDF_JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("query", [*PYTHON_UDF_JOBS])
def test_report_has_one_row_per_id_and_self_contained_udfs(spark, small_dir, query):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_payload(serializer, command):
        payload = original_dumps(serializer, command)
        if not isinstance(command, Broadcast):
            payloads.append(payload)
        return payload

    with mock.patch.object(CloudPickleSerializer, "dumps", capture_payload):
        report_df = query(spark, small_dir)
    id_column = report_df.columns[0]
    table_by_id_column = {
        "page_id": "pages",
        "vec_id": "embeddings",
        "conv_id": "conversations",
    }
    table_name = table_by_id_column.get(id_column, "documents")
    ids_df = (
        read_corpus_table(spark, small_dir, table_name).select(id_column).distinct()
    )
    assert sorted(row[0] for row in report_df.collect()) == sorted(
        row[0] for row in ids_df.collect()
    )
    assert bool(payloads) == (query in PYTHON_UDF_JOBS)
    unpickle_script = "import pickle, sys; sys.modules['shelfcast'] = None; pickle.load(sys.stdin.buffer)"
    for payload in payloads:
        subprocess.run(
            [sys.executable, "-c", unpickle_script],
            input=payload,
            check=True,
            timeout=120,
        )


def test_all_stages_tolerate_invalid_utf8(spark, small_dir):
    corrupted_text = F.concat("text", F.unhex(F.lit("20C320FF")).cast("string"))
    docs_df = make_documents(
        spark, [(n, generate_text(n, 30), "ka") for n in range(5)]
    ).withColumn("text", corrupted_text)
    docs_df = docs_df.withColumn("doc_id", F.col("doc_id").cast("int"))
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_dir))
    assert docs_df.where("epoch = 0").count() == 5
