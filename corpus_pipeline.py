"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and sample.

Every stage takes the session, the previous stage's output, and the data directory.
All stages pass their input columns through regardless of name, never truncate text, and return
no rows for empty input. Unless a stage says otherwise, null text is treated as empty, other nulls
have no effect, and duplicate rows are all handled identically.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import mixing
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.language import LanguageClassifier
from shelfcast.llm.secret_samples import build_labelled_tokens
from shelfcast.llm.secret_scan import SecretScanner
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.tables import is_held_out, read_corpus_table
from shelfcast.session import build_session
from shelfcast.sources.files import write_table
from shelfcast.sources.outputs import Output
from shelfcast.sources.scratch import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    classifier = LanguageClassifier.fit(docs.filter(~is_held_out()))
    return docs.filter(classifier.accepts(F.col("text")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group to one row with the smallest id. Null ids are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item from ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars``. Rows without secrets are unchanged."""
    scanner = SecretScanner.fit(build_labelled_tokens(docs))
    scanned = docs.select(
        F.struct("*").alias("row"), scanner.redact(F.col("text")).alias("clean")
    )
    row, clean_text = F.col("row"), F.col("clean")
    n_chars = F.when(clean_text != row["text"], F.length(clean_text)).otherwise(
        row["n_chars"]
    )
    redacted = row.withField("text", clean_text).withField("n_chars", n_chars)
    return scanned.select(redacted.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights; ``epoch`` numbers the copies."""
    return mixing.sample_mix(docs, mixing.plan_mix(mixing.compute_document_sizes(docs)))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result for the next.

    Results are persisted under ``output_dir`` if it is given; a stage's intermediate tables
    are cleaned up as soon as it finishes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with Output.of_job(
            spark, output_dir, name
        ).publish() as stage_dir, scratch_scope(spark):
            docs = write_table(
                stage(spark, docs, sf_dir), f"{stage_dir}/documents.parquet"
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output-dir", required=True, help="where each stage's result is stored"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output_dir)
