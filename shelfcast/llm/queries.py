"""Queries that run each corpus operator on a full table, returning one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import mixing, warc
from shelfcast.llm.chat_digests import chat_digests
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.embeddings import embedding_components
from shelfcast.llm.language import LanguageClassifier
from shelfcast.llm.licenses import find_licenses
from shelfcast.llm.repeats import remove_duplicate_substrings
from shelfcast.llm.secret_samples import build_labelled_tokens
from shelfcast.llm.simhash import simhash_components
from shelfcast.llm.tables import is_held_out, read_corpus_table
from shelfcast.sources.outputs import Output


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a mix of 150% of the corpus.

    Source weights cycle through 5, 2 and 1, and no document is sampled more than twice.
    """
    sizes = mixing.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return mixing.describe_mix(sizes, mixing.plan_mix(sizes))


def _per_document(documents: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Return every ``doc_id`` with its ``findings`` rows as a sorted, possibly empty, array."""
    sorted_findings = F.sort_array(
        F.collect_list(F.struct(*findings.drop("doc_id").columns))
    )
    grouped = findings.groupBy(F.col("doc_id").alias("found_in")).agg(
        sorted_findings.alias(name)
    )
    joined = documents.select("doc_id").join(
        grouped, F.expr("doc_id <=> found_in"), "left"
    )
    return joined.select("doc_id", F.coalesce(name, F.array()).alias(name))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license notices detected in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _per_document(documents, find_licenses(documents), "notices").select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_distinct("notices.license"), ",").alias("licenses"),
        F.array_max("notices.containment").alias("containment"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best alignment score."""
    documents = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return _per_document(documents, matches, "leaks").select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.score"), F.lit(0.0)).alias("score"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC files and return the records read back from them."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    with Output.of_job(spark, output_dir, "archives").publish() as folder:
        warc.write_archives(
            pages.withColumnRenamed("html", "payload"), f"{folder}/warc"
        )
    records = warc.resolve_revisits(
        warc.read_archives(spark, f"{folder}/warc", payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings seen earlier in the corpus."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation and hash the turns and loss text parsed back from it."""
    return chat_digests(read_corpus_table(spark, data_dir, "conversations"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the training split and predict the language of every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    classifier = LanguageClassifier.fit(documents.filter(~is_held_out()))
    prediction = classifier.predict(F.col("text")).alias("guess")
    predictions = documents.select(
        "doc_id", is_held_out().alias("held_out"), prediction
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate cluster."""
    components = simhash_components(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))
