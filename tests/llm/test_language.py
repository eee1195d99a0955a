"""Test language identification against set arithmetic, exact kernel ridge and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.language import (
    Landmarks,
    LanguageClassifier,
    nystrom_ridge,
    ngram_presence_matrices,
)
from shelfcast.llm.queries import language_report
from shelfcast.llm.tables import is_held_out
from tests.llm.corpora import SYLLABLES, make_documents, generate_text


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f"   {text.lower()}   "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    texts = ["Banana", "banana banana", "bandana", "дом", "x"]
    presence = np.vstack(list(ngram_presence_matrices(pa.array(texts), 3)))
    active_features = np.flatnonzero(presence.any(axis=0))
    kernel = Landmarks(active_features, presence[:, active_features]).kernel([presence])
    ngram_sets = [extract_ngrams(text) for text in texts]
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets] for a in ngram_sets
    ]
    assert kernel == pytest.approx(np.array(expected))


def test_nystrom_ridge_is_exact_when_all_examples_are_landmarks():
    rng = np.random.default_rng(0)
    points = rng.random((12, 30))
    targets = rng.random((12, 3))
    points[1] = points[0]
    kernel = points @ points.T
    exact_weights = np.linalg.solve(kernel + 0.3 * np.eye(12), targets)
    assert kernel @ nystrom_ridge(kernel, kernel, targets, 0.3) == pytest.approx(
        kernel @ exact_weights
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    report = sorted(language_report(spark, sample_dir).collect())
    labels = dict(docs_df.select("doc_id", "lang").collect())
    is_correct = [row.lang_pred == labels[row.doc_id] for row in report if row.held_out]
    assert len(is_correct) > 150 and np.mean(is_correct) >= 0.98
    assert all(0 <= row.score <= 1 for row in report)

    mislabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(language_report(spark, str(tmp_path)).collect()) == report


def test_classifier_handles_edge_cases_and_class_imbalance(spark):
    rows = [
        (n, generate_text(n, 40, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    rows += [(n, generate_text(n, 40), "ka") for n in range(600)] + [
        (None, generate_text(0, 40), "ka")
    ] * 300
    rows += [(1, None, "xx"), (2, "123", "yy"), (3, generate_text(3, 9), None)]
    classifier = LanguageClassifier.fit(make_documents(spark, rows), max_examples=100)
    assert classifier.languages == sorted(SYLLABLES)

    cases = {
        None: "und",
        "": "und",
        "12 _ ½ 😀": "und",
        generate_text("a", 100000, "zu"): "zu",
    }
    cases |= {generate_text("b", 4, lang).upper(): lang for lang in SYLLABLES}
    cases["0 " * 200000 + generate_text("end", 20, "ру")] = "ру"
    docs_df = make_documents(spark, list(enumerate(cases)))
    text = F.col("text")
    scored_df = docs_df.select(
        "doc_id", classifier.predict(text), classifier.accepts(text)
    )
    actual = sorted(scored_df.collect())
    assert [prediction.lang_pred for _, prediction, _ in actual] == list(cases.values())
    assert [accepted for *_, accepted in actual] == [
        lang != "und" for lang in cases.values()
    ]

    unseen_languages_df = make_documents(
        spark, [(1, "今天天气很好，我们去公园散步。"), (2, "Καλημέρα σε όλους σας")]
    )
    assert unseen_languages_df.filter(classifier.accepts(text)).isEmpty()


def test_classifier_without_labels_predicts_und_and_rejects_only_non_alphabetic_text(
    spark,
):
    docs_df = make_documents(spark, [(1, "word"), (2, "42")])
    classifier = LanguageClassifier.fit(docs_df)
    text = F.col("text")
    actual = docs_df.select(
        "doc_id", classifier.predict(text), classifier.accepts(text)
    ).collect()
    assert sorted(actual) == [(1, ("und", 0.0), True), (2, ("und", 0.0), False)]
