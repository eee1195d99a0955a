"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CLASHING_COLUMNS = """
bucket bytes clean copies count draw fingerprint found node place row score size start target tile
""".split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta te to na ni ma mo ra ri sa shi".split(),
    "zu": "sch ung keit ver zu ein ich ber pf tz ö ä".split(),
    "ру": "ра ско ние ов при ть ло да же мы".split(),
}


def generate_text(seed: object, n_words: int, language: str = "ka") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def make_documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from tuples of the schema's leading columns.

    ``CLASHING_COLUMNS`` are added to expose column name collisions.
    """
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    df = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))
    return with_clashing_columns(df.repartition(n_partitions))


def reference_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
