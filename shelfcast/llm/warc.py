"""Read and write WARC files with payload deduplication.

Among pages with the same payload, one is archived as a response and the others as revisit records
that refer to it. Both writing and reading match the two by digest, shuffling only the headers.
"""

import gzip
import io
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.expressions import null_to_empty
from shelfcast.llm.keys import skew_join_groups, look_up, deduplicate_by_key
from shelfcast.llm.warc_records import (
    PAGE_ID_FIELD,
    digest,
    format_record,
    parse_records,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.files import list_names, resolve_hadoop_path
from shelfcast.sources.scratch import materialize

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_BATCH_RECORDS = 256
_RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def _find_canonical_responses(headers: DataFrame, *columns: str) -> DataFrame:
    """Return each digest's record count (``copies``) and largest-id response (``original``)."""
    response = F.when(F.col("record_type") == "response", F.struct("page_id", *columns))
    return headers.groupBy("payload_digest").agg(
        F.max(response).alias("original"), F.count("*").alias("copies")
    )


def plan_records(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Add revisit columns ``refers_to`` and ``refers_to_url`` to ``(page_id, url, payload)`` rows.

    Among identical payloads of at least ``min_payload_bytes``, the page with the largest id is the
    response and has nulls in both columns. A null payload is treated as empty, rows with a null id
    are dropped, and rows are deduplicated by id.
    """
    pages = deduplicate_by_key(pages, "page_id", "payload", "url")
    pages = pages.withColumn("payload", null_to_empty("payload").cast("binary"))
    headers = materialize(
        pages.where(F.length("payload") >= min_payload_bytes).select(
            "page_id",
            "url",
            F.unhex(F.sha1("payload")).alias("payload_digest"),
            F.lit("response").alias("record_type"),
        )
    )
    canonical = materialize(
        _find_canonical_responses(headers, "url").where("copies > 1")
    )
    revisits = materialize(
        skew_join_groups(headers, canonical, "payload_digest")
        .where("page_id != original.page_id")
        .select(
            "page_id",
            F.col("original.page_id").alias("refers_to"),
            F.col("original.url").alias("refers_to_url"),
        )
    )
    return pages.join(revisits, "page_id", "left")


def _compress(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Compress each record as a gzip member, omitting the trailing zero byte the writer appends."""

    def compress_record(page: dict) -> bytes:
        member = gzip.compress(format_record(**page, date=date), level, mtime=0)
        # A member ends with its uncompressed size, so from 16 MB on its last byte is nonzero.
        # Append an empty member in that case to supply the zero byte.
        return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[
            :-1
        ]

    for batch in batches:
        for start in range(0, len(batch), _BATCH_RECORDS):
            members = map(
                compress_record, batch.slice(start, _BATCH_RECORDS).to_pylist()
            )
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _rename_to_warc_gz(spark: SparkSession, path: str) -> None:
    file_system, source_path = resolve_hadoop_path(spark, path)
    _, target_path = resolve_hadoop_path(spark, f"{path.removesuffix('.txt')}.warc.gz")
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not give {path} the ending .warc.gz.")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_payload_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    records_per_file: int = 5000,
    gzip_level: int = 1,
) -> None:
    """Write ``(page_id, url, payload)`` rows to a new directory of deduplicated WARC files.

    Each record gets new headers and is a separate gzip member. Records are written with Spark's
    text writer, so any file system is supported and task retries create no duplicates. The files
    are then renamed to ``.warc.gz``. See :func:`plan_records` for which pages become revisits.
    """
    compress = partial(_compress, date=date, level=gzip_level)
    members = plan_records(pages, min_payload_bytes).mapInArrow(
        compress, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    spark = pages.sparkSession
    paths = [
        f"{output_dir}/{name}"
        for name in list_names(spark, output_dir)
        if name.endswith(".txt")
    ]
    run_concurrently(
        spark, [partial(_rename_to_warc_gz, spark, path) for path in paths]
    )


def _read_file_records(path: str, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for fields, payload in parse_records(stream, path):
        record_type = fields.get("warc-type")
        page_id = fields.get(PAGE_ID_FIELD.lower())
        algorithm, _, expected = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        record = {
            "page_id": page_id and int(page_id),
            "url": fields.get("warc-target-uri"),
            "record_id": fields.get("warc-record-id"),
            "record_type": record_type,
        }
        if record_type == "revisit":
            yield record | {"payload_digest": expected or None}
        elif record_type == "response":
            actual = digest(payload)
            if (
                algorithm == "SHA1"
                and len(expected) == len(actual)
                and expected != actual
            ):
                raise ValueError(
                    f"The payload of {record['record_id']} in {path} is damaged."
                )
            yield dict(
                record,
                payload_digest=actual,
                payload_bytes=len(payload),
                payload=payload,
            )


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from a directory of gzipped or plain WARC files.

    Payloads are validated against their digests, and a corrupt file fails the job. Each task holds
    one file, as stored, in memory at a time. If ``payloads`` is false, ``payload`` is omitted.
    """
    schema = _RECORD if payloads else _RECORD.remove(_RECORD.get_field_index("payload"))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                records = _read_file_records(path.as_py(), content.as_py())
                while rows := list(islice(records, _BATCH_RECORDS)):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    return files.mapInArrow(parse_files, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the record headers, with each revisit joined to its canonical response.

    A revisit gets that response's ``payload_bytes`` and, in ``refers_to``, its page id. Both stay
    null if no response matches its digest. If several match, the largest id is used.
    """
    headers = materialize(records.drop("payload"))
    canonical = materialize(
        _find_canonical_responses(headers, "payload_bytes").where("copies > 1")
    )
    resolved_cols = {
        "payload_bytes": F.coalesce("payload_bytes", "original.payload_bytes"),
        "refers_to": F.when(
            F.col("record_type") == "revisit", F.col("original.page_id")
        ),
    }
    joined = skew_join_groups(headers, canonical, "payload_digest").withColumns(
        resolved_cols
    )
    return joined.select(*headers.columns, "refers_to")


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``(page_id, url, payload)`` for every archived page, including revisits.

    Payloads are joined by digest, so page ids may be missing or duplicated across crawls. A revisit
    whose response is not in ``records`` has a null payload.
    """
    responses = records.where("record_type = 'response'")
    revisits = materialize(records.where("record_type = 'revisit'").drop("payload"))
    revisit_digests = materialize(revisits.select("payload_digest").distinct())
    payloads = materialize(
        look_up(
            responses, revisit_digests, ["payload_digest"], "record_id", "left_semi"
        )
        .groupBy("payload_digest")
        .agg(F.max("payload").alias("payload"))
    )
    restored = look_up(revisits, payloads, ["payload_digest"], "record_id", "left")
    return responses.unionByName(restored).select("page_id", "url", "payload")
