"""Read and write web archives in the ``.warc.zst`` format.

An archive may start with a skippable frame containing a Zstandard dictionary. Each record is compressed in its own
frame, which allows random access by offset. Each task streams entire archives, decoding one record at a time.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
    try_element_at,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.llm import warc_records
from gleanery.llm.archive_files import (
    make_compressor,
    make_decompressor,
    open_file,
    train_dictionary,
    create_empty_folder,
    write_file,
)
from gleanery.llm.batches import CHUNK_BYTES, rechunk_batches
from gleanery.llm.corpus import prepare_for_python_workers, sanitize_text
from gleanery.llm.warc_records import InvalidArchive
from gleanery.operators.joins import join_dimension, semi_join_ids, anti_join_ids
from gleanery.scratch import materialize

MAX_RECORD_BYTES = 1 << 30
PAGE_ID_HEADER = "Gleanery-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = """file string, offset bigint, frame_bytes bigint, headers map<string, string>, payload_bytes bigint,
    payload binary, error string"""


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    load_via_spark: bool = False,
) -> DataFrame:
    """Read the ``*.warc.zst`` files at ``path`` into a DataFrame with one row per record.

    The columns are ``file``, ``offset`` and ``frame_bytes`` (the frame's location), ``headers`` (keyed by lowercase
    name), ``payload_bytes``, ``payload`` (the body of an HTTP message, otherwise the entire block; null if ``payloads``
    is false) and ``error``. Validation covers the frame's checksum and dictionary, the version line, the mandatory
    headers, the content length and any digests. Each frame must contain one record of at most ``max_record_bytes``.

    If ``strict``, a corrupt record fails the job. Otherwise it produces a row with only ``error`` and the skipped byte
    range, and reading resumes at the next frame. If the corruption obscures that frame's start, the reader scans for
    it, which may also pick up an archive nested in the corrupt record's payload. An empty file or directory produces no
    rows. For storage that only Spark can access, set ``load_via_spark`` to have Spark load each file in full.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    options = {"strict": strict, "payloads": payloads, "max_bytes": max_record_bytes}
    read_partition = partial(_read_files, schema=to_arrow_schema(schema), **options)
    return files_df.select(
        ["path", "content"] if load_via_spark else ["path"]
    ).mapInArrow(read_partition, schema)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 65_536,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return each ``file`` with its ``bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    record, and its duplicates as revisit records. Each partition becomes one archive, with a dictionary trained on its
    first few megabytes. A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``.
    Rows with a null id are dropped, duplicate rows are each written, and other columns are ignored. Pages are never
    split across records, and empty input writes no files.
    """
    folder = create_empty_folder(pages_df.sparkSession, folder)
    text_columns = sanitize_text("url").alias("url"), sanitize_text("html").alias(
        "text"
    )
    pages_df = pages_df.where(col("page_id").isNotNull()).select(
        col("page_id").cast("bigint"), *text_columns
    )

    # Shuffle only digests to find duplicates. The HTML of unique pages goes directly from the scan to its archive.
    digest = unhex(sha2("text", 256)).alias("digest")
    digests_df = materialize(
        pages_df.where(octet_length("text") >= min_revisit_bytes).select(
            "page_id", "url", digest
        )
    )
    latest_df = digests_df.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("response"), count("*").alias("n")
    )
    responses_df = materialize(latest_df.where("n > 1").drop("n"))
    duplicate_ids_df = materialize(
        join_dimension(digests_df, responses_df, "digest", "inner").select("page_id")
    )
    duplicates_df = join_dimension(
        semi_join_ids(pages_df, duplicate_ids_df, "page_id").select("*", digest),
        responses_df,
        "digest",
    ).drop("digest")
    records_df = prepare_for_python_workers(
        anti_join_ids(pages_df, duplicate_ids_df, "page_id")
    ).unionByName(duplicates_df, allowMissingColumns=True)

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive,
        folder=folder,
        date=date,
        dictionary_bytes=dictionary_bytes,
        level=level,
    )
    return materialize(
        records_df.mapInArrow(write_partition, "file string, bytes bigint")
    )


def resolve_page_payloads(records_df: DataFrame) -> DataFrame:
    """Return payload metadata for each response and revisit record, resolving revisits to their original responses.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (without the algorithm prefix), ``record_type``,
    ``refers_to`` (the page a revisit references) and ``url``. A revisit whose response is missing has a null size.
    """

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name.lower()))

    pages_df = records_df.select(
        get_header(PAGE_ID_HEADER).try_cast("bigint").alias("page_id"),
        "payload_bytes",
        substring_index(get_header("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        get_header("WARC-Type").alias("record_type"),
        get_header("WARC-Target-URI").alias("url"),
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Refers-To").alias("response_id"),
    )
    responses_df, revisits_df = (
        pages_df.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals_df = responses_df.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", "payload_bytes"
    ).distinct()
    resolved_df = join_dimension(
        revisits_df.drop("payload_bytes"), originals_df, "response_id"
    )
    combined_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return combined_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _read_files(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    strict: bool,
    payloads: bool,
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in (row for batch in batches for row in batch.to_pylist()):
        source = (
            io.BytesIO(file["content"])
            if "content" in file
            else open_file(file["path"])
        )
        with io.BufferedReader(source, 1 << 20) as stream:
            for row in _read_records(stream, max_bytes):
                if strict and "error" in row:
                    raise InvalidArchive(
                        f"{file['path']}, byte {row['offset']}: {row['error']}"
                    )
                rows.append(
                    row
                    | {"file": file["path"]}
                    | ({} if payloads else {"payload": None})
                )
                buffered_bytes += 1024 + row.get("payload_bytes", 0)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_records(stream: io.BufferedReader, max_bytes: int) -> Iterator[dict]:
    decompressor = make_decompressor(b"")
    while True:
        offset, frame = stream.tell(), None
        try:
            if not (frame := warc_records.read_frame(stream, max_bytes)):
                return
            if frame.magic == warc_records.DICTIONARY_MAGIC:
                decompressor = warc_records.load_dictionary(frame.content, max_bytes)
            if frame.magic != warc_records.FRAME_MAGIC:
                continue
            headers, payload = warc_records.parse_record(
                warc_records.decode_frame(frame.content, decompressor, max_bytes)
            )
            row = {
                "headers": headers,
                "payload_bytes": len(payload),
                "payload": payload,
            }
        except InvalidArchive as error:
            row = {"error": str(error)}
            # A corrupt length field may have skipped valid frames, so resume scanning from inside this frame.
            if not frame or not warc_records.is_at_frame_boundary(stream):
                warc_records.seek_frame(stream, offset + 1)
        yield row | {"offset": offset, "frame_bytes": stream.tell() - offset}


def _write_archive(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    dictionary_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    record_chunks = (
        [_format_page_record(page, date) for page in chunk.to_pylist()]
        for chunk in rechunk_batches(batches)
    )
    if first_chunk := next(record_chunks, None):
        dictionary = train_dictionary(first_chunk, dictionary_bytes)
        frames = map(
            make_compressor(dictionary, level).compress,
            chain(first_chunk, chain.from_iterable(record_chunks)),
        )
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}.warc.zst"
        size = write_file(
            path,
            chain(
                [warc_records.build_dictionary_frame(dictionary)] if dictionary else [],
                frames,
            ),
        )
        yield pa.record_batch({"file": [path], "bytes": [size]})


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["text"].encode()
    response = page["response"]
    digest = warc_records.format_sha1_digest(payload)
    is_revisit = response is not None and response["page_id"] != page["page_id"]

    def build_record_id(row: dict) -> str:
        name = f"{date} {digest} {row['page_id']} {row['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_target_uri(row: dict) -> str:
        return quote(row["url"], safe="%/:?#[]@!$&'()*+,;=") or "about:blank"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not is_revisit:
        return warc_records.format_record(headers, http_headers.encode() + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(response),
        "WARC-Refers-To-Target-URI": build_target_uri(response),
        "WARC-Refers-To-Date": date,
    }
    return warc_records.format_record(headers, http_headers.encode())
