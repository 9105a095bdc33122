"""Indexed reads and writes of web archives (WARC).

The writer produces ``.warc.gz`` files and a Parquet index with the file, offset, length, URL and digest of every
record. The reader takes any subset of index rows, sorts them by file and offset, and coalesces nearby records into
a single byte-range read, skipping the rest of the archive. External archives, such as crawl output, can be read
the same way after a single indexing pass.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazegrid.llm.text import text_or_empty
from hazegrid.llm.warc_format import (
    IDENTICAL_PAYLOAD,
    decode_record,
    encode_record,
    build_http_header,
    extract_http_payload,
    labelled_digest,
    scan_records,
    lowercase_field_names,
)
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.session import shuffle_partitions
from hazegrid.storage.folders import Folder

_INDEX = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

# Maps output columns to WARC header fields. The two page ID fields are extensions to the standard.
_READ_FIELDS = {
    "page_id": "WARC-Page-ID",
    "url": "WARC-Target-URI",
    "record_type": "WARC-Type",
    "digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To-Page-ID",
}
_RECORD = pa.schema(dict.fromkeys(_READ_FIELDS, pa.string()) | {"payload": pa.binary()})
_ENTRY = pa.schema(
    dict.fromkeys([*_READ_FIELDS, "file"], pa.string())
    | {"offset": pa.int64(), "length": pa.int64()}
)

# Placeholder for a missing URL, since every response record requires a target URI.
_NO_URL = "about:invalid"

# Maximum records per file regardless of their size, because index rows are buffered until the file is closed.
_RECORDS_PER_FILE = 100_000

# A read task emits a batch once its buffered records reach this many bytes.
_BATCH_BYTES = 8 * 2**20

# Chunk size, in compressed bytes, used when indexing a file.
_CHUNK_BYTES = 2**16

Row = dict[str, object]


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**28,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), and return the archive's index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a
    response record, and the others become revisit records that reference it and have no payload. Files roll over
    at ``file_bytes``. ``path`` must be accessible from all executors and must not already contain an index.
    Task retries are safe: a file is renamed to its final name only when complete, and the index lists only files
    from successful tasks. Files missing from the index are not part of the archive.

    Null HTML is stored as an empty payload, and long HTML is not truncated. Null URLs round-trip as null, and
    control characters in URLs are read back percent-encoded. Null IDs rank lowest. Rows that tie for the largest ID,
    such as duplicate rows, all become responses. Empty input produces an empty index. Extra columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    hashed_pages = hashed_pages.withColumn("digest", sha1_base32(F.col("payload")))
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("count"),
        )
        .where("count > 1")
    )
    with_original = hashed_pages.join(prepare_lookup_table(originals), "digest", "left")
    is_revisit = F.expr(
        "original IS NOT NULL AND page_id IS DISTINCT FROM original.page_id"
    )
    classified = with_original.withColumn(
        "record_type", F.when(is_revisit, "revisit").otherwise("response")
    )
    records = classified.select(
        *_INDEX.names[:4],
        _build_warc_headers(is_revisit, captured_at).alias("fields"),
        F.length("payload").alias("payload_bytes"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    folder = Folder(pages.sparkSession, f"{path}/records").qualified()
    index = records.mapInArrow(
        partial(_write_files, folder, file_bytes), from_arrow_schema(_INDEX)
    )
    index.write.parquet(f"{path}/index")
    return read_index(pages.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``page_id``, ``url``, ``record_type``, ``digest``, ``file``, ``offset`` and ``length``."""
    index = spark.read.schema(from_arrow_schema(_INDEX)).parquet(f"{path}/index")
    return index.withColumn(
        "file", F.concat(F.lit(f"{Folder(spark, path).qualified()}/records/"), "file")
    )


def index_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Index the ``.warc.gz`` files under ``path``, including external ones, using the :func:`read_index` schema.

    All record types are indexed. If a response has no digest, it is computed from the payload. Files are distributed
    across tasks and streamed one record at a time. The job fails with the file's name if a file is corrupt, is not
    compressed per record, or has a record larger than ``max_record_bytes``. The index is empty if there are no files.
    """
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    ).select("path")
    entries = files.mapInArrow(
        partial(_index_files, max_record_bytes), from_arrow_schema(_ENTRY)
    )
    return materialize(
        entries.select(*_typed_index_columns(), "file", "offset", "length")
    )


def read_records(
    selected: DataFrame, max_gap: int = 2**16, max_read: int = 2**22
) -> DataFrame:
    """Read the records for the ``selected`` index rows as stored. Revisit records have a null ``payload``.

    Records at most ``max_gap`` bytes apart are coalesced into reads of up to ``max_read`` bytes. Files are partitioned
    into splits of that size, so multiple tasks can read one large file. A corrupt record fails the job.
    """
    num_partitions = shuffle_partitions(selected.sparkSession)
    split_id = F.expr(f"offset div {max_read}")
    partitioned = selected.select("file", "offset", "length").repartition(
        num_partitions, "file", split_id
    )
    sorted_entries = partitioned.sortWithinPartitions("file", "offset")
    return sorted_entries.mapInArrow(
        partial(_read_files, max_gap, max_read), from_arrow_schema(_RECORD)
    ).select(
        *_typed_index_columns(),
        F.col("refers_to").cast("long"),
        F.when(F.col("record_type") == "response", F.col("payload")).alias("payload"),
    )


def read_pages(selected: DataFrame, index: DataFrame) -> DataFrame:
    """Like :func:`read_records`, but resolve each revisit's payload by looking up its response in ``index``."""
    is_response, is_revisit = (
        F.col("record_type").eqNullSafe(name) for name in ("response", "revisit")
    )
    revisits = selected.where(is_revisit)
    referenced_responses = index.where(is_response).join(
        revisits.select("digest").distinct(), "digest", "semi"
    )
    payloads = read_records(referenced_responses.dropDuplicates(["digest"])).select(
        "digest", "payload"
    )
    resolved = (
        read_records(revisits)
        .drop("payload")
        .join(payloads.hint("merge"), "digest", "left")
    )
    return read_records(selected.where(~is_revisit)).unionByName(resolved)


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, converting each group of 10 hex digits to 8 characters."""
    groups = (
        F.lpad(F.conv(F.substring(F.sha1(data), start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges (start, end) into reads. A range longer than ``max_read`` gets its own read."""
    group = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _build_warc_headers(is_revisit: Column, captured_at: datetime) -> Column:
    """Build the WARC header struct. Record IDs are deterministic, so a revisit can derive its original's ID."""

    def build_record_id(page_id_col: str) -> Column:
        id_hash = F.md5(F.concat_ws(" ", F.lit(warc_date), page_id_col, "digest"))
        return F.regexp_replace(
            id_hash,
            "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    def build_target_uri(url_col: str) -> Column:
        return F.coalesce(url_col, F.lit(_NO_URL))

    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": build_target_uri("url"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original.page_id")),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, build_target_uri("original.url")
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "WARC-Refers-To-Page-ID": F.when(
            is_revisit, F.col("original.page_id").cast("string")
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it."""
    scheme = re.match(r"(\w+):/", path)
    if not scheme or scheme[1] == "file":
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_files(
    folder: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records and yield their index rows. Files are named by content hash."""
    file_system, folder = _locate(folder)
    rows = _rows(batches)
    for first_row in rows:
        file_system.create_dir(folder)
        temp_path, content_hash, entries, offset = (
            f"{folder}/.{uuid.uuid4().hex}.draft",
            hashlib.sha1(),
            [],
            0,
        )
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for row in chain([first_row], rows):
                member = encode_record(
                    row.pop("fields"),
                    build_http_header(row["payload_bytes"])
                    + (row.pop("payload") or b""),
                )
                stream.write(member)
                content_hash.update(member)
                entries.append(row | {"offset": offset, "length": len(member)})
                offset += len(member)
                if offset >= file_bytes or len(entries) == _RECORDS_PER_FILE:
                    break
        file_name = f"{content_hash.hexdigest()}.warc.gz"
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": file_name} for entry in entries], _INDEX
        )


def _extract_record_metadata(fields: dict[str, str], block: bytes) -> Row:
    """Extract the ``_READ_FIELDS`` headers as strings, computing the payload digest if a response has none."""
    normalized_fields = lowercase_field_names(fields)
    metadata = {
        column: normalized_fields.get(name.lower())
        for column, name in _READ_FIELDS.items()
    }
    if metadata["record_type"] == "response" and not metadata["digest"]:
        metadata["digest"] = labelled_digest(extract_http_payload(block))
    return metadata


def _typed_index_columns() -> list[Column]:
    """Return expressions that convert raw record metadata to the first four index columns."""
    return [
        F.col("page_id").cast("long"),
        F.nullif("url", F.lit(_NO_URL)).alias("url"),
        F.col("record_type"),
        F.substring_index("digest", ":", -1).alias("digest"),
    ]


def _iter_index_entries(file: str, max_record_bytes: int) -> Iterator[Row]:
    """Yield an index row for each record in a file."""
    (file_system, path), offset = _locate(file), 0
    with file_system.open_input_stream(
        path, compression=None, buffer_size=2**22
    ) as stream:
        try:
            for length, fields, block in scan_records(
                iter(partial(stream.read, _CHUNK_BYTES), b""), max_record_bytes
            ):
                yield _extract_record_metadata(fields, block) | {
                    "file": file,
                    "offset": offset,
                    "length": length,
                }
                offset += length
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"Cannot index {file} from byte {offset} on: {error}"
            ) from error


def _index_files(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(
        _iter_index_entries(row["path"], max_record_bytes) for row in _rows(batches)
    )
    while entry_batch := list(islice(entries, _RECORDS_PER_FILE)):
        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY)


def _read_gzip_members(
    max_gap: int, max_read: int, entries: Iterator[Row]
) -> Iterator[bytes]:
    """Yield the compressed record for each index row. Rows must be sorted by file and offset."""
    for file, file_entries in groupby(entries, itemgetter("file")):
        file_system, path = _locate(file)
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"])
            for entry in file_entries
        )
        with file_system.open_input_file(path) as stream:
            for group in coalesce_ranges(ranges, max_gap, max_read):
                base_offset = group[0][0]
                data = stream.read_at(group[-1][1] - base_offset, base_offset)
                yield from (
                    data[start - base_offset : end - base_offset]
                    for start, end in group
                )


def _read_files(
    max_gap: int, max_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for fields, block in map(
        decode_record, _read_gzip_members(max_gap, max_read, _rows(batches))
    ):
        records.append(
            _extract_record_metadata(fields, block)
            | {"payload": extract_http_payload(block)}
        )
        buffered_bytes += len(block)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD)
