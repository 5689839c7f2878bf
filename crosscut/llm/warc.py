"""Write, index and read web archives in the WARC 1.1 format.

Each record is a separate gzip member. Write tasks store each record's file, offset, length, URL and payload
digest in a Parquet index; external files are indexed in a single scan. Readers filter the index with any
DataFrame operation and then fetch only the selected byte ranges, sorted by file and offset, with nearby ranges
coalesced into one read.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from crosscut.llm.batches import get_data_and_offsets, slices
from crosscut.llm.frames import text_or_empty
from crosscut.operators.joins import broadcast_if_small, lookup_join
from crosscut.operators.partitioning import get_shuffle_partition_count
from crosscut.sources.tables import as_struct
from crosscut.storage import base_name, escape_glob, prepare_arrow_folder

MIN_REVISIT_BYTES = 1_000
FILE_BYTES = 2**30
FILE_RECORDS = 100_000
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**21
REGION_BYTES = 2**23

INDEX_SCHEMA = "file string, offset long, length long, url string, payload_digest string, page_id long, record_type string"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3

Record = dict[str, Any]


@dataclass(frozen=True)
class WebArchive:
    """A folder with WARC files under ``warc`` and their index under ``index``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        captured: datetime | None = None,
    ) -> None:
        """Write one record per ``(page_id, url, html)`` row. The folder must not already contain an archive.

        The payload is the full ``html`` in UTF-8, with null treated as empty. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the page with the largest ``(page_id, url)`` (nulls sort lowest)
        becomes the response, and the others become revisit records. Duplicate rows write the same record again.
        The index stores URLs unchanged; records store them percent-encoded, or as ``about:blank`` if null or empty.
        Other columns are ignored, and empty input produces an empty index.

        Files are committed only when complete, under a content-based name, and the index lists only files from
        successful tasks. Failed or retried tasks therefore never drop or duplicate records.
        """
        target = prepare_arrow_folder(self.spark, f"{self.folder}/warc")
        date = (
            (captured or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        schema = to_arrow_schema(as_struct(INDEX_SCHEMA))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[span]
                for batch in batches
                for span in slices(get_data_and_offsets(batch["payload"])[1])
            )
            records = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
            for first in records:
                yield pa.RecordBatch.from_pylist(
                    _write_file(target, chain([first], records), date), schema
                )

        _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, INDEX_SCHEMA
        ).write.parquet(f"{self.folder}/index")

    def index_files(self) -> None:
        """Index externally written ``*.warc.gz`` files under ``warc``. The folder must not already have an index.

        All record types are included, with missing fields set to null.
        """
        source = prepare_arrow_folder(self.spark, f"{self.folder}/warc")
        schema = to_arrow_schema(as_struct(INDEX_SCHEMA))

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for path in chain.from_iterable(
                batch["path"].to_pylist() for batch in batches
            ):
                entries = _index_file(source, base_name(path))
                while chunk := list(islice(entries, FILE_RECORDS)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

        paths = self.spark.read.load(
            escape_glob(f"{self.folder}/warc"), "binaryFile", pathGlobFilter="*.warc.gz"
        )
        paths.select("path").mapInArrow(index_partition, INDEX_SCHEMA).write.parquet(
            f"{self.folder}/index"
        )

    def index(self) -> DataFrame:
        """Return the index, with one ``INDEX_SCHEMA`` row per record. Digests are SHA-1 in lowercase hex."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(
            escape_glob(f"{self.folder}/index")
        )

    def read(
        self, selected: DataFrame | None = None, max_gap_bytes: int = MAX_GAP_BYTES
    ) -> DataFrame:
        """Read the records for the ``selected`` index rows (all by default) as ``RECORDS_SCHEMA`` rows.

        Revisit records have a null payload; their ``refers_to_record`` is the ``record_id`` of the response that
        holds it. Every payload is verified against its digest, and a corrupt record fails the job.
        """
        source = prepare_arrow_folder(self.spark, f"{self.folder}/warc")
        schema = to_arrow_schema(as_struct(RECORDS_SCHEMA))

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(source)
            entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            for name, file_entries in groupby(entries, itemgetter("file")):
                with fs.open_input_file(f"{root}/{name}") as file:
                    for ranges in coalesce_ranges(
                        map(itemgetter("offset", "length"), file_entries), max_gap_bytes
                    ):
                        start = ranges[0][0]
                        data = file.read_at(sum(ranges[-1]) - start, start)
                        members = (
                            data[offset - start : offset - start + length]
                            for offset, length in ranges
                        )
                        records = [
                            _parse(zlib.decompress(member, _GZIP_WBITS))
                            for member in members
                        ]
                        yield pa.RecordBatch.from_pylist(records, schema)

        return (
            (self.index() if selected is None else selected)
            .select("file", "offset", "length")
            # Set the partition count explicitly, since AQE would coalesce by index size, not record size.
            .repartition(
                get_shuffle_partition_count(self.spark),
                "file",
                F.floor(F.col("offset") / REGION_BYTES),
            )
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, RECORDS_SCHEMA)
        )

    def read_pages(self, selected: DataFrame | None = None) -> DataFrame:
        """Return ``(page_id, url, html)`` for the ``selected`` index rows, resolving revisit records.

        Each payload is fetched once, even if several selected records share it.
        """
        requested = (self.index() if selected is None else selected).select(
            "page_id", "url", "payload_digest"
        )
        responses = (
            self.index().where("record_type = 'response'").groupBy("payload_digest")
        )
        locations = responses.agg(
            F.min(F.struct("file", "offset", "length")).alias("place")
        )
        ranges = locations.join(
            requested.select("payload_digest").distinct(), "payload_digest"
        ).select("place.*")
        payloads = self.read(ranges).select(
            "payload_digest", F.col("payload").cast("string").alias("html")
        )
        return lookup_join(requested, payloads, "payload_digest").select(
            "page_id", "url", "html"
        )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_span: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that nearby ranges can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_span
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the record fields for each page. Only revisits have an ``original``, and only responses have a payload."""
    payload = text_or_empty("html").cast("binary")
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
    )
    rows = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.length(payload).alias("size"),
    )
    originals = (
        rows.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = F.col("page") != F.col("original")
    return lookup_join(rows, broadcast_if_small(originals), "digest", "left").select(
        "page.*",
        "digest",
        "size",
        _record_id("page").alias("record_id"),
        F.when(is_revisit, _record_id("original")).alias("original"),
        F.when(is_revisit, F.col("original.url")).alias("original_url"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def _record_id(page_col: str) -> Column:
    """Derive a deterministic id from the content, so a revisit can reference a response written by another task."""
    return F.md5(F.concat(F.to_json(page_col), "digest"))


def _write_file(folder: str, records: Iterator[Record], date: str) -> list[Record]:
    """Write ``records`` to one file, up to its size or record limit, and return their index entries."""
    fs, root = FileSystem.from_uri(folder)
    temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
    content_hash = hashlib.sha1()
    entries = []
    offset = 0
    with fs.open_output_stream(temp_path, buffer_size=MAX_READ_BYTES) as file:
        for record in records:
            compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
            member = (
                compressor.compress(_serialize_record(record, date))
                + compressor.flush()
            )
            file.write(member)
            content_hash.update(member)
            entries.append(
                {
                    "offset": offset,
                    "length": len(member),
                    "url": record["url"],
                    "payload_digest": record["digest"],
                    "page_id": record["page_id"],
                    "record_type": "revisit" if record["original"] else "response",
                }
            )
            offset += len(member)
            if offset >= FILE_BYTES or len(entries) >= FILE_RECORDS:
                break
    name = f"part-{TaskContext.get().partitionId():06d}-{content_hash.hexdigest()[:20]}.warc.gz"
    if fs.get_file_info(f"{root}/{name}").is_file:
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, f"{root}/{name}")
    return [entry | {"file": name} for entry in entries]


def _serialize_record(record: Record, date: str) -> bytes:
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['size']}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _format_urn(record["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or _PLACEHOLDER_URL, _URL_SAFE_CHARS),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(response) + len(record["payload"]),
    }
    if record["original"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_urn(record["original"]),
            "WARC-Refers-To-Target-URI": quote(
                record["original_url"] or _PLACEHOLDER_URL, _URL_SAFE_CHARS
            ),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}\r\n{response}".encode() + record["payload"] + b"\r\n\r\n"
    )


def _format_urn(digest: str) -> str:
    return f"<{uuid.UUID(digest, version=3).urn}>"


def _index_file(folder: str, name: str) -> Iterator[Record]:
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(
        f"{root}/{name}", compression=None, buffer_size=MAX_READ_BYTES
    ) as file:
        offset, buffer = 0, b""
        while buffer := buffer or file.read(MAX_GAP_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or file.read(MAX_GAP_BYTES)):
                    raise EOFError(f"{name} ends within the record at offset {offset}")
                chunks.append(decompressor.decompress(buffer))
                length, buffer = (
                    length + len(buffer) - len(decompressor.unused_data),
                    decompressor.unused_data,
                )
            yield _parse(b"".join(chunks)) | {
                "file": name,
                "offset": offset,
                "length": length,
                "payload": None,
            }
            offset += length


def _parse(record: bytes) -> Record:
    header, _, rest = record.partition(b"\r\n\r\n")
    split_lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    block = rest[: int(fields["content-length"])]
    if rest[len(block) :].strip():
        raise ValueError("Every record must be a gzip member of its own")
    algorithm, _, raw_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    digest = payload = None
    if algorithm == "sha1":
        digest = (
            raw_digest
            if len(raw_digest) == 40
            else base64.b32decode(raw_digest, casefold=True).hex()
        )
    if fields["warc-type"] in ("response", "resource"):
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        expected = digest
        digest = hashlib.sha1(payload).hexdigest()
        if expected not in (None, digest):
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }
