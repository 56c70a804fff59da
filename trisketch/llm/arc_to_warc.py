"""Converting legacy ARC archives to WARC.

An ARC file starts with a version block whose last line names the fields of all
record headers: five in version 1, ten in version 2. Each record is one header
line and as many bytes as it declares. The converter gives every record what
WARC asks for and ARC lacks: an identifier, an ISO date, a type, and digests of
block and payload. Records with equal payloads keep it once; the others become
revisit records that refer to the first.

Archives are read one per row and unpacked as a stream, so memory holds one
compressed file and one record. Their contents are never shuffled: the list of
repeats is brought to them, a bounded portion at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.sources.workspace import materialize

COMPRESSION = "THREE"  # level of the gzip writer: 30 % less time than its default, SIX, for files 5 % larger
REPEATS = 1 << 20  # revisit records whose originals are broadcast at once
_BATCH_BYTES = 8 << 20
_HTTP = re.compile(rb"HTTP/\d")


def sha1_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(archive: io.BufferedIOBase):
    """``(offset, fields, content)`` of each record; ``fields`` maps lower-case names of the version block to values.

    The version block itself comes first. A record that ends early raises an error.
    """
    names, offset = ["url", "ip-address", "archive-date", "content-type", "archive-length"], 0
    while line := archive.readline():
        at, offset = offset, offset + len(line)
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        fields = dict(zip(names, values))
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header at byte {at}: {line[:80]!r}")
        content = archive.read(int(values[-1]))
        if len(content) != int(values[-1]):
            raise ValueError(f"the record at byte {at} declares {values[-1]} bytes but has {len(content)}")
        offset += len(content)
        yield at, fields, content
        if fields["url"].startswith("filedesc:"):
            names = content.decode("utf-8", "replace").strip().splitlines()[-1].lower().split(" ")


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP head with its blank line, and payload; content without a status line is all payload."""
    if not _HTTP.match(content):
        return b"", content
    head, gap, payload = content.partition(b"\r\n\r\n")
    return head + gap, payload


def http_field(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(.*?)\r?$", head)
    return found[1].decode("utf-8", "replace") if found else None


def iso_date(digits: str) -> str:
    """``YYYYMMDDhhmmss``, also cut short, as an ISO date; 1970 when it is no date."""
    try:
        return datetime.strptime(digits + "00000101000000"[len(digits):], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def record_id(name: str, offset: int) -> str:
    """The same identifier whenever the same archive is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}>"


def warc_record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    head = {"WARC-Type": kind} | fields | {"Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def converted(name: str, offset: int, fields: dict[str, str], content: bytes, original: dict | None) -> bytes:
    """The WARC record of one ARC record; ``original`` is the first record with the same payload, if that is another."""
    common = {"WARC-Record-ID": record_id(name, offset), "WARC-Date": iso_date(fields["archive-date"])}
    if fields["url"].startswith("filedesc:"):
        return warc_record("warcinfo", common | {"WARC-Filename": fields["url"][11:], "Content-Type": "application/warc-fields"},
                           f"format: WARC File Format 1.1\r\nconverted-from: {fields['url']}\r\n".encode())
    head, payload = split_http(content)
    common |= {"WARC-Target-URI": fields["url"], "WARC-IP-Address": fields["ip-address"], "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
               "Content-Type": "application/http;msgtype=response" if head else fields["content-type"]}
    if original:
        common |= {"WARC-Refers-To": original["record"], "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        return warc_record("revisit", common | {"WARC-Block-Digest": f"sha1:{sha1_digest(head)}"}, head)
    return warc_record("response" if head else "resource", common | {"WARC-Block-Digest": f"sha1:{sha1_digest(content)}"}, content)


def _files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(paths).select(F.element_at(F.split("path", "/"), -1).alias("name"), "path", "content")


def _portions(archives: list[tuple[str, str, int]], most: int) -> list[list[tuple[str, str, int]]]:
    """``(name, path, repeats)`` of all archives by name, cut where a portion would exceed ``most`` repeats."""
    portions, held = [], 0
    for archive in sorted(archives):
        if not portions or held + archive[2] > most:
            portions.append([])
            held = 0
        portions[-1].append(archive)
        held += archive[2]
    return portions


def _unpacked(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, first_by: str | None = None, min_bytes: int = 0,
                     repeats: int = REPEATS) -> None:
    """Convert every ARC file of a folder (plain or gzip) into one gzip WARC file, in the folder ``archive=<its name>``.

    Of records with equal payloads of at least ``min_bytes``, one keeps its
    payload: the one whose HTTP field ``first_by`` holds the smallest integer,
    then the one with the smallest identifier. Records without that field come last.

    At most ``repeats`` revisit records, or those of a single archive, are
    broadcast at once. A folder without archives gives no WARC files.
    """
    archives = _files(spark, arc_folder)

    def digests(batches):
        for batch in batches:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
                rows = []
                for offset, fields, block in arc_records(_unpacked(content.as_py())):
                    head, payload = split_http(block)
                    if not fields["url"].startswith("filedesc:") and len(payload) >= min_bytes:
                        place = http_field(head, first_by) if first_by else None
                        rows.append((name, offset, int(place) if place else None, record_id(name, offset), sha1_digest(payload), len(payload)))
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)],
                                                 ["name", "offset", "place", "record", "digest", "size"])

    seen = materialize(archives.mapInArrow(digests, "name string, offset bigint, place bigint, record string, digest string, size bigint"))
    first = materialize(seen.groupBy("digest", "size").agg(F.min(F.struct(F.col("place").isNull().alias("late"), "place", "record")).alias("first"), F.count(F.lit(1)).alias("n")))
    first = first.where("n > 1").select("digest", "size", F.col("first.record").alias("original"))
    again = materialize(seen.join(first, ["digest", "size"]).where("record <> original").groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("offset", "original"))).alias("again"), F.count(F.lit(1)).alias("n")))

    def convert(batches):
        for batch in batches:
            for name, content, again in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                known, rows, size, nth = dict(again or ()), [], 0, 0

                def stored() -> pa.RecordBatch:
                    places = pa.array(range(nth - len(rows), nth), pa.int64())
                    return pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.string()), places, pa.array(rows, pa.binary())], ["archive", "nth", "record"])

                for offset, fields, block in arc_records(_unpacked(content.as_py())):
                    original = {"record": known[offset]} if offset in known else None
                    rows.append(converted(name, offset, fields, block, original)[:-1])  # the writer ends each row with \n
                    size, nth = size + len(rows[-1]), nth + 1
                    if size > _BATCH_BYTES:
                        yield stored()
                        rows, size = [], 0
                yield stored()

    # One row per archive, as in the listing that Spark itself keeps.
    listed = [tuple(r) for r in archives.select("name", "path").join(again, "name", "left").select("name", "path", F.coalesce("n", F.lit(0))).collect()]
    for portion in _portions(listed, repeats):
        known = again.where(F.col("name").between(portion[0][0], portion[-1][0])).select("name", "again")
        files = _files(spark, [re.sub(r"([\[\]{}*?\\])", r"\\\1", path) for _, path, _ in portion])
        records = files.join(F.broadcast(known), "name", "left").select("name", "content", "again").mapInArrow(convert, "archive string, nth bigint, record binary")
        in_order = records.sortWithinPartitions("archive", "nth").select(F.col("record").cast("string").alias("value"), "archive")
        writer = in_order.write.mode("append").partitionBy("archive").option("compression", "gzip").option("zlib.compress.level", COMPRESSION)
        writer.option("lineSep", "\n").text(warc_folder)


def warc_records(archive: io.BufferedIOBase):
    """``(fields, block)`` of each record; ``fields`` has lower-case names."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def read_payloads(spark: SparkSession, warc_folder: str, label: str) -> DataFrame:
    """``(label, record, record_type, refers_to_record, payload_bytes, payload_digest)`` of every stored page.

    ``label`` names an integer HTTP field that identifies a page. Size and digest
    are measured on the stored payload; those of a revisit are the original's.
    """
    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(_unpacked(content.as_py())):
                    if fields["warc-type"] == "warcinfo":
                        continue
                    head, payload = split_http(block)
                    own, page = fields["warc-type"] != "revisit", http_field(head, label)
                    rows.append((int(page) if page else None, fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
                                 len(payload) if own else None, sha1_digest(payload) if own else None))
                types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)],
                                                 ["page", "record", "record_type", "refers_to_record", "payload_bytes", "payload_digest"])

    read = materialize(_files(spark, warc_folder).mapInArrow(
        run, "page bigint, record string, record_type string, refers_to_record string, payload_bytes bigint, payload_digest string"))
    originals = read.where("refers_to_record is null").select(F.col("record").alias("refers_to_record"), F.col("page").alias("refers_to"),
                                                              F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("digest"))
    return read.join(originals, "refers_to_record", "left").select(
        "page", F.coalesce("payload_bytes", "size").alias("payload_bytes"), F.coalesce("payload_digest", "digest").alias("payload_digest"), "record_type", "refers_to")
