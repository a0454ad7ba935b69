"""Reading and writing web archives (WARC files) as a Spark data source.

Every file is one partition. The reader parses a record's headers first, tests the pushed
filters on them, and decodes a payload only for records that pass and if the schema asks for it.
Paths may be in any store that pyarrow's file systems reach.
"""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from salesmart.llm.common import materialize
from salesmart.session import scratch_root

SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "refers_to": "warc-refers-to",
           "target_uri": "warc-target-uri", "payload_digest": "warc-payload-digest"}
FILTER_SETTING = "spark.sql.python.filterPushdown.enabled"
_CHUNK = 1 << 20


@dataclass
class ArchiveFile(InputPartition):
    path: str


class _Stream:
    """Bytes of an archive, plain or gzipped member by member, read forward in bounded chunks."""

    def __init__(self, raw):
        self.raw, self.held, self.inflate = raw, b"", None
        start = raw.read(2)
        self.packed, self.rest = start == b"\x1f\x8b", start

    def _more(self) -> bytes:
        data = self.rest or self.raw.read(_CHUNK)
        self.rest = b""
        if not self.packed or not data:
            return data
        out = b""
        while data and not out:
            self.inflate = self.inflate or zlib.decompressobj(31)
            out = self.inflate.decompress(data, _CHUNK)
            data = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if self.inflate.eof:
                self.inflate = None
        self.rest = data
        return out or self._more()

    def line(self) -> bytes:
        while b"\n" not in self.held:
            more = self._more()
            if not more:
                break
            self.held += more
        line, end, self.held = self.held.partition(b"\n")
        return line + end

    def take(self, size: int, keep: bool = True) -> bytes:
        """The next bytes; without `keep` they are passed over and never gathered."""
        parts = []
        while size > 0:
            data = self.held or self._more()
            if not data:
                raise EOFError("the archive ends within a record")
            if keep:
                parts.append(data[:size])
            self.held, size = data[size:], size - len(data[:size])
        return b"".join(parts)

    def headers(self) -> dict[str, str]:
        found = {}
        while (line := self.line()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found


def read_records(raw, wanted: list[str], passes) -> Iterator[dict]:
    """The records of an open archive whose header fields pass, with the wanted fields."""
    stream = _Stream(raw)
    while line := stream.line():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = stream.headers()
        size = int(headers["content-length"])
        record = {name: headers.get(header) for name, header in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            record[name] = record[name] and record[name].strip("<>")
        record["payload_digest"] = record["payload_digest"] and record["payload_digest"].rpartition(":")[2]
        if not passes(record) or not {"payload", "payload_bytes"} & set(wanted):
            stream.take(size, keep=False)
        elif headers.get("content-type", "").startswith("application/http"):
            head = b""
            while not head.endswith(b"\r\n\r\n") and len(head) < size:
                head += stream.take(1) if not stream.held else stream.line()
            http = {k.strip().lower(): v for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n"))}
            left = size - len(head)
            # A revisit holds the original's HTTP headers but not its payload.
            revisit = record["record_type"] == "revisit"
            record["payload_bytes"] = int(http.get("content-length", 0)) if revisit else left
            record["payload"] = stream.take(left, keep="payload" in wanted) if not revisit and "payload" in wanted else None
            if record["payload"] is None:
                stream.take(left, keep=False)
        else:
            record["payload_bytes"], record["payload"] = size, stream.take(size, keep="payload" in wanted)
        if passes(record):
            yield record


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.wanted, self.filters = path, schema.names, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def passes(self, record: dict) -> bool:
        def one(f: Filter) -> bool:
            value = record[f.attribute[0]]
            if value is None or isinstance(f, IsNotNull):
                return value is not None
            if isinstance(f, StringStartsWith):
                return value.startswith(f.value)
            return value in f.value if isinstance(f, In) else value == f.value

        return all(map(one, self.filters))

    def partitions(self) -> list[ArchiveFile]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(f.path) for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition.path:
            store, _ = fs.FileSystem.from_uri(self.path)
            with store.open_input_stream(partition.path, compression=None) as raw:
                for record in read_records(raw, self.wanted, self.passes):
                    yield tuple(record.get(name) for name in self.wanted)


@dataclass
class Written(WriterCommitMessage):
    path: str


def _record(row) -> bytes:
    """One gzipped WARC record. A revisit keeps the HTTP headers, with the original's length."""
    payload = bytes(row.payload or b"")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    fields = {"WARC-Type": row.record_type, "WARC-Record-ID": f"<{row.record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": row.target_uri and " ".join(row.target_uri.split()),
              "WARC-Refers-To": row.refers_to and f"<{row.refers_to}>", "WARC-Payload-Digest": f"sha1:{row.payload_digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload)}
    if row.record_type == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode("utf-8", "surrogatepass") + http + payload + b"\r\n\r\n", 6, mtime=0)


class WarcWriter(DataSourceWriter):
    """Each task writes a file under a name of its own; a finished job moves its files into place."""

    def __init__(self, path: str):
        self.path, self.job = path, f"_unfinished-{uuid.uuid4().hex}"

    def write(self, rows: Iterator) -> Written:
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{path}/{self.job}", recursive=True)
        name = f"{path}/{self.job}/{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(name, compression=None) as out:
            for row in rows:
                out.write(_record(row))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.move(message.path, f"{path}/{message.path.rpartition('/')[2]}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        store, path = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(f"{path}/{self.job}").type == fs.FileType.Directory:
            store.delete_dir(f"{path}/{self.job}")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """The records of all archives below `path`; leave `payload` out of the schema to skip payloads."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set(FILTER_SETTING, "true")  # Spark refuses a source that takes filters without it
    return spark.read.format("warc").schema(schema).load(path)


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  revisit_bytes: int = 0) -> None:
    """Write a WARC record per page, its id as `urn:page:<id>`.

    Of pages with equal payloads of at least `revisit_bytes`, the smallest id is a response and
    the others revisit it without the payload. A null page has an empty payload.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    digest = F.udf(lambda h: base64.b32encode(bytes.fromhex(h)).decode())
    hashed = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("target_uri"), html.cast("binary").alias("payload"),
                          F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).cast("long").alias("payload_bytes"))
    first = materialize(hashed.where(F.col("payload_bytes") >= revisit_bytes).groupBy("sha1")
                        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first"), "warc")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    (hashed.join(first, "sha1", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.when(revisit, F.concat(F.lit("urn:page:"), "first")).alias("refers_to"), "target_uri", digest("sha1").alias("payload_digest"),
        "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive the pages in a new folder and list its records, without decoding payloads."""
    spark = pages.sparkSession
    spark.dataSource.register(WarcDataSource)
    path = scratch_root(spark, "warc")
    archive_pages(pages, path if "://" in path else f"file://{path}")
    return read_warc(spark, path if "://" in path else f"file://{path}",
                     "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long")
