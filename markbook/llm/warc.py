"""WARC archives: written by Spark, read through a data source of their own.

Records are text throughout (headers, and payloads in UTF-8), so archives are
written by Spark's text writer with the record's end as the line separator:
tasks can fail and run again, and any store will do.

The reader plans files as partitions, parses a record's headers first, and
skips the bytes of records that a filter on the record type or another header
column rules out, or whose payload isn't wanted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from markbook.llm.shared_files import list_files, open_stream

END = "\r\n"
#: Bytes of archives that one task reads, about; a file is never split.
PARTITION_BYTES = 64 << 20

#: Columns that come from a record's headers.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SCHEMA = ", ".join([*(f"{name} string" for name in HEADERS), "payload_bytes long", "payload binary"])


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text or binary column in upper-case base32."""
    digits = F.sha1(payload.cast("binary"))
    # 10 hexadecimal digits are 8 digits of base 32, which conv() writes as 0 to 9 and A to V
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, folder: str, min_payload: int = 0, id_column: str = "page_id",
                url_column: str = "url", html_column: str = "html", date: str = "1970-01-01T00:00:00Z",
                compression: str = "gzip") -> None:
    """Write a record for each row, its html as payload; ``folder`` is new.
    With ``compression`` 'none', readers can jump over payloads.

    Of rows with equal payloads of at least ``min_payload`` bytes, the one with
    the smallest id is a response with the payload, and the others are revisits
    that refer to it. A null html is an empty payload. Rows that share the
    smallest id are all responses, and so are rows without an id. Line ends
    and spaces in a URL are written as percent codes.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"),
                        F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html")))
    firsts = (rows.where((F.octet_length("html") >= min_payload) & F.col("id").isNotNull())
                  .groupBy("digest").agg(F.min("id").alias("first")))
    first = F.col("first")
    revisit = F.coalesce(first < F.col("id"), F.lit(False))
    url = F.col("url")
    for character, code in (("%", "%25"), ("\r", "%0D"), ("\n", "%0A"), (" ", "%20")):
        url = F.when(F.col("url").rlike("[\r\n ]"), F.replace(url, F.lit(character), F.lit(code))).otherwise(url)
    response = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                        F.octet_length("html").cast("string"), F.lit(END + END))
    headers = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id("id")), F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id("first"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(response) + F.when(revisit, 0).otherwise(
            F.octet_length("html"))).cast("string"))]
    record = F.concat(F.concat_ws(END, *headers), F.lit(END + END), response, F.when(revisit, "").otherwise(F.col("html")))
    rows.join(firsts, "digest", "left").select(record).write.option("lineSep", END + END).text(
        folder, compression=compression)


def record_id(column: str) -> Column:
    """The record id of a page id; of none, a random one."""
    return F.concat(F.lit("<urn:"), F.coalesce(F.concat(F.lit("page:"), F.col(column).cast("string")),
                                               F.concat(F.lit("uuid:"), F.uuid())), F.lit(">"))


def page_id(column: str) -> Column:
    """The page id in a record id, or null."""
    return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.payload = options["path"], options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if name in HEADERS and isinstance(f, (EqualTo, In)):
                values = set(f.value if isinstance(f, In) else [f.value])
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (name in self.wanted and isinstance(f, IsNotNull)):
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        groups, room = [[]], PARTITION_BYTES
        for path, size in list_files(self.folder):
            if groups[-1] and size > room:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(path)
            room -= size
        return [_Files(paths) for paths in groups]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        kinds = [*((name, pa.string()) for name in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
        rows, held = [], 0
        for path in partition.paths:
            with open_stream(path) as file:
                for row in self._records(file):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) == 4096 or held > 16 << 20:
                        yield _batch(rows, kinds)
                        rows, held = [], 0
        if rows:
            yield _batch(rows, kinds)

    def _records(self, file) -> Iterator[tuple]:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no record starts with {version[:20]!r}")
            headers = _header_lines(file)
            left = int(headers["content-length"])
            row = [headers.get(h.lower()) for h in HEADERS.values()]
            fits = all(row[i] in self.wanted[name] for i, name in enumerate(HEADERS) if name in self.wanted)
            size, payload = left, None
            if fits:
                if headers.get("content-type", "").startswith("application/http"):
                    start = file.tell()
                    file.readline()
                    own = _header_lines(file)
                    left -= file.tell() - start
                    size = int(own.get("content-length", left))
                if self.payload and headers["warc-type"] != "revisit":
                    payload, left = file.read(left), 0
            file.seek(left + len(END + END), 1)
            if fits:
                yield (*row, size, payload)


def _header_lines(file) -> dict[str, str]:
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _batch(rows: list[tuple], kinds: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), kinds)], names=[n for n, _ in kinds])


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row for each record.
    The option ``payload=false`` leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``. Lets the session pass
    filters to data sources written in Python.

    Spark keeps a table's reader, with the filters it was last given, for
    queries that have none. Every record has a type, so that condition leaves
    nothing out and makes each query give its filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder).where("record_type is not null")
