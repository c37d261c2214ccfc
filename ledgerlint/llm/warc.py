"""Web archives (WARC) with a two-level capture index.

Pages become gzip members in WARC files, one file for each task. The index sorts
captures by reversed-host URL key, so that a site's pages lie together, and packs
them into compressed blocks. A sparse directory keeps only each block's first key.
A lookup searches the directory by bisection, reads the blocks that can hold its
key, and then just the archive ranges they point to.

A payload of at least ``REVISIT_BYTES`` is stored once, in the record of its largest
page id; other captures of it are revisits. A null page counts as an empty payload,
a null URL has the key ``-``. Rows repeated in full each get a record. Files are named
for the task attempt that wrote them, so a lost executor leaves nothing half written
in the index. Pages without an id have a record of their own name,
to which no revisit refers, and come first among the captures of their URL. An empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.selection import matched, split_by_ids
from ledgerlint.llm.storage import file_system, new_folder, saved

#: Payloads below this size are always stored in full.
REVISIT_BYTES = 1000
#: Captures in one compressed block of the index.
BLOCK_CAPTURES = 1000
#: Archive ranges closer than this are fetched by one read.
READ_GAP = 1 << 16
#: Bytes that one read fetches at most.
READ_BYTES = 1 << 23

CAPTURES = "page_id long, url_key string, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, as in ``com,example,www)/path?query``; ``-`` without a URL."""
    if url is None:
        return "-"
    cleaned = re.sub(r"\s", lambda m: quote(m[0]), url.strip())
    try:
        parts = urlsplit(cleaned)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return cleaned or "-"
    if not host:
        return cleaned or "-"
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def sort_key() -> Column:
    """The index's key of a capture: its URL key, then its page id in digits that sort by value."""
    shifted = F.col("page_id").cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")
    digits = F.lpad(shifted.cast("decimal(20,0)").cast("string"), 20, "0")
    return F.concat("url_key", F.lit(" "), F.coalesce(digits, F.lit("-" * 20)))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, sha1: str) -> bytes:
    """One WARC 1.1 record. A revisit keeps the HTTP header, which has the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if revisit:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += [
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_URL_SAFE = "!#$%&'()*+,/:;=?@[]~"


def parse(data: bytes) -> dict:
    """A record's headers (names in lower case), HTTP headers as ``http`` and ``payload`` (null for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    block = rest[: int(headers["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return headers | {"http": _headers(http), "payload": None if headers["warc-type"] == "revisit" else payload}


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, sha1`` and ``refers_to``: the page whose record holds the same payload, or null.

    Copies are counted by digest before anything is joined, and only the ids of
    revisits meet the pages, so a payload on a third of all pages does no harm.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keys = pages.select("page_id", F.octet_length(F.coalesce("html", F.lit(""))).alias("size"), F.sha2(payload, 256).alias("digest"))
    keys = keys.where(F.col("size") >= REVISIT_BYTES)
    keys = saved(keys, "warc-keys")
    stored = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    earlier = F.col("refers_to").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") < F.col("refers_to")))
    revisits = keys.join(stored, "digest").where(earlier).select("page_id", "digest", "refers_to").distinct()
    revisits = saved(revisits, "warc-revisits")
    maybe, rest = split_by_ids(pages.select("page_id", "url", "html", F.sha1(payload).alias("sha1")), revisits, "page_id")
    # Pages may share an id: only those with the payload too are revisits.
    maybe = matched(maybe.withColumn("digest", F.sha2(payload, 256)), revisits, ("page_id", "digest"), "left").drop("digest")
    return maybe.unionByName(rest.withColumn("refers_to", F.lit(None).cast("long")))


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages as WARC files in ``folder``; returns where each capture lies."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)
        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for batch in batches:
            out = out or files.open_output_stream(f"{base}/{name}", compression=None)
            rows = []
            for page_id, url, html, sha1, refers_to in batch[["page_id", "url", "html", "sha1", "refers_to"]].itertuples(index=False):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                member = gzip.compress(record(page_id, url, (html or "").encode("utf-8"), refers_to, sha1), 5, mtime=0)
                out.write(member)
                rows.append((page_id, url_key(url), name, at, len(member)))
                at += len(member)
            yield _table(rows, ["page_id", "url_key", "file", "offset", "length"], ["page_id"])
        if out:
            out.close()

    columns = pages.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return saved(columns.mapInPandas(write, CAPTURES), "warc-captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures by key into compressed blocks; returns the files with their first and last keys.

    Each index file has its block directory beside it (``.dir``: first key, offset and
    length of each block). The returned table has one row for each file.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)
        name, blocks, held, at, last = f"index-{uuid.uuid4().hex}", [], [], 0, ""
        with files.open_output_stream(f"{base}/{name}.idx", compression=None) as out:

            def flush(lines: list[str]) -> int:
                block = zlib.compress("\n".join(lines).encode(), 6)
                out.write(block)
                blocks.append(f"{lines[0].partition(chr(9))[0]}\t{at}\t{len(block)}")
                return at + len(block)

            for batch in batches:
                for key, file, offset, length in batch[["key", "file", "offset", "length"]].itertuples(index=False):
                    held.append(f"{key}\t{file}\t{offset}\t{length}")
                    last = key
                    if len(held) == BLOCK_CAPTURES:
                        at, held = flush(held), []
            if held:
                at = flush(held)
        with files.open_output_stream(f"{base}/{name}.dir", compression=None) as out:
            out.write("\n".join(blocks).encode())
        if blocks:
            yield pd.DataFrame({"index_file": [name], "first_key": [blocks[0].partition("\t")[0]], "last_key": [last]})

    ordered = captures.withColumn("key", sort_key()).repartitionByRange("key").sortWithinPartitions("key")
    return saved(ordered.mapInPandas(write, "index_file string, first_key string, last_key string"), "warc-index")


def lookup(index: DataFrame, folder: str, keys: DataFrame) -> DataFrame:
    """All captures whose key begins with one of ``keys`` (column ``key``).

    ``sort_key`` finds one capture, a URL key and a space all captures of a URL.
    Returns ``asked, key, file, offset, length``. Each index file takes the keys of its
    range; a task searches the file's block directory and reads each block once.
    """
    parts = sorted(tuple(r) for r in index.select("first_key", "last_key", "index_file").collect())
    firsts, lasts = [p[0] for p in parts], [p[1] for p in parts]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key in batch["key"]:
                at = max(bisect_left(lasts, key), 0)
                while at < len(parts) and (firsts[at] <= key or firsts[at].startswith(key)):
                    rows.append((key, parts[at][2]))
                    at += 1
            yield pd.DataFrame(rows, columns=["key", "index_file"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = file_system(folder)
        reader = None
        for batch in batches:
            found = []
            for name, key in zip(batch["index_file"], batch["key"]):
                if reader is None or reader.name != name:
                    reader = IndexFile(files, base, name)
                found += [(key, *line) for line in reader.find(key)]
            yield pd.DataFrame(found, columns=["asked", "key", "file", "offset", "length"])

    asked = keys.select("key").distinct().mapInPandas(route, "key string, index_file string")
    asked = asked.repartitionByRange("index_file", "key").sortWithinPartitions("index_file", "key")
    return asked.mapInPandas(search, "asked string, key string, file string, offset long, length long")


class IndexFile:
    """Bisection in one index file: first over its block directory, then inside a block."""

    def __init__(self, files, base: str, name: str):
        self.name, self.number, self.lines = name, -1, []
        self.source = files.open_input_file(f"{base}/{name}.idx")
        with files.open_input_stream(f"{base}/{name}.dir", compression=None) as source:
            self.blocks = [line.split("\t") for line in source.read().decode().split("\n")]

    def _load(self, number: int) -> None:
        if number != self.number:
            self.source.seek(int(self.blocks[number][1]))
            text = zlib.decompress(self.source.read(int(self.blocks[number][2]))).decode()
            self.lines, self.number = [line.split("\t") for line in text.split("\n")], number

    def find(self, key: str) -> Iterator[tuple[str, str, int, int]]:
        """Captures whose key begins with ``key``, in order."""
        first = itemgetter(0)
        for number in range(max(bisect_left(self.blocks, key, key=first) - 1, 0), len(self.blocks)):
            if first(self.blocks[number]) > key and not first(self.blocks[number]).startswith(key):
                return
            self._load(number)
            for at in range(bisect_left(self.lines, key, key=first), len(self.lines)):
                found, file, offset, length = self.lines[at]
                if not found.startswith(key):
                    return
                yield found, file, int(offset), int(length)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch captures by range reads: ``page_id, record_type, payload, payload_bytes, payload_digest, refers_to``.

    Neighbouring ranges of a file are fetched together. ``payload_digest`` is in hex.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = file_system(folder)
        for batch in batches:
            for name, part in batch.groupby("file"):
                part = part.sort_values("offset")
                with files.open_input_file(f"{base}/{name}") as source:
                    yield from _fetch(source, part["offset"].tolist(), part["length"].tolist())

    ordered = captures.repartition("file", F.floor(F.col("offset") / (1 << 24))).sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(
        fetch, "page_id long, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    )


def _fetch(source, offsets: list[int], lengths: list[int]) -> Iterator[pd.DataFrame]:
    first = 0
    while first < len(offsets):
        upto = first + 1
        while upto < len(offsets) and offsets[upto] <= offsets[upto - 1] + lengths[upto - 1] + READ_GAP and offsets[upto] - offsets[first] < READ_BYTES:
            upto += 1
        source.seek(offsets[first])
        data = memoryview(source.read(offsets[upto - 1] + lengths[upto - 1] - offsets[first]))
        rows = []
        for offset, length in zip(offsets[first:upto], lengths[first:upto]):
            got = parse(gzip.decompress(data[offset - offsets[first] : offset - offsets[first] + length]))
            digest = base64.b32decode(got["warc-payload-digest"].removeprefix("sha1:")).hex()
            refers_to = got.get("warc-refers-to")
            rows.append((_page(got["warc-record-id"]), got["warc-type"], got["payload"], int(got["http"]["content-length"]), digest, refers_to and _page(refers_to)))
        columns = ["page_id", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
        yield _table(rows, columns, ["page_id", "refers_to"])
        first = upto


def _table(rows: list[tuple], columns: list[str], ids: list[str]) -> pd.DataFrame:
    """Rows as a table whose ``ids`` stay whole numbers beside nulls."""
    table = pd.DataFrame(rows, columns=columns, dtype=object).infer_objects()
    return table.assign(**{c: pd.array([row[columns.index(c)] for row in rows], "Int64") for c in ids})


def _page(urn: str) -> int | None:
    """The page id in a record's name, or null for a page without one."""
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn.startswith("<urn:page:") else None


def archive_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """Write pages as archives with their index to the shared folder: captures, index files, folder."""
    folder = new_folder(pages.sparkSession, "warc")
    captures = write_archive(with_revisits(pages), folder)
    return captures, write_index(captures, folder), folder


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the ``pages`` table, then find every capture through the index and read it back."""
    captures, index, folder = archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    records = read_records(lookup(index, folder, captures.select(sort_key().alias("key"))), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
