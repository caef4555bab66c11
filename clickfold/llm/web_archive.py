"""Web archives in WARC format with a two-level capture index.

Captures are sorted by their URL with the host reversed, so a site and its
subdomains lie together. Every task writes one archive and one index file. The
index holds compressed blocks of captures, and a sparse directory keeps the
first and last key of each block. A lookup searches the directory, reads one
block and then exactly the bytes of the records it wants.

Spark commits the directory. Files of a task that was lost and run again are
not in it, so readers never see them.
"""

from __future__ import annotations

import base64
import gzip
import json
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.url_filters import host_of
from clickfold.session import new_work_dir

#: Captures in an index block, and the payload size from which equal payloads are stored once.
BLOCK_CAPTURES, REVISIT_BYTES = 256, 1000
#: Bytes of an archive whose records are read by one task.
READ_TOGETHER = 1_000_000

DIRECTORY = "first string, last string, index string, archive string, start long, length long"
CAPTURE = "key string, page_id long, archive string, start long, length long"
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")


def url_key(url: Column) -> Column:
    """The URL with its host labels reversed: ``org,example,www)/path``. Nulls count as empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host_of(url), r"\.")), ","), F.lit(")"),
                               F.when(url.contains("://"), rest).otherwise(url)), F.lit(")"))


def encode_record(row, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit if it refers to another page."""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{number(row.page_id)}>", "WARC-Date": date,
        "WARC-Target-URI": "" if row.url is None else quote(row.url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.digest)).decode(),
        "X-Payload-Length": str(len(row.payload)),
    }
    block = b""
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    else:
        head["Content-Type"] = "application/http;msgtype=response"
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(row.payload) + row.payload
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 1)


def decode_record(data: bytes) -> tuple:
    """The fields of RECORD from one gzip member."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    page = lambda name: None if (x := fields.get(name, "none>")[:-1].rpartition(":")[2]) == "none" else int(x)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    return (page("WARC-Record-ID"), unquote(fields["WARC-Target-URI"]), int(fields["X-Payload-Length"]), digest, kind,
            page("WARC-Refers-To"), None if kind == "revisit" else payload)


def number(value) -> str:
    return "none" if pd.isna(value) else str(int(value))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url and html as archives in ``folder`` and return the block directory.

    A null html is an empty payload. Of equal payloads from 1000 bytes on, the
    one with the largest page_id is stored, and the others become revisits of it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(url_key(F.col("url")).alias("key"), "page_id", F.sha1(payload).alias("digest"),
                        F.lit(None).cast("long").alias("refers_to"), "url", payload.alias("payload"))
    large = rows.where(F.length("payload") >= REVISIT_BYTES).select("key", "page_id", "digest")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # Revisits travel as short rows that sort right before their page, so payloads are exchanged only once.
    revisits = large.join(stored, "digest").where(~F.col("page_id").eqNullSafe(F.col("kept")) & F.col("kept").isNotNull()).select(
        "key", "page_id", "digest", F.col("kept").alias("refers_to"), *[F.lit(None).cast(t).alias(c) for c, t in (("url", "string"), ("payload", "binary"))])
    typed = rows.unionByName(revisits)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(parts):
        task, files, block, blocks, revisits = TaskContext.get(), None, [], [], {}

        def end_block():
            data = gzip.compress("".join(json.dumps(x) + "\n" for x in block).encode(), 5)
            blocks.append((block[0][0], block[-1][0], index, archive, files[1].tell(), len(data)))
            files[1].write(data)
            block.clear()

        for part in parts:
            if files is None and len(part):
                store, path = fs.FileSystem.from_uri(folder)
                name = f"{task.partitionId():05d}-{task.taskAttemptId()}"
                archive, index = f"{name}.warc.gz", f"{name}.cdxj.gz"
                store.create_dir(path)
                files = [store.open_output_stream(f"{path}/{x}", compression=None) for x in (archive, index)]
            for row in part.itertuples(index=False):
                page = row.key, number(row.page_id), row.digest
                if row.payload is None:
                    if page[:2] not in {x[:2] for x in revisits}:
                        revisits.clear()
                    revisits[page] = int(row.refers_to)
                    continue
                data, start = encode_record(row, revisits.get(page), date), files[0].tell()
                files[0].write(data)
                block.append((row.key, None if pd.isna(row.page_id) else int(row.page_id), start, len(data)))
                if len(block) == BLOCK_CAPTURES:
                    end_block()
        if block:
            end_block()
        for file in files or []:
            file.close()
        yield pd.DataFrame(blocks, columns=["first", "last", "index", "archive", "start", "length"])

    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = typed.repartitionByRange(partitions, "key", "page_id").sortWithinPartitions("key", "page_id", F.isnotnull("payload"))
    laid.mapInPandas(write, DIRECTORY).write.parquet(f"{folder}/directory")
    return pages.sparkSession.read.schema(DIRECTORY).parquet(f"{folder}/directory")


def find_captures(keys: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Where the captures of every distinct ``key`` are: key, page_id, archive, start, length.

    Keys without a capture give no row. The key range of each index file comes
    to the driver: one row for each task that wrote the archives.
    """
    files = directory.groupBy("index").agg(F.min("first").alias("low"), F.max("last").alias("high")).orderBy("low", "high", "index").collect()
    lows, highs, names = [x.low for x in files], [x.high for x in files], [x["index"] for x in files]

    @F.pandas_udf("array<string>")
    def files_of(key: pd.Series) -> pd.Series:
        return key.map(lambda k: names[bisect_left(highs, k):bisect_right(lows, k)])

    def search(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("start")
        first, last, found, known = list(blocks["first"]), list(blocks["last"]), [], {}
        if len(wanted) and len(blocks):
            store, path = fs.FileSystem.from_uri(folder)
            with store.open_input_file(f"{path}/{blocks['index'].iloc[0]}") as file:
                for key in sorted(wanted["key"]):
                    for at in range(bisect_left(last, key), bisect_right(first, key)):
                        if at not in known:
                            known = {at: [json.loads(x) for x in gzip.decompress(
                                file.read_at(int(blocks["length"].iloc[at]), int(blocks["start"].iloc[at]))).splitlines()]}
                        rows = known[at]
                        for x in rows[bisect_left(rows, key, key=lambda r: r[0]):bisect_right(rows, key, key=lambda r: r[0])]:
                            found.append((x[0], x[1], blocks["archive"].iloc[at], x[2], x[3]))
        out = pd.DataFrame(found, columns=["key", "page_id", "archive", "start", "length"])
        return out.astype({"page_id": "Int64"})

    wanted = keys.select("key").distinct().select("key", F.explode(files_of("key")).alias("index"))
    return wanted.groupBy("index").cogroup(directory.groupBy("index")).applyInPandas(search, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read exactly the bytes of each capture and return the record; a revisit has no payload of its own."""
    def read(parts):
        store, path = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for part in parts:
            rows = []
            for archive, start, length in zip(part["archive"], part["start"], part["length"]):
                if archive != name:
                    name, file = archive, store.open_input_file(f"{path}/{archive}")
                rows.append(decode_record(file.read_at(int(length), int(start))))
            out = pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD.split(", ")])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    # Small index rows would else be merged into few tasks, which then read all records.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = F.floor(F.col("start") / READ_TOGETHER)
    return captures.repartition(tasks, "archive", near).sortWithinPartitions("archive", "start").mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then look all of them up again and read their records."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = new_work_dir(spark, "warc")
    directory = write_archives(pages, folder)
    captures = find_captures(pages.select(url_key(F.col("url")).alias("key")), directory, folder)
    return read_records(captures, folder).drop("payload", "url")
