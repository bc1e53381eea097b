"""Writing and reading web archives: WARC records in Zstandard frames with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every
record that follows is a frame of its own, compressed with it. Archives are
written and read through the file system their folder belongs to, record by
record, so neither side holds more than one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.llm.common import corpus_table, stored
from eventmix.session import scratch_path

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame with the dictionary
END = b"\r\n\r\n"
CHUNK = 1 << 20

RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to string, uri string, payload_bytes long, "
    "payload_digest string, payload binary, problem string"
)


def opened(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_block(first: str, fields: dict[str, str | int | None]) -> bytes:
    """Header lines; fields without a value are left out, line breaks in values become blanks."""
    lines = [first, *(f"{name}: {re.sub(r'[\r\n]+', ' ', str(v))}" for name, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + END


def record(row: dict, date: str) -> bytes:
    """One record. A revisit holds the response's headers with the payload's length, but no payload."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    block = header_block("HTTP/1.1 200 OK", {"Content-Type": "text/html", "Content-Length": len(payload)})
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["uri"],
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return header_block("WARC/1.1", fields) + block + END


def train_dictionary(samples: list[bytes], size: int = 1 << 16) -> bytes:
    """A compression dictionary from sample payloads; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, [s for s in samples if s], k=200, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(
    records: DataFrame, folder: str, *, date: str = "2020-01-01T00:00:00Z", sample: int = 500
) -> DataFrame:
    """Write one archive per partition and return their list: ``archive, n_records``.

    ``records`` has ``record_id, record_type, refers_to, uri, payload``; null
    payloads count as empty, null addresses are left out, and further columns
    are ignored. ``sample`` payloads train the dictionary. A repeated task
    writes a file of its own, and the list names only those of finished tasks.
    """
    columns = ["record_id", "record_type", "refers_to", "uri", "payload"]
    records = records.select(*columns)
    dictionary = train_dictionary([bytes(r[0]) for r in records.select("payload").dropna().limit(sample).collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
        held = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(dict_data=held, write_content_size=True).compress
        files, inside = opened(path)
        n = 0
        files.create_dir(inside.rpartition("/")[0], recursive=True)
        with files.open_output_stream(inside, compression=None) as out:
            if dictionary:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(compress(record(row, date)))
                    n += 1
        yield pa.RecordBatch.from_pydict({"archive": [path], "n_records": [n]})

    return stored(records.mapInArrow(run, "archive string, n_records long"), "archives")


def frames(source, data: bytes, held: zstandard.ZstdCompressionDict | None) -> Iterator[bytes]:
    """The content of each frame of an open archive; ``data`` was read already."""
    while data or (data := source.read(CHUNK)):
        frame = zstandard.ZstdDecompressor(dict_data=held).decompressobj()
        parts = [frame.decompress(data)]
        while not frame.eof:
            if not (data := source.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
        data = frame.unused_data
        yield b"".join(parts)


def read_frames(source) -> Iterator[bytes]:
    """Load the dictionary from the leading skippable frame, if there is one, then decode the records."""
    start = source.read(8)
    if len(start) < 8 or struct.unpack("<I", start[:4])[0] != DICTIONARY_FRAME:
        yield from frames(source, start, None)
        return
    size = struct.unpack("<I", start[4:])[0]
    dictionary = source.read(size)
    if len(dictionary) < size:
        raise ValueError("the archive ends inside its dictionary")
    yield from frames(source, b"", zstandard.ZstdCompressionDict(dictionary))


def fields_of(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """Fields and payload of one record; ``problem`` names the first rule it breaks, if any."""
    head, _, rest = data.partition(END)
    fields = fields_of(head)
    length = fields.get("content-length", "")
    block = rest[: -len(END)]
    http, _, payload = block.partition(END)
    size = fields_of(http).get("content-length", "")
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if not head.startswith(b"WARC/1."):
        problem = "no WARC header"
    elif not rest.endswith(END):
        problem = "the record is not closed"
    elif not length.isdigit() or int(length) != len(block):
        problem = "wrong record length"
    elif kind not in ("response", "revisit") or "warc-record-id" not in fields:
        problem = "missing header fields"
    elif not size.isdigit() or kind == "response" and int(size) != len(payload):
        problem = "wrong payload length"
    elif kind == "response" and payload_digest(payload) != digest:
        problem = "wrong payload digest"
    else:
        problem = None
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": kind,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "uri": fields.get("warc-target-uri"),
        "payload_bytes": int(size) if size.isdigit() else None,
        "payload_digest": digest or None,
        "payload": payload if kind == "response" else None,
        "problem": problem,
    }


def read_archives(archives: DataFrame, *, batch_bytes: int = 16 << 20) -> DataFrame:
    """All records of the listed archives (column ``archive``), one task per archive.

    Returns ``record_id, record_type, refers_to, uri, payload_bytes,
    payload_digest, payload, problem``. A record that breaks a rule is returned
    with its problem; an archive that ends inside a frame is an error. A revisit
    has no payload but the size and digest of the one it stands for.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(RECORD_SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                files, inside = opened(path)
                rows, held = [], 0
                with files.open_input_stream(inside, compression=None) as source:
                    for data in read_frames(source):
                        rows.append(parse_record(data))
                        held += len(data)
                        if held > batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    paths = archives.select("archive")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORD_SCHEMA)


def mark_revisits(pages: DataFrame, *, id_col: str, min_bytes: int = 0) -> DataFrame:
    """Add ``record_type`` and ``first_id`` to rows with a ``payload``.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id is the response and the others revisit it; rows without an id
    and repeats of the first row are responses. Only ids and digests are grouped
    and joined; payloads move once, spread by their id.
    """
    keyed = pages.withColumn("_digest", F.sha1("payload"))
    ids = keyed.where(F.octet_length("payload") >= min_bytes).select(id_col, "_digest")
    firsts = ids.groupBy("_digest").agg(F.min(id_col).alias("first_id"), F.max(id_col).alias("_last"))
    revisits = (
        ids.join(firsts.where(F.col("first_id") < F.col("_last")).drop("_last"), "_digest")
        .where(F.col(id_col) > F.col("first_id"))
        .distinct()
    )
    kind = F.when(F.col("first_id").isNull(), "response").otherwise("revisit")
    return keyed.join(revisits, [id_col, "_digest"], "left").withColumn("record_type", kind).drop("_digest")


def archived_pages(spark: SparkSession, data_dir: str, *, folder: str | None = None, min_bytes: int = 0) -> DataFrame:
    """Archive every page, storing repeated payloads once, and return what the archives hold."""
    pages = corpus_table(spark, data_dir, "pages").select(
        "page_id", F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    name = lambda page_id: F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")))
    records = mark_revisits(pages, id_col="page_id", min_bytes=min_bytes).select(
        name(F.col("page_id")).alias("record_id"),
        "record_type",
        F.when(F.col("first_id").isNotNull(), name(F.col("first_id"))).alias("refers_to"),
        "uri",
        "payload",
    )
    page = lambda urn: F.expr(f"try_cast(substring_index({urn}, ':', -1) as long)")
    return read_archives(write_archives(records, folder or scratch_path(spark, "warc"))).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "problem",
    )
