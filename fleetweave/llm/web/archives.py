"""Convert legacy ARC crawl files to WARC with payload deduplication, and read the result.

Each file is read twice, by one task per pass, and no payload is shuffled. The first pass lists
every capture's payload digest. Spark then picks one original per digest across all files. The
second pass rewrites each file, replacing duplicates with revisit records that refer to the original.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fleetweave.llm.common.files import create_file
from fleetweave.llm.common.frames import materialize
from fleetweave.llm.common.tasks import map_groups, map_rows
from fleetweave.llm.web import formats
from fleetweave.llm.web.formats import Record
from fleetweave.operators.skew import salted_join
from fleetweave.storage.files import Folder
from fleetweave.storage.scratch import scratch_scope
from fleetweave.storage.versions import VersionedFolder

# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters that need no percent-encoding in a URI, besides letters and digits.
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_CAPTURE_SCHEMA = (
    "digest string, capture_id bigint, date string, file string, position bigint, "
    "url string, record_id string"
)
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, capture_id bigint, "
    "refers_to string, payload_digest string, payload_bytes bigint"
)


@dataclass(frozen=True)
class ConversionSettings:
    """Settings for ARC to WARC conversion.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. ``id_header`` names the HTTP header
    that holds the crawler's numeric capture id, which is preserved as ``WARC-Capture-ID``.
    """

    min_revisit_bytes: int = 100
    id_header: str | None = None
    compression_level: int = 1


def convert_arc_files(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ConversionSettings = ConversionSettings(),
) -> str:
    """Convert each ARC file in ``source`` to a ``.warc.gz`` and return the published path.

    The result is published as a version of ``output``. The file description becomes a ``warcinfo``
    record, HTTP and DNS captures become ``response`` records, and all others ``resource`` records.
    Record ids are derived from file and position, so a retried task writes the same bytes. Among
    responses with the same payload, the original is the one with the lowest capture id (nulls
    last), with ties broken by date, file and position.

    Empty payloads and duplicate captures still get their own records. A truncated block is marked
    ``WARC-Truncated``; other corruption fails the job with an error naming the file. Tasks hold
    one record at a time, regardless of file size. Empty input produces an empty version.
    """
    files = _files(spark, source, "*.{arc,arc.gz}")
    with VersionedFolder(spark, output).publish() as version, scratch_scope():
        captures = materialize(
            map_rows(
                _repartition_per_file(files),
                partial(_read_captures, settings),
                _CAPTURE_SCHEMA,
            )
        )
        files_and_revisits = files.unionByName(
            _find_revisits(captures.frame), allowMissingColumns=True
        )
        convert_file = partial(_convert_file, settings, Folder(spark, version.path).uri)
        file_stats = map_groups(
            _repartition_per_file(materialize(files_and_revisits).frame, files),
            ["file"],
            convert_file,
            "source string, file string, n_records bigint, n_revisits bigint",
        )
        file_stats.write.parquet(f"{version.path}/files")
    return version.path


def read_warc_files(
    spark: SparkSession, path: str, with_payload: bool = True
) -> DataFrame:
    """Read the WARC files in ``path`` as one row per record, verifying block digests.

    Returns ``record_id``, ``record_type``, ``url``, ``date``, ``capture_id``, ``refers_to``, and
    the stored payload's hexadecimal SHA-256 ``payload_digest``, ``payload_bytes`` and ``payload``.
    """
    schema = f"{_RECORD_SCHEMA}, payload binary" if with_payload else _RECORD_SCHEMA
    return map_rows(
        _repartition_per_file(_files(spark, path, "*.{warc,warc.gz}")),
        _read_warc_rows,
        schema,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload columns from its original, and add ``original_capture_id``.

    These columns are null for a revisit whose original is not in ``records``.
    """
    staged = materialize(records).frame
    payload_columns = [name for name in staged.columns if name.startswith("payload")]
    is_revisit = col("record_type") == "revisit"
    originals = staged.filter(~is_revisit).selectExpr(
        "record_id AS refers_to", "capture_id AS original_capture_id", *payload_columns
    )
    resolved = salted_join(
        staged.filter(is_revisit).drop(*payload_columns),
        originals,
        ["refers_to"],
        "left",
    )
    return staged.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    reader = reader.option("recursiveFileLookup", True)
    return reader.load(path).select(col("_metadata.file_path").alias("file"))


def _repartition_per_file(df: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Repartition by file, since the rows are small but each file is expensive to process."""
    return df.repartition(max(1, 2 * (df if files is None else files).count()), "file")


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return the ``file``, ``position`` and ``original`` of each duplicate capture."""
    sort_keys = [col("capture_id").isNull(), "capture_id", "date", "file", "position"]
    original = F.min(struct(*sort_keys, "url", "record_id")).alias("original")
    digest_counts = captures.groupBy("digest").agg(
        original, F.count("*").alias("count")
    )
    duplicate_digests = materialize(digest_counts.filter("count > 1")).frame
    candidates = captures.select("digest", "file", "position", "record_id")
    matched = salted_join(
        candidates, duplicate_digests, ["digest"], counts=duplicate_digests
    )
    return matched.filter("record_id <> original.record_id").select(
        "file", "position", "original"
    )


def _read_captures(settings: ConversionSettings, row: Mapping) -> Iterator[dict]:
    for position, record in enumerate(_convert_arc_records(row["file"], settings)):
        fields = record.fields
        if (
            fields["WARC-Type"] == "response"
            and len(record.payload) >= settings.min_revisit_bytes
        ):
            location = {"file": row["file"], "position": position}
            yield _extract_identity_fields(fields) | location | {
                "digest": fields["WARC-Payload-Digest"]
            }


def _convert_file(
    settings: ConversionSettings, folder_uri: str, work: pa.Table
) -> pa.Table:
    source, count = work["file"][0].as_py(), 0
    revisits = work.drop_null()
    originals = dict(zip(revisits["position"].to_pylist(), revisits["original"]))
    with create_file(folder_uri, _make_warc_filename(source)) as file:
        for record in _convert_arc_records(source, settings):
            output_record = (
                _to_revisit_record(record, originals[count].as_py())
                if count in originals
                else record
            )
            file.write(
                formats.encode_warc_member(output_record, settings.compression_level)
            )
            count += 1
    filenames = {"source": source, "file": _make_warc_filename(source)}
    return pa.Table.from_pylist(
        [filenames | {"n_records": count, "n_revisits": len(originals)}]
    )


def _convert_arc_records(source: str, settings: ConversionSettings) -> Iterator[Record]:
    """Yield the WARC equivalent of each record in an ARC file."""
    warcinfo_id = _make_record_id(source, 0)
    for position, arc_record in enumerate(
        formats.read_archive(source, formats.arc_records)
    ):
        common_fields = {
            "WARC-Record-ID": _make_record_id(source, position),
            "WARC-Date": formats.to_warc_date(arc_record.fields["date"]),
        }
        if position:
            type_fields = _build_capture_fields(arc_record, settings.id_header) | {
                "WARC-Warcinfo-ID": warcinfo_id
            }
        else:
            filename = _make_warc_filename(source)
            type_fields = {
                "WARC-Type": "warcinfo",
                "WARC-Filename": filename,
                "Content-Type": "text/plain",
            }
        yield Record(type_fields | common_fields, arc_record.block)


def _build_capture_fields(arc_record: Record, id_header: str | None) -> dict[str, str]:
    url = arc_record.fields["url"]
    http_headers = arc_record.http_headers
    fields = {
        "WARC-Type": (
            "response"
            if http_headers or url.startswith(("http", "dns:"))
            else "resource"
        ),
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARACTERS),
        "WARC-Payload-Digest": formats.digest(arc_record.payload),
        "Content-Type": (
            "application/http;msgtype=response"
            if http_headers
            else arc_record.fields["content_type"]
        ),
    }
    if arc_record.fields["ip"] not in ("-", "0", "0.0.0.0"):
        fields["WARC-IP-Address"] = arc_record.fields["ip"]
    if len(arc_record.block) < int(arc_record.fields["length"]):
        fields["WARC-Truncated"] = "unspecified"
    if id_header:
        pattern = rf"(?im)^{re.escape(id_header)}: *(-?[0-9]+)\s*$"
        if id_match := re.search(pattern, http_headers.decode("latin-1")):
            fields["WARC-Capture-ID"] = id_match[1]
    return fields


def _to_revisit_record(record: Record, original: Mapping[str, str]) -> Record:
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return Record({**record.fields, **fields}, record.http_headers)


def _read_warc_rows(row: Mapping) -> Iterator[dict]:
    for record in formats.read_archive(row["file"], formats.warc_records):
        payload = record.payload
        yield _extract_identity_fields(record.fields) | {
            "record_type": record.fields["WARC-Type"],
            "refers_to": record.fields.get("WARC-Refers-To"),
            "payload_digest": formats.digest(payload).partition(":")[2],
            "payload_bytes": len(payload),
            "payload": payload,
        }


def _extract_identity_fields(fields: Mapping[str, str]) -> dict:
    capture_id = fields.get("WARC-Capture-ID")
    return {
        "record_id": fields["WARC-Record-ID"],
        "url": fields.get("WARC-Target-URI"),
        "date": fields["WARC-Date"],
        "capture_id": int(capture_id) if capture_id else None,
    }


def _make_record_id(source: str, position: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{position}').urn}>"


def _make_warc_filename(source: str) -> str:
    """Build the output filename, with a path hash to avoid collisions across source folders."""
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    return f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:16]}.warc.gz"
