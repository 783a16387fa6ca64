"""Write a DataFrame in WARC format, with separate output files per task."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.batches import Batches, map_slices
from caremart.llm.storage import to_absolute_path, create_folder, resolve_filesystem
from caremart.llm.warc.records import format_record, column_to_header_name


def write_warc(
    records: DataFrame, path: str, gzip_level: int | None = 3, file_bytes: int = 1 << 30
) -> None:
    """Write one WARC record per row to a new directory.

    `block` holds the content block (null is written as empty); the other columns become headers.
    Tasks write hidden staging files. Only files from task attempts that Spark accepts are renamed
    to their final paths, so failed or retried tasks cannot produce duplicate records.

    Args:
        gzip_level: Compression level, or None for uncompressed output. Each record is compressed
            separately, as the standard recommends.
        file_bytes: Size at which a task rolls over to a new file.
    """
    path = to_absolute_path(path)
    create_folder(path)
    header_columns = [
        name for name in records.columns if name not in ("block", "content_length")
    ]
    header_names = [column_to_header_name(column) for column in header_columns]

    def encode_records(batches: Batches) -> Iterator[bytes]:
        for batch in batches:
            values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            for *fields, block in zip(*values, strict=True):
                record = format_record(
                    dict(zip(header_names, fields, strict=True)), block or b""
                )
                yield (
                    record
                    if gzip_level is None
                    else gzip.compress(record, gzip_level, mtime=0)
                )

    def write_staging_files(batches: Batches) -> Batches:
        fs, output_dir = resolve_filesystem(path)
        encoded_records = encode_records(batches)
        for first_record in encoded_records:
            staging_path = f"{output_dir}/_draft-{uuid4().hex}"
            with fs.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as stream:
                bytes_written = 0
                for record in chain([first_record], encoded_records):
                    bytes_written += stream.write(record)
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch({"draft": [staging_path]})

    df = records.select(
        *(F.col(name).cast("string") for name in header_columns), "block"
    )
    staging_files = map_slices(
        df, write_staging_files, "draft string", sized_by="block"
    ).collect()
    fs, output_dir = resolve_filesystem(path)
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    for file_index, (staging_path,) in enumerate(staging_files):
        fs.move(staging_path, f"{output_dir}/archive-{file_index:06d}{suffix}")
