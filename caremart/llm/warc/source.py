"""A Python data source that reads `.warc` and `.warc.gz` files, one row per record.

Columns map to headers by snake_case name, except for `file`, `headers` (a map of all headers),
`http_status` and `payload`. Missing headers are read as null, as are invalid or out-of-range
values in integer columns.

Filters on `file` and on header columns are pushed down. Pruned files are never opened, and the
blocks of non-matching records are skipped: with a seek in uncompressed files, and without being
parsed, decoded or sent to Spark in gzip files. All blocks are skipped if the schema includes
neither `payload` nor `http_status`.
"""

from __future__ import annotations

import gzip
import io
import operator
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import IntegralType, StringType, StructType

from caremart.llm.storage import to_absolute_path, resolve_filesystem
from caremart.llm.warc.records import (
    Headers,
    MalformedArchive,
    decode_block,
    read_records,
)
from caremart.shipping import ship_library

DEFAULT_SCHEMA = """
    file string, warc_type string, warc_record_id string, warc_date string, warc_target_uri string,
    warc_payload_digest string, warc_refers_to string, content_type string, content_length long,
    headers map<string, string>, http_status int, payload binary
"""

_BLOCK_COLUMNS = ("http_status", "payload")
# Always-null sentinel column: header names cannot contain a colon.
_NO_HEADER = ":"
_PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_BUFFER_BYTES = 1 << 16
_INTEGER = re.compile(r"-?[0-9]{1,19}")

_COMPARISONS: dict[type, Callable[[Any, Any], bool | None]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_NULL_TESTS = (datasource.IsNull, datasource.IsNotNull, datasource.EqualNullSafe)


def read_warc(
    spark: SparkSession, path: str, schema: str = DEFAULT_SCHEMA, **options: Any
) -> DataFrame:
    """Read records from a WARC file, or recursively from all WARC files in a directory.

    Spark retains pushed-down filters on the loaded table, so call this once per scan if a query
    reads the archives more than once.

    Args:
        options: `partition_bytes` limits the partition size when combining small files; files are
            never split. With `on_malformed="skip"`, a corrupt file yields the records before the
            first error instead of failing the query.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    ship_library(spark)
    spark.dataSource.register(WarcDataSource)
    options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    reader = (
        spark.read.format("warc")
        .schema(f"{schema}, `{_NO_HEADER}` string")
        .options(**options)
    )
    # Add an always-true filter, since an unfiltered query would inherit the last query's filters.
    return (
        reader.load(to_absolute_path(path))
        .where(f"`{_NO_HEADER}` IS NULL")
        .drop(_NO_HEADER)
    )


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)


@dataclass
class WarcFilePartition(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self.schema = schema
        self.path = options["path"]
        self.partition_bytes = int(options.get("partition_bytes", _PARTITION_BYTES))
        self.min_partitions = int(options.get("min_partitions", 1))
        self.skips_damage = options.get("on_malformed", "fail") == "skip"
        self.filters: list[Filter] = []
        self.header_types = {
            field.name: field.dataType
            for field in schema
            if field.name not in ("headers", *_BLOCK_COLUMNS)
        }
        self.integer_bits = {}
        for name, data_type in self.header_types.items():
            if isinstance(data_type, IntegralType):
                self.integer_bits[name] = to_arrow_type(data_type).bit_width
            elif data_type != StringType():
                raise TypeError(
                    f"The header column {name} must be a string or an integer"
                )

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if _get_filter_column(condition) in self.header_types:
                self.filters.append(condition)
            else:
                yield condition

    def partitions(self) -> Sequence[WarcFilePartition]:
        """Bin-pack whole files, largest first, into partitions of roughly equal size."""
        archives = sorted(self._archives(), key=lambda info: (-info.size, info.path))
        target_bytes = sum(info.size for info in archives) // self.min_partitions
        partitions, remaining_bytes = [], -1
        for info in archives:
            if info.size > remaining_bytes:
                partitions.append(WarcFilePartition([]))
                remaining_bytes = min(self.partition_bytes, target_bytes)
            partitions[-1].paths.append(info.path)
            remaining_bytes -= info.size
        return partitions or [WarcFilePartition([])]

    def read(self, partition: WarcFilePartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows, batch_bytes = [], 0
        for path in partition.paths:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _archives(self) -> Iterator[fs.FileInfo]:
        """List the files to read. As in Spark, names starting with `_` or `.` are hidden."""
        filesystem, root = resolve_filesystem(self.path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            files = [
                info
                for info in filesystem.get_file_info(
                    fs.FileSelector(root, recursive=True)
                )
                if info.is_file
                and info.path.endswith((".warc", ".warc.gz"))
                and not any(map(_is_hidden, info.path.removeprefix(root).split("/")))
            ]
        file_filters = [
            condition
            for condition in self.filters
            if _get_filter_column(condition) == "file"
        ]
        return (
            info
            for info in files
            if all(_evaluate_filter(condition, info.path) for condition in file_filters)
        )

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        filters = [
            (condition, _get_filter_column(condition)) for condition in self.filters
        ]

        def get_value(headers: Headers, column: str) -> str | int | None:
            text = path if column == "file" else headers.get(column)
            is_text = text is None or column not in self.integer_bits
            return text if is_text else _parse_integer(text, self.integer_bits[column])

        def matches_filters(headers: Headers) -> bool:
            return all(
                _evaluate_filter(condition, get_value(headers, column))
                for condition, column in filters
            )

        include_blocks = any(name in self.schema.names for name in _BLOCK_COLUMNS)
        with resolve_filesystem(self.path)[0].open_input_file(path) as raw:
            stream = gzip.open(raw) if path.endswith(".gz") else raw
            try:
                buffered = io.BufferedReader(stream, _BUFFER_BYTES)
                for headers, block in read_records(
                    buffered, matches_filters, include_blocks
                ):
                    row = {
                        column: get_value(headers, column)
                        for column in self.header_types
                    }
                    if include_blocks:
                        row["http_status"], row["payload"] = decode_block(
                            headers, block
                        )
                    yield row | {"headers": headers}
            except (MalformedArchive, EOFError, gzip.BadGzipFile, zlib.error) as error:
                if not self.skips_damage:
                    raise MalformedArchive(f"{path}: {error}") from error


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def _parse_integer(text: str, bit_width: int) -> int | None:
    limit = 1 << (bit_width - 1)
    return (
        int(text) if _INTEGER.fullmatch(text) and -limit <= int(text) < limit else None
    )


def _get_filter_column(condition: Filter) -> str | None:
    """Return the top-level column a filter references, or None if the filter is unsupported."""
    if isinstance(condition, datasource.Not):
        return _get_filter_column(condition.child)
    is_supported = isinstance(condition, (*_COMPARISONS, *_NULL_TESTS))
    return (
        condition.attribute[0]
        if is_supported and len(condition.attribute) == 1
        else None
    )


def _evaluate_filter(condition: Filter, value: Any) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    match condition:
        case datasource.Not(child=child):
            child_result = _evaluate_filter(child, value)
            return None if child_result is None else not child_result
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == condition.value
    if value is None or condition.value is None:
        return None
    return _COMPARISONS[type(condition)](value, condition.value)
