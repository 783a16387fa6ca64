"""Read delivered files as numbered lines so that bad records can be traced to a file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caremart.files import Folder
from caremart.functions import alias_columns
from caremart.operators.lookup import Lookup
from caremart.operators.merge import find_rows_to_insert
from caremart.operators.ordered import running_sum, with_window_columns
from caremart.operators.relational import create_empty_df
from caremart.scratch import materialize
from caremart.sources.layouts import CSV_LINES
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse
from caremart.storage.writes import apply_changes

# Registry of all ingested files, keyed by relative path starting at the delivery date directory.
KNOWN_FILES = Table(
    "known_files",
    {"file_id": "bigint", "path": "string"},
    key=("path",),
    surrogate_key="file_id",
)

_DELIVERY_GLOB = "????-??-??/*.csv"
_DELIVERY_PATH_PATTERN = r"/(\d{4}-\d{2}-\d{2}/[^/]+\.csv(?:/[^/]+)?)$"
_LINE_BITS = 31


def read_delivered_lines(warehouse: Warehouse, delivery_dir: str) -> DataFrame:
    """Read the lines of `<delivery_dir>/<yyyy-MM-dd>/<SOURCE>.csv` into the `csv_lines` schema.

    `<SOURCE>.csv` is a file or a directory of files. The warehouse assigns each file a persistent
    ID, and a line ID combines the file ID and line number. IDs are therefore stable when other
    files are archived or added under any date.

    Large files are read in parallel blocks. Lines are numbered within each block, then offset by
    the line count of the preceding blocks.
    """
    spark = warehouse.spark
    if Folder(spark, delivery_dir).exists("") and not Folder(spark, delivery_dir).count(
        _DELIVERY_GLOB
    ):
        return create_empty_df(spark, CSV_LINES.columns)
    lines = materialize(
        spark.read.text(
            f"{delivery_dir}/{_DELIVERY_GLOB}", lineSep="\n", recursiveFileLookup=True
        )
        .filter(f"_metadata.file_path RLIKE r'{_DELIVERY_PATH_PATTERN}'")
        .selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
    )
    block_offsets = Lookup.materialized(_compute_block_offsets(warehouse, lines))
    return block_offsets.join(lines, "uri", "block", spread_by=["place"]).selectExpr(
        f"shiftleft(file_id, {_LINE_BITS}) + (place + to_line_no) AS line_id",
        "file_id",
        "file_name",
        "extract_date",
        "int(place + to_line_no) AS line_no",
        "line",
    )


def _compute_block_offsets(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    blocks = materialize(
        lines.groupBy("uri", "block")
        .agg(*alias_columns(size="count(*)", last_place="max(place)"))
        .selectExpr("*", f"regexp_extract(uri, r'{_DELIVERY_PATH_PATTERN}') AS path")
    )
    with warehouse.load(KNOWN_FILES, "INSERT") as load:
        apply_changes(
            load,
            find_rows_to_insert(
                load.read(), blocks.select("path").distinct(), ["path"]
            ),
        )
    return (
        with_window_columns(
            blocks, ["uri"], ["block"], {"lines_through": running_sum("size")}
        )
        .join(warehouse.read(KNOWN_FILES), "path")
        .selectExpr(
            "uri",
            "block",
            "file_id",
            "split_part(path, '/', 2) AS file_name",
            "date(split_part(path, '/', 1)) AS extract_date",
            "lines_through - last_place AS to_line_no",
        )
    )
