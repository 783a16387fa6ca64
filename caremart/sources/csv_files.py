"""Bulk load a directory of `<SOURCE>.csv` files into typed tables.

Records follow the strict rules in `deliveries`, except that timestamps may have fractional seconds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.scratch import temporary_steps
from caremart.session import run_concurrently
from caremart.shipping import ship_library
from caremart.sources.deliveries import REQUIRED, SHAPE, TYPE, WIDTH, validate_lines
from caremart.sources.layouts import CSV_LINES, FEEDS, ICU_EVENTS, TABLES, Layout
from caremart.sources.multiline import assemble_multiline_records, steady_blocks
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse

# Layouts of a CSV source directory: one set of files per table, with ICU events split by feed.
FILE_LAYOUTS = (
    *(layout for layout in TABLES.values() if layout not in (ICU_EVENTS, CSV_LINES)),
    *(replace(ICU_EVENTS, name=feed) for feed in FEEDS),
)


@dataclass(frozen=True)
class CsvFormat:
    """CSV parsing and validation options.

    Attributes:
        multiline: Whether quoted fields may contain line breaks. Costs up to two extra scans.
        most_lines: Maximum lines per record. Exceeding it fails the load as an unclosed quote.
        time_format: Spark datetime pattern for timestamps that are not in ISO format.
        constrained: Whether required-field and maximum-length violations also fail the load.
    """

    multiline: bool = False
    most_lines: int = 100_000
    time_format: str | None = None
    constrained: bool = False


PLAIN_CSV = CsvFormat()


def read_csv(
    spark: SparkSession, path: str, layout: Layout, csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Read a CSV file or directory, mapping fields to `layout` by position. Fail on bad records.

    Large files are read in parallel blocks, even with multiline records. The error reports the
    file and the failure reason but omits the record, which could identify a patient.
    """
    ship_library(spark)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS block_length",
        "value AS line",
    )
    if csv_format.multiline:
        records = assemble_multiline_records(lines, csv_format.most_lines)
    else:
        tagged_lines = lines.withColumn(
            "first_block", F.expr("if(block = 0, xxhash64(path) | 1, 0)")
        )
        records = tagged_lines.mapInArrow(_drop_headers, "path string, line string")
    validated_df = validate_lines(
        records, layout, fractions=True, time_format=csv_format.time_format
    )

    fatal_reasons = (
        (SHAPE, TYPE, REQUIRED, WIDTH) if csv_format.constrained else (SHAPE, TYPE)
    )
    message = F.concat_ws(
        " ", F.lit("Bad record in"), "path", F.lit("-"), "reason", "column_name"
    )
    valid_or_raise = F.when(
        F.col("reason").isin(*fatal_reasons), F.raise_error(message)
    ).otherwise(True)
    return validated_df.filter(valid_or_raise).select(*layout.columns)


def define_source_table(layout: Layout) -> Table:
    """Return the definition of the typed target table for a source's files."""
    return Table(f"source_{layout.name}", layout.columns)


def load_csv_folder(
    warehouse: Warehouse,
    source_dir: str,
    layouts: Sequence[Layout] = FILE_LAYOUTS,
    csv_format: CsvFormat = PLAIN_CSV,
) -> None:
    """Overwrite each source's typed table with the contents of its CSV files.

    A bad record fails that source's load. The error is raised after the other loads finish.
    """

    def load_source(layout: Layout) -> None:
        with warehouse.load(define_source_table(layout), "BULK LOAD") as load:
            path = f"{source_dir}/{layout.file_name}"
            load.replace(read_csv(warehouse.spark, path, layout, csv_format))

    with temporary_steps(warehouse.spark), steady_blocks(warehouse.spark):
        run_concurrently(
            warehouse.spark, [partial(load_source, layout) for layout in layouts]
        )


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the header line from each file's first block. In SQL this would require a shuffle."""
    prev_tag = 0
    for batch in filter(len, batches):
        block_tags = batch["first_block"].to_numpy()
        is_header = (block_tags != 0) & (
            block_tags != np.append(prev_tag, block_tags[:-1])
        )
        prev_tag = block_tags[-1]
        yield batch.select(["path", "line"]).filter(~is_header)
