"""Map-side reassembly of CSV records whose quoted fields contain line breaks.

A multiline record spans from one line with an odd quote count to the next such line. A first pass
counts those lines per block (file split) to determine which blocks start mid-record. Each task
then concatenates the lines within its blocks, so only records that cross a block boundary, at
most one per boundary, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.scratch import materialize_with_metrics

_PARALLELISM = "spark.sql.leafNodeDefaultParallelism"

_BLOCK_COLUMNS = ["path", "block", "block_length"]
_HAS_ODD_QUOTE_COUNT = (
    """(octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""
)
_PRECEDING_BLOCKS_WINDOW = "(PARTITION BY path ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

# A fragment is the portion of a record contained in a single block.
_FRAGMENT_SCHEMA = (
    "block_id bigint, is_first boolean, is_closed boolean, n_lines bigint, line string"
)


@contextmanager
def steady_blocks(spark: SparkSession) -> Iterator[None]:
    """Pin scan parallelism so file splits match across passes, even if executors scale."""
    if spark.conf.get(_PARALLELISM, None):
        yield
        return
    spark.conf.set(_PARALLELISM, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_PARALLELISM)


def assemble_multiline_records(lines_df: DataFrame, most_lines: int) -> DataFrame:
    """Return the reassembled records as `path` and `line`, excluding each file's header.

    Args:
        lines_df: A text file scan with `path`, `block` (start offset), `block_length` and `line`.
            The query fails if block boundaries change between passes; use `steady_blocks` to
            prevent this.
        most_lines: Maximum number of lines per record. Longer records raise an error.
    """
    lines_df = lines_df.withColumn("is_odd", F.expr(_HAS_ODD_QUOTE_COUNT))
    blocks_df, metrics = materialize_with_metrics(
        _summarize_blocks(lines_df), cut="count_if(is_cut)"
    )
    is_complete = "is_closed AND NOT is_continued"
    # Check before merging fragments so an unclosed quote cannot collect the rest of its file.
    is_too_long = f"n_lines + if(is_continued, lines_between, 0) > {most_lines}"
    complete_df = (
        _build_fragments(lines_df, blocks_df, "true", most_lines)
        .filter(_fail_if_too_long(is_too_long, keep=f"{is_complete} AND NOT is_header"))
        .select("path", "line")
    )
    if not metrics["cut"]:
        return complete_df
    merged_df = (
        _build_fragments(lines_df, blocks_df, "is_cut", most_lines)
        .filter(_fail_if_too_long(is_too_long, keep=f"NOT ({is_complete})"))
        .groupBy("path", F.expr("if(is_continued, opened_in, block)"))
        .agg(
            *alias_columns(
                pieces="sort_array(collect_list(struct(block, line)))",
                n_lines="sum(n_lines)",
            ),
            *alias_columns(
                is_header="bool_or(is_header)", is_closed="bool_or(is_closed)"
            ),
        )
        .filter(
            _fail_if_too_long(
                f"n_lines > {most_lines}", keep="NOT (is_header AND is_closed)"
            )
        )
        .selectExpr("path", "array_join(pieces.line, '\n') AS line")
    )
    return complete_df.unionByName(merged_df)


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return one row per block, with `is_cut` set if the block starts or ends mid-record.

    For a block that starts mid-record (`begins_open`), `opened_in` is the block where that record
    starts and `lines_between` is the number of lines in the intervening blocks.
    """
    return (
        lines_df.groupBy(*_BLOCK_COLUMNS)
        .agg(*alias_columns(all_lines="count(*)", odd_lines="count_if(is_odd)"))
        .selectExpr(
            "*",
            f"coalesce(sum(odd_lines) OVER {_PRECEDING_BLOCKS_WINDOW}, 0) % 2 = 1 AS begins_open",
            f"coalesce(sum(all_lines) OVER {_PRECEDING_BLOCKS_WINDOW}, 0) AS lines_before",
        )
        .selectExpr(
            "*",
            f"max(if(odd_lines > 0, block, NULL)) OVER {_PRECEDING_BLOCKS_WINDOW} AS opened_in",
            f"max(if(odd_lines > 0, lines_before + all_lines, 0)) OVER {_PRECEDING_BLOCKS_WINDOW} AS opener_end",
        )
        .selectExpr(
            *_BLOCK_COLUMNS,
            "monotonically_increasing_id() AS block_id",
            "begins_open",
            "begins_open OR odd_lines % 2 = 1 AS is_cut",
            "opened_in",
            "lines_before - opener_end AS lines_between",
        )
    )


def _build_fragments(
    lines_df: DataFrame, blocks_df: DataFrame, block_filter: str, most_lines: int
) -> DataFrame:
    """Build record fragments for the matching blocks. The broadcast join preserves line order."""
    block_mismatch_error = F.raise_error(
        F.concat("path", F.lit(" was cut into other blocks between two passes"))
    )
    return (
        lines_df.join(F.broadcast(blocks_df), _BLOCK_COLUMNS, "left")
        .filter(
            F.when(F.isnull("block_id"), block_mismatch_error).otherwise(
                F.expr(block_filter)
            )
        )
        .select("block_id", "begins_open", "is_odd", "line")
        .mapInArrow(partial(_concat_lines, most_lines=most_lines), _FRAGMENT_SCHEMA)
        .join(F.broadcast(blocks_df), "block_id")
        .selectExpr(
            "*",
            "is_first AND begins_open AS is_continued",
            "is_first AND block = 0 AS is_header",
        )
    )


def _fail_if_too_long(is_too_long: str, keep: str) -> Column:
    unclosed_quote_error = F.raise_error(
        F.concat(F.lit("Bad record in "), "path", F.lit(" - unclosed quote"))
    )
    return F.when(F.expr(is_too_long), unclosed_quote_error).otherwise(F.expr(keep))


def _concat_lines(
    batches: Iterator[pa.RecordBatch], most_lines: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into fragments. An oversized one ends its block and fails the load."""
    for _, block_batches in groupby(
        _split_at_blocks(batches), lambda batch: batch["block_id"][0].as_py()
    ):
        pending, n_fragments = None, 0
        for batch in block_batches:
            lines = pa.concat_batches([pending, batch]) if pending else batch
            starts_mid_record = n_fragments == 0 and lines["begins_open"][0].as_py()
            quote_parity = np.logical_xor.accumulate(
                lines["is_odd"].to_numpy(zero_copy_only=False)
            )
            bounds = np.append(0, np.flatnonzero(quote_parity == starts_mid_record) + 1)
            if len(bounds) > 1:
                yield _concat_between_bounds(lines, bounds, n_fragments, is_closed=True)
            pending = lines[bounds[-1] :]
            n_fragments = n_fragments + len(bounds) - 1
            if len(pending) > most_lines:
                break
        if pending:
            yield _concat_between_bounds(
                pending, np.array([0, len(pending)]), n_fragments, is_closed=False
            )


def _split_at_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        block_starts = np.flatnonzero(np.diff(batch["block_id"].to_numpy())) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *block_starts, len(batch)])
        )


def _concat_between_bounds(
    lines: pa.RecordBatch, bounds: np.ndarray, fragment_offset: int, is_closed: bool
) -> pa.RecordBatch:
    """Build a fragment per pair of adjacent bounds, indexed in the block from `fragment_offset`."""
    line_values = lines["line"]
    n_lines = np.diff(bounds)
    grouped_lines = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), line_values)
    return pa.record_batch(
        {
            "block_id": lines["block_id"].take(bounds[:-1]),
            "is_first": np.arange(len(n_lines)) + fragment_offset == 0,
            "is_closed": np.full(len(n_lines), is_closed),
            "n_lines": n_lines,
            "line": pc.binary_join(grouped_lines, pa.scalar("\n", line_values.type)),
        }
    )
