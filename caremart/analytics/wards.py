"""Ward analytics: occupancy, transfer paths, patient flow and contact tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremart.domain.admissions import died_in_hospital
from caremart.domain.wards import get_ward_intervals
from caremart.functions import alias_columns
from caremart.functions.text import care_unit
from caremart.functions.times import HOUR, elapsed_seconds
from caremart.operators.graph import connected_components, page_rank
from caremart.operators.intervals import CELL_COLUMNS, Intervals
from caremart.operators.lookup import Lookup
from caremart.operators.ordered import lag_value, with_window_columns
from caremart.operators.relational import with_share_of_total
from caremart.scratch import materialize
from caremart.sources.tables import Sources


def ward_peak_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each ward's peak occupancy, the time it was first reached, and total bed hours."""
    measures = alias_columns(
        spell_count="sum(entries)",
        peak_occupancy="max(occupancy)",
        peak_time="min_by(time, struct(-occupancy, time))",
        bed_hours=f"sum(double(length) * occupancy) / {HOUR}",
        occupied_hours=f"double(sum(length) FILTER (WHERE occupancy > 0)) / {HOUR}",
    )
    return (
        _load_ward_intervals(Sources(spark, source_dir))
        .occupancy()
        .withColumn("length", elapsed_seconds("time", "next_time"))
        .groupBy("ward_id")
        .agg(*measures)
    )


def care_unit_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count admissions and deaths for each care unit path, such as 'A>B>A'."""
    sources = Sources(spark, source_dir)
    unit = care_unit("coalesce(nullif(trim(curr_careunit), ''), 'UNKNOWN')")
    transfers = (
        sources.read("transfers")
        .filter("in_time IS NOT NULL AND curr_ward_id IS NOT NULL")
        .select("hadm_id", "in_time", "row_id", *alias_columns(unit=unit))
    )
    outcomes = sources.read("admissions").select(
        "hadm_id", *alias_columns(died=died_in_hospital())
    )
    # Drop consecutive duplicate units before collect_list so each group buffers only its path.
    path_expr = "sort_array(collect_list(struct(in_time, row_id, unit))).unit"
    paths = (
        with_window_columns(
            transfers,
            ["hadm_id"],
            ["in_time", "row_id"],
            {"unit_before": lag_value("unit")},
        )
        .filter("unit IS DISTINCT FROM unit_before")
        .groupBy("hadm_id")
        .agg(*alias_columns(path=f"array_join({path_expr}, '>')"))
        .join(outcomes, "hadm_id")
        .groupBy("path")
        .agg(*alias_columns(admission_count="count(*)", death_count="count_if(died)"))
    )
    return with_share_of_total(paths, "admission_share", "admission_count")


def ward_flow_rank(
    spark: SparkSession, source_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score wards by PageRank on the patient transfer graph, weighted by transfer count."""
    transfer_counts = (
        Sources(spark, source_dir)
        .read("transfers")
        .filter("prev_ward_id != curr_ward_id")
        .groupBy("prev_ward_id", "curr_ward_id")
        .count()
    )
    ranks = page_rank(transfer_counts.toDF("source", "target", "weight"), damping)
    return ranks.toDF("ward_id", "moves_in", "moves_out", "score")


def ward_contact_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group admissions into connected components of ward contacts, labeled by minimum `hadm_id`.

    All intervals in an island of overlapping ward stays are connected, so one edge from each
    interval to the island's first admission replaces the pairwise contact edges.
    """
    islands = _load_ward_intervals(Sources(spark, source_dir)).islands(
        join_touching=False
    )
    edges = materialize(islands.selectExpr("hadm_id AS a", "island_first.hadm_id AS b"))
    members = materialize(
        edges.selectExpr("a AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS hadm_id", "coalesce(component, node) AS component")
    )
    clusters = Lookup.materialized(
        members.groupBy("component").agg(
            *alias_columns(cluster_id="min(hadm_id)", cluster_size="count(*)")
        )
    )
    return clusters.join(members, "component", spread_by=["hadm_id"]).drop("component")


def contact_trace_hops(
    spark: SparkSession, source_dir: str, hops: int = 3
) -> DataFrame:
    """Trace ward contacts up to `hops` hops from admissions that required MRSA isolation."""
    sources = Sources(spark, source_dir)
    mrsa_callouts = sources.read("callout").filter("request_mrsa = 1")
    return trace_contacts(_load_ward_intervals(sources), mrsa_callouts, hops)


def trace_contacts(
    ward_intervals: Intervals, index_admissions: DataFrame, hops: int
) -> DataFrame:
    """Return admissions within `hops` contacts of an index admission, each with its nearest index.

    Runs a breadth-first search through the intervals' overlap cells. Each cell propagates only the
    minimum `index_hadm_id` that reaches it, which avoids generating all pairs on a crowded ward.
    """
    cell_keys = ["ward_id", *CELL_COLUMNS, "covers"]
    cells = materialize(ward_intervals.meeting_cells())
    probe_cells = cells.selectExpr(
        "hadm_id", "ward_id", *CELL_COLUMNS, "NOT covers AS covers"
    )
    visited = frontier = materialize(
        index_admissions.selectExpr(
            "hadm_id", "0 AS hops", "hadm_id AS index_hadm_id"
        ).distinct()
    )
    min_index_agg = alias_columns(index_hadm_id="min(index_hadm_id)")
    for hop in range(1, hops + 1):
        min_index_by_cell = (
            probe_cells.join(frontier, "hadm_id")
            .groupBy(*cell_keys)
            .agg(*min_index_agg)
        )
        frontier = materialize(
            Lookup.materialized(min_index_by_cell)
            .join(cells, *cell_keys, spread_by=["hadm_id"])
            .groupBy("hadm_id")
            .agg(*alias_columns(hops=str(hop)), *min_index_agg)
            .join(visited, "hadm_id", "left_anti")
        )
        visited = visited.unionByName(frontier)
    return visited


def _load_ward_intervals(sources: Sources) -> Intervals:
    ward_stays = get_ward_intervals(sources.read("transfers"))
    return Intervals(ward_stays, ["ward_id"], "in_time", "out_time", ids=["hadm_id"])
