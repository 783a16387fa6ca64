"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from caremart.analytics import sketches
from tests.support import collect_sorted_rows, fetch_duckdb_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def source_dir(request, sample_data, awkward_dir, empty_dir) -> str:
    source_dirs = {
        "sample": str(sample_data / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return source_dirs[request.param]


def test_approx_distinct_patient_counts_are_within_five_percent(spark, source_dir):
    exact = fetch_duckdb_rows(
        """SELECT item_id, coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT patient_id)
        FROM (SELECT *, year(chart_time) AS year FROM lab_events WHERE chart_time IS NOT NULL)
        GROUP BY GROUPING SETS ((item_id, year), (item_id))""",
        source_dir,
    )
    estimates = collect_sorted_rows(
        sketches.approx_patients_per_test(spark, source_dir)
    )
    for (*group, estimate), (*exact_group, exact_count) in zip(
        estimates, sorted(exact), strict=True
    ):
        assert group == exact_group
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 1)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    exact = fetch_duckdb_rows(
        """SELECT item_id, list(value_num ORDER BY value_num)
        FROM lab_events WHERE value_num IS NOT NULL GROUP BY ALL ORDER BY item_id""",
        source_dir,
    )
    estimates = collect_sorted_rows(
        sketches.approx_lab_reference_ranges(spark, source_dir)
    )
    for row, (item_id, values) in zip(estimates, exact, strict=True):
        assert row[:4] == (item_id, len(values), values[0], values[-1])
        for estimate, p in zip(row[4:], (0.025, 0.5, 0.975), strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * len(values) + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= p * len(values) <= max_rank + tolerance


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, source_dir
):
    ((total,),) = fetch_duckdb_rows("SELECT count(*) FROM lab_events", source_dir)
    counts = fetch_duckdb_rows(
        """SELECT (name, key), count(*)
        FROM (UNPIVOT lab_events ON patient_id, admission_id, item_id INTO NAME name VALUE key)
        GROUP BY ALL""",
        source_dir,
    )
    exact = dict(counts)
    heavy_hitters = collect_sorted_rows(
        sketches.approx_heavy_lab_keys(spark, source_dir)
    )
    assert {row[:2] for row in heavy_hitters} >= {
        key for key, count in counts if count >= total / 100
    }
    for column, value, estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert exact[column, value] >= total / 200
        assert abs(estimate - exact[column, value]) <= total / 200
