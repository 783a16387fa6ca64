"""Compare every query that has an exact result with its SQL specification.

Each query runs on sample data, on edge-case data using the code paths for large datasets, and on
empty data.
"""

from __future__ import annotations

import pytest

from caremart.catalog import discover_queries
from caremart.specs import list_spec_names
from tests.support import assert_matches_spec

QUERIES = discover_queries()
QUERIES_WITH_SPEC = sorted(QUERIES.keys() & set(list_spec_names()))

# These queries return approximations, model outputs or check results, and are tested separately.
QUERIES_WITHOUT_SPEC = {
    "approx_heavy_lab_keys",
    "approx_lab_reference_ranges",
    "approx_patients_per_test",
    "check_source_columns",
    "check_source_keys",
    "cluster_admissions_by_labs",
    "predict_icu_mortality",
    "predict_icu_stay_length",
    "predict_readmission",
    "stream_warehouse_refresh",
    "ward_flow_rank",
    "warehouse_job_log",
}


@pytest.fixture(scope="session")
def comparisons(start_cases, spark, strained, sample_data, awkward_dir, empty_dir):
    setups = {
        "sample": (spark.newSession(), str(sample_data / "sf0.01")),
        "awkward": (strained, awkward_dir),
        "empty": (spark.newSession(), empty_dir),
    }

    def compare_with_spec(name: str, data: str) -> None:
        session, source_dir = setups[data]
        assert_matches_spec(QUERIES[name](session, source_dir), name, source_dir)

    return start_cases(test_query_matches_its_specification, compare_with_spec)


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_its_specification(comparisons, name, data):
    comparisons[data, name].result()


def test_every_exact_query_has_a_specification():
    assert QUERIES.keys() - set(QUERIES_WITH_SPEC) == QUERIES_WITHOUT_SPEC
