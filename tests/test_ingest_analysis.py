import pytest

from gridstrain.plans import expected_sql, ingest
from tests.compare import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_build_combined_matches_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_same(ingest.build_combined(spark, d), expected_sql("build_combined"), d,
                sort_by=["site", "timestamp"])
