"""Every query with reference SQL returns the same rows as that SQL."""

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tidemark import jobs
from tidemark.operators.reference_sql import available, reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    actual = getattr(jobs, name)(spark, root).toPandas()
    expected = duckdb_result(root, reference_sql(name))
    assert_same_rows(actual, expected)
