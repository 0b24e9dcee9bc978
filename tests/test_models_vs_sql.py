"""Each model with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from spokeflow.plans import models
from spokeflow.plans.model_sql import MODEL_SQL
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(MODEL_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_model_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    got = getattr(models, name)(spark, tables_dir)
    want = duckdb_rows(tables_dir, MODEL_SQL[name])
    assert_same_rows(got, want)
