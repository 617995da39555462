"""Model-table preparation and profile jobs match their SQL statements."""

from __future__ import annotations

import pytest

from paxaudit.plans import modeling, preparation, profiling
from tests.oracle import assert_same_rows

CASES = [
    (preparation.schema_alignment_table, preparation.SCHEMA_ALIGNMENT_SQL),
    (profiling.top_cardinality_table, profiling.TOP_CARDINALITY_SQL),
    (profiling.rating_column_detection_table, profiling.RATING_COLUMN_DETECTION_SQL),
    (profiling.rating_satisfaction_profile_table, profiling.RATING_SATISFACTION_PROFILE_SQL),
    (modeling.not_applicable_fill_table, modeling.NOT_APPLICABLE_FILL_SQL),
    (modeling.median_imputation_table, modeling.MEDIAN_IMPUTATION_SQL),
    (modeling.standardization_table, modeling.STANDARDIZATION_SQL),
    (modeling.one_hot_encoding_table, modeling.ONE_HOT_ENCODING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), sql, d)
