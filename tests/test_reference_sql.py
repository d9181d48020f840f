"""Each job with reference SQL gives the same rows as that SQL over the same tables."""

import os

import pytest

from compare import assert_same_rows, duckdb_result
from starsieve.plans import candidates, catalog, classifier, streams
from starsieve.plans.sql import jobs_with_reference_sql, reference_sql

MODULES = (catalog, candidates, classifier, streams)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", jobs_with_reference_sql())
def test_job_matches_reference_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    df = job(name)(spark, data_dir)
    cols, rows = duckdb_result(data_dir, reference_sql(name))
    assert_same_rows([tuple(r) for r in df.collect()], df.columns, cols, rows)


# Jobs whose inputs carry the most nulls, repeated rows and repeated keys.
ODD_JOBS = ["union_sources", "duplicate_listings", "missing_value_profile", "holdout_split", "impute_mode_fit",
            "one_hot_vocabulary", "accept_valid_candidates", "reject_invalid_candidates", "csv_infer_types"]
