"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from compare import assert_same_rows, duckdb_rows
from medallion_spark.plans import jobs
from medallion_spark.plans.reference_sql import reference_sql, reference_sql_names


CASES = [(n, s) for n in reference_sql_names() for s in ("sf0.01", "odd")]
# The sf0.1 feed holds the rejected files, so the feed jobs also run there.
CASES += [(n, "sf0.1") for n in reference_sql_names() if n.startswith("feed_") or n == "rescrape_price_changes"]


@pytest.mark.parametrize("name,scale", CASES)
def test_job_matches_reference_sql(spark, name, scale):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, reference_sql(name))
    assert_same_rows(df.collect(), df.columns, rows, cols)
