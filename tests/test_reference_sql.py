"""Every job that has reference SQL returns exactly the rows the SQL states.

Jobs that load the newest batch must instead refuse it when the batch
breaks a load rule; the readiness SQL says whether it does.
"""

import pytest

from candlestack.operators.staging import LoadError
from candlestack.plans import batches, files, ingest, reference_sql, streams, warehouse
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {}
for module in (batches, files, ingest, streams, warehouse):
    for name in reference_sql.available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

NEWEST_READY = """
WITH r AS ({readiness})
SELECT loadable FROM r WHERE batch_file = (
  SELECT batch_file FROM tidy_batches ORDER BY batch_modified_at DESC, batch_file DESC LIMIT 1)
"""


def newest_batch_loadable(folder: str) -> bool:
    sql = NEWEST_READY.format(readiness=reference_sql.text("batch_load_readiness"))
    return bool(duckdb_rows(sql, folder)[1][0][0])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, job, scale):
    folder = f"{data_dir}/{scale}"
    try:
        df = JOBS[job](spark, folder)
        df.collect()
    except LoadError:
        assert not newest_batch_loadable(folder), "a loadable batch was refused"
        return
    assert_same_rows(df, reference_sql.text(job), folder)
