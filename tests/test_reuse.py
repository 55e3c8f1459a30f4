from pyspark.sql import functions as F

from counterpart.functions.reuse import built_once
from counterpart.runtime.concurrency import run_concurrently


def test_concurrent_plans_share_one_cached_expression_per_argument(spark):
    calls = []

    @built_once
    def scale_id(factor):
        calls.append(factor)
        return F.transform(F.array("id"), lambda x: x * factor)

    def run_job(start):
        return (
            spark.newSession()
            .range(start, start + 1)
            .select(scale_id(2), scale_id(3), scale_id(2))
            .first()
        )

    assert list(run_concurrently(spark, run_job, range(4))) == [
        ([2 * n], [3 * n], [2 * n]) for n in range(4)
    ]
    assert sorted(calls) == [2, 3]
