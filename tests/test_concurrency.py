"""Test concurrent Spark job submission."""

from functools import partial
from threading import Barrier

from firmwatch.concurrency import run_in_parallel


def test_each_task_has_its_own_local_properties(spark):
    # Spark stores the query execution ID in local properties, so sharing them would mix up queries.
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def set_and_read(value):
        context.setLocalProperty("marker", value)
        barrier.wait()
        return context.getLocalProperty("marker")

    assert run_in_parallel(
        spark, *(partial(set_and_read, value) for value in "ab")
    ) == ["a", "b"]
