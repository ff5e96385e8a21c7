import numpy as np
from pyspark.sql import functions as F

from roadspeed.llm.linear import TASKS_TOGETHER, summed_counters, task_counters


def test_counters_of_many_tasks_are_summed_in_groups(spark):
    def count(batch, total):
        np.add.at(total, batch.column(0).to_numpy() % 70_000, np.int32(1))

    rows = spark.range(0, 140_000, 1, 2 * TASKS_TOGETHER + 3)
    together = task_counters(rows, count, 70_000).groupBy("slice", "tasks").count()
    assert together.agg(F.max("count")).first()[0] <= TASKS_TOGETHER
    assert together.select("tasks").distinct().count() == 3
    assert (summed_counters(rows, count, 70_000) == 2).all()
