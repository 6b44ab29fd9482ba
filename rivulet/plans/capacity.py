"""How busy the execution slots of the platform are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.intervals import daily_concurrency
from rivulet.plans.fiscal import table

EXECUTION_SLOTS = 10


def execution_peak_concurrency(spark: SparkSession, base_dir: str, slots: int = EXECUTION_SLOTS) -> DataFrame:
    """Per day, the most executions running at once and how long all slots were taken.

    An execution runs from its first step's start to its last step's end.
    """
    runs = table(spark, base_dir, "step_runs").groupBy("execution_id").agg(
        F.min("started_at").alias("started_at"), F.max("completed_at").alias("completed_at"))
    return daily_concurrency(runs, "started_at", "completed_at", slots)


EXECUTION_PEAK_CONCURRENCY_SQL = """
WITH runs AS (SELECT execution_id, min(started_at) AS b, max(completed_at) AS e FROM step_runs
              GROUP BY execution_id HAVING max(completed_at) > min(started_at)),
days AS (SELECT DISTINCT unnest(generate_series(date_trunc('day', b), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS d
         FROM runs),
moments AS (SELECT d, d AS moment FROM days
            UNION SELECT date_trunc('day', b), b FROM runs
            UNION SELECT date_trunc('day', e), e FROM runs WHERE date_trunc('day', e) IN (SELECT d FROM days)),
spans AS (SELECT d, moment, coalesce(lead(moment) OVER (PARTITION BY d ORDER BY moment), d + INTERVAL 1 DAY) AS until FROM moments),
busy AS (SELECT s.d, s.moment, s.until, (SELECT count(*) FROM runs r WHERE r.b <= s.moment AND r.e > s.moment) AS n FROM spans s)
SELECT CAST(d AS DATE) AS day, max(n) AS peak_running,
       CAST(coalesce(sum(epoch_us(until) - epoch_us(moment)) FILTER (WHERE n >= 10), 0) AS DOUBLE) / 1e6 AS saturated_seconds
FROM busy GROUP BY d
"""
