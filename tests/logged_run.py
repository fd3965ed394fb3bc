"""Run jobs concurrently to completion with auto-broadcast disabled: ``python -m tests.logged_run SOURCE OUTPUT_DIR JOB...``."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

from reelreach.jobs import JOBS
from reelreach.session import build_session


def main(source: str, output_dir: str, *job_names: str) -> None:
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": f"{output_dir}/checkpoints",
        "spark.sql.warehouse.dir": f"{output_dir}/warehouse",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": output_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    spark = build_session("logged-run", "local[4]", spark_conf)

    def run_job(job_name: str) -> None:
        spark.sparkContext.setLocalProperty("job.name", job_name)
        JOBS[job_name](spark, source).collect()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_job, job_names))
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
