"""Run jobs in a plain session that logs its events: ``python -m tests.skewed_run SOURCE FOLDER JOB...``.

Nothing is small enough to broadcast here, and a few kilobytes count as a skewed partition.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from reelreach.jobs import JOBS


def main(source: str, output_dir: str, *job_names: str) -> None:
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.checkpoint.dir": f"{output_dir}/checkpoints",
        "spark.sql.warehouse.dir": f"{output_dir}/warehouse",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": output_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    spark = SparkSession.builder.master("local[8]").config(map=spark_conf).getOrCreate()
    for job_name in job_names:
        spark.sparkContext.setLocalProperty("job.name", job_name)
        JOBS[job_name](spark, source)
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
