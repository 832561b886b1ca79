"""Free the disks of a job with several large steps between them."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    It does so once neither Python nor the driver's JVM holds their plans.  Jobs that give the driver little to
    do would otherwise keep all their shuffle files to the end.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
