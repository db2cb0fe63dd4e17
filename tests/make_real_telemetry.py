"""Run a small Spark job with rolling event logs and the CSV metrics sink switched on.

Usage: python make_real_telemetry.py <event-log folder> <csv folder>
"""

import sys
import time

from pyspark.sql import SparkSession

logs, csv = sys.argv[1], sys.argv[2]
spark = (SparkSession.builder.master("local[2]").appName("telemetry-sample")
         .config("spark.ui.enabled", "false")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", logs)
         .config("spark.eventLog.rolling.enabled", "true").config("spark.eventLog.compress", "false")
         .config("spark.metrics.conf.*.sink.csv.class", "org.apache.spark.metrics.sink.CsvSink")
         .config("spark.metrics.conf.*.sink.csv.period", "1").config("spark.metrics.conf.*.sink.csv.unit", "seconds")
         .config("spark.metrics.conf.*.sink.csv.directory", csv)
         .getOrCreate())
for _ in range(3):
    spark.range(0, 200000, numPartitions=4).selectExpr("id % 7 AS k").groupBy("k").count().collect()
    time.sleep(1.5)
spark.stop()
