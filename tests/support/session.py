from functools import cache

from pyspark.sql import SparkSession

from tillhouse.runtime import build_session


@cache
def small_session() -> SparkSession:
    """Return a local session tuned for many small jobs. Its time zone observes DST, which must not affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark
