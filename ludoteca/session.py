"""Spark session settings the library is designed and tested with.

All time arithmetic in the library is written to be independent of the session
time zone, but results are shown in UTC, so sessions built here pin it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # HTML documents can be tens of kilobytes each: keep Arrow batches to the UDFs small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ludoteca",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; `extra_conf` wins over them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, `spark.checkpoint.dir`.

    Jobs that cut lineage put their data there, so it survives the loss of any executor.
    Where the setting is missing, a local session gets a temporary folder of its own; on a
    cluster that would not be shared, so it is an error.
    """
    context = spark.sparkContext
    path = context.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and context.master.startswith("local") and "cluster" not in context.master:
            path = tempfile.mkdtemp(prefix="ludoteca-checkpoints-")
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        context.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and read back from a table of its own in the shared checkpoint folder.

    Unlike a checkpoint, which keeps the estimated size of its plan, the table tells its real size. In a
    loop of self-joins the estimates would square every round.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
