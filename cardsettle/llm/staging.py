"""Intermediate tables in the shared work folder.

Steps whose rows are read more than once are written as Parquet below
``spark.checkpoint.dir`` and read back. Every executor can reach the files, so
a lost executor costs only its running tasks, and later steps read just the
columns they need.
"""

from __future__ import annotations

import gc
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cardsettle.session import new_work_dir


_folders: WeakKeyDictionary[DataFrame, object] = WeakKeyDictionary()


ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_arrow_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in batches of 4 MB, unless the session has a
    limit of its own. Without one, only the number of rows is limited."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, 4 << 20)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of its own and read back.

    Spark deletes the folder when the application ends. Shuffle files of the
    finished step go as soon as the driver notices that nothing refers to them
    any more, so both garbage collectors are asked to look now.
    """
    spark = df.sparkSession
    bound_arrow_batches(spark)
    folder = new_work_dir(spark, name)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    gc.collect()
    spark._jvm.System.gc()
    stored = spark.read.schema(df.schema).parquet(folder)
    _folders[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` returned, once nothing reads them any more."""
    for table in tables:
        path = _folders.pop(table)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
