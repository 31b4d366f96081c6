"""Reading the text tables, and tables that an operator writes on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.session import job_folder
from adrank.sources.tables import table_path

#: Columns of the table of documents, in order.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: Largest table of keys that is sent to every executor.
BROADCAST_BYTES = 32 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read back.

    The written table cuts the lineage: later steps survive lost executors
    without repeating the work behind it.
    """
    folder = job_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def sent_if_small(keys: DataFrame, bytes_per_row: int = 16) -> DataFrame:
    """A stored table of keys, marked for broadcast when its size allows.

    Above the bound the join shuffles, with the same result.
    """
    return F.broadcast(keys) if keys.count() * bytes_per_row <= BROADCAST_BYTES else keys
