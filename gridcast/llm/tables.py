"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives the optimizer the
    table's real size, so that it broadcasts small tables and shuffles large ones.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """(doc, row): each row as a struct, and a number of its own.

    A doc_id can't tell rows apart: it may be null, or repeated with another text. The
    place in its file can, and costs no copy of the table. Rows that aren't read from
    files are written to some first.
    """
    try:
        place = docs.metadataColumn("_metadata")
    except AnalysisException:
        return numbered(stored(docs, "numbered"))
    row = F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("index"))
    return docs.select(F.struct("*").alias("doc"), row.alias("row"))
