"""Write report tables and read them back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.sources.csv_files import read_csv, write_csv


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and read it back. Use CSV if ``path`` ends in ``.csv``, otherwise Parquet."""
    spark = df.sparkSession
    if path.endswith(".csv"):
        write_csv(df, path)
        return read_csv(spark, path, df.schema)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add each row's source ``_file`` and a ``_record`` ID that increases within that file.

    Spark reads large files first, so scan order can differ from write order.
    """
    return df.withColumns(
        {"_file": F.input_file_name(), "_record": F.monotonically_increasing_id()}
    )


def sort_by_file_position(df: DataFrame) -> DataFrame:
    """Sort a file-backed DataFrame into the order in which its rows were written."""
    return with_file_position(df).orderBy("_file", "_record").drop("_file", "_record")
