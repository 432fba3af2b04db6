"""Read input tables using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from feedops.sources import schemas
from feedops.sources.folders import exists, resolve_optional_paths

# Tombstones stored alongside the ingested tables, partitioned by table: `file_id`s of changed or deleted landing files.
RETIRED_FILES_TABLE = "retired_files.parquet"


def read_input(
    spark: SparkSession, tables_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`, excluding rows superseded by a later ingest.

    A missing `optional` table yields an empty DataFrame.
    """
    path = f"{tables_dir}/{name}.parquet"
    retired_path = f"{tables_dir}/{RETIRED_FILES_TABLE}/table={name}"
    paths = resolve_optional_paths(spark, path) if optional else [path]
    schema = schemas.LINKED_TABLE_SCHEMAS[name]
    if not exists(spark, retired_path):
        return spark.read.schema(schema).parquet(*paths)
    df = spark.read.schema(f"{schema}, file_id bigint").parquet(*paths)
    return df.join(
        spark.read.schema("file_id bigint").parquet(retired_path),
        "file_id",
        "left_anti",
    ).drop("file_id")
