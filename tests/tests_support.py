"""Helpers for tests that need several input files."""


def land_in_files(spark, tables_dir, path, files):
    spark.read.parquet(f"{tables_dir}/order_messages.parquet").repartition(files).write.parquet(path)
    return path
