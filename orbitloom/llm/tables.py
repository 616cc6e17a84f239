"""Corpus table schemas and reader. A corpus directory holds one `<table>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table using the schema stored in its files. `TABLE_SCHEMAS` lists the typical schemas."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
