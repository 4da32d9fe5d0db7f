from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts, extra: bool = True) -> DataFrame:
    """Documents numbered from 0, with further columns whose names operators might also use."""
    rows = [(i, text, "hash", 7, "n") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, word STRING, count INT, n STRING")
    return docs if extra else docs.select("doc_id", "text")
