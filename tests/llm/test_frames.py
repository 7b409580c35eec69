from pyspark.sql import functions as F

from simtally.llm.frames import likely_among


def test_likely_among_keeps_every_chosen_row_and_few_others(spark):
    docs = spark.range(-50_000, 50_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("bits"))
    chosen = docs.where("doc_id % 100 = 0").select("doc_id")
    kept = likely_among(docs.union(docs.where("doc_id = 0")), chosen)
    assert kept.columns == ["doc_id", "bits"]
    assert kept.where("doc_id % 100 = 0").count() == 1_001
    assert kept.count() < 1_100
    assert likely_among(docs, chosen.limit(0)).count() == 0
