import hashlib

from pyspark.sql import functions as F

from simtally.llm.exact_dedup import build_directory, build_index, mark_exact_copies


def test_copies_keep_the_largest_id(documents):
    texts = {1: "a b", 2: "a b", 3: "A b", 4: None, 5: "", 6: "a b ", 7: "x" * 300_000, 8: "x" * 300_000, 9: "a b"}
    docs = documents(texts.items()).withColumn("key", F.lit("clash")).withColumn("bucket", F.lit(1))
    got = {r.doc_id: r for r in mark_exact_copies(docs, bucket_entries=2).collect()}
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        same = [d for d, t in texts.items() if (t or "") == (text or "")]
        row = got[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_directory_doubles_until_every_bucket_fits(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(200)])
    index = build_index(docs, bucket_entries=5)
    sizes = {r["bucket"]: r["count"] for r in index.groupBy("bucket").count().collect()}
    assert max(sizes.values()) <= 5 and sum(sizes.values()) == 200
    buckets = build_directory(index, 5)
    assert sum(2.0 ** -depth for depth, _ in buckets) == 1.0  # the buckets tile the key space


def test_colliding_keys_form_a_chain(spark):
    entries = spark.createDataFrame([(7,)] * 10, "key long")
    assert build_directory(entries, 1) == [(0, 0)]


def test_empty_table(documents):
    assert mark_exact_copies(documents([])).count() == 0
