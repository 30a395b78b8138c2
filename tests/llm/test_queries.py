"""What the text jobs return, on small tables.  The texts, addresses and numbers are made up for the tests."""

from forecourt.llm import queries


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    texts = ["10.0.0.1 and 10.0.0.2", "a.b@c.example.org or +1 (212) 555-0101", "card 4111 1111 1111 1111, twice 4111 1111 1111 1111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.find_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(0, 2, 0, 0), (1, 0, 0, 1), (0, 0, 2, 0), (0, 0, 0, 0)]
