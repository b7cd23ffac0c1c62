import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_tables(folder, spark):
    """Invented documents: clean ones, shouting ones with low quality labels, a near copy, a leak and an address."""
    words = lambda i: " ".join(f"w{(i * 37 + k * k) % 211}" for k in range(70))
    clean = [(i, words(i).capitalize() + ".", "en", "s", 1) for i in range(30)]
    poor = [(100 + i, " ".join(f"{w}!!" for w in words(i + 50).upper().split()), "en", "s", 1) for i in range(30)]
    item = "secret question of the exam whose answer nobody may know at all"
    more = [(200, words(3).capitalize() + ". Yes", None, None, None), (201, words(90) + " " + item + " so", "en", "s", 1), (202, words(91) + " a.b@c.example.com", "en", "s", 1)]
    labels = [(i, 1, 0) for i in range(30)] + [(100 + i, 0, 0) for i in range(30)]
    spark.createDataFrame(clean + poor + more, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_decisions_of_every_stage_take_effect(spark, tmp_path):
    made_up_tables(tmp_path, spark)
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.schema == docs.schema
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    assert set(kept["quality"]) == {*range(30), 200, 201, 202}
    assert set(kept["near copies"]) == {*range(30), 201, 202}
    assert "exam" not in kept["benchmark passages"][201] and kept["benchmark passages"][201].endswith(" so")
    assert kept["personal data"][202].endswith("[email]")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in tokens.collect()} == set(kept["personal data"])
