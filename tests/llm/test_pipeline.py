"""The whole corpus pipeline on a small table that this test builds."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    pick = random.Random(6)
    text = lambda n: " ".join(pick.choice(["tha", "ing", "ou", "er", "st", "li"]) + pick.choice(["na", "mo", "ke", "ri"]) + str(pick.randrange(9))
                              for _ in range(n))
    leak, copy = text(25), text(80)
    mail = text(40) + " write to me@mail.test"  # made-up address
    rows = [(1, text(60), "en"), (2, "123 456", "en"), (3, copy, "en"), (4, copy, None), (5, text(20) + " " + leak, "en"), (6, mail, "en"), (7, None, None)]
    spark.createDataFrame([(i, t, l, "s", len(t or "")) for i, t, l in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    docs, kept = spark.read.parquet(scratch + "/documents.parquet"), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        kept.append({r.doc_id for r in docs.collect()})
        assert n == 4 or docs.columns == columns
        if n == 3:
            clean = {r.doc_id: r for r in docs.collect()}
            assert clean[6].text == mail.replace("me@mail.test", "[EMAIL]") and clean[6].n_chars == len(clean[6].text)
            assert clean[1].text == rows[0][1]
    assert kept == [{1, 3, 4, 5, 6}, {1, 3, 5, 6}, {1, 3, 6}, {1, 3, 6}, {1, 3, 6}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 3, 6}


def test_missing_repeated_and_shared_ids(spark, scratch):
    pick = random.Random(7)
    text = lambda n: " ".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") + pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(n))
    leak, clean, repeated, nameless = text(25), text(60), text(70), text(80)
    rows = [(1, repeated)] * 3 + [(None, nameless)] * 2 + [(None, "12 34"), (None, text(20) + " " + leak), (2, clean), (2, text(20) + " " + leak), (2, "56")]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    docs, sizes = spark.read.parquet(scratch + "/documents.parquet"), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        sizes.append(docs.count())
    assert sizes == [8, 5, 3]
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(1, repeated), (None, nameless), (2, clean)}
