"""The corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline
from sensorlake.session import materialize


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    sentence = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(12)) + "."
    texts = {i: "\n".join(sentence() for _ in range(5)) for i in range(300)}
    toxic = set(range(0, 300, 3))
    for i in toxic:  # made-up insults
        texts[i] += f"\nyou are a {rng.choice(['grubnose', 'mudbrain'])} w1."
    item = " ".join(f"test{i}" for i in range(25))
    texts[1] += "\n" + item
    texts[4] = texts[2].replace("\n", " ") + " more"
    texts[5] = texts[2].replace("\n", " ")
    texts[7] += "\n" + texts[8].split("\n")[0]
    rows = [(i, t, "en", "made up", len(t)) for i, t in texts.items()] + [(900, None, None, None, None), (901, "", "en", None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r for r in docs.collect()}
    clean = {*texts, 900, 901} - toxic
    assert set(left["toxicity"]) == set(left["line dedup"]) == clean
    assert left["line dedup"][8].text == "\n".join(texts[8].split("\n")[1:]) and left["line dedup"][8].n_chars == len(left["line dedup"][8].text)
    assert set(left["n-gram Jaccard join"]) == clean - {4, 5}
    assert set(left["benchmark decontamination"]) == clean - {1, 4, 5}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == clean - {1, 4, 5}


def test_near_duplicate_stage_keeps_rows_without_id_and_joins_equal_rows(spark):
    # texts made up for the test
    words = [f"w{i}" for i in range(60)]
    copy, other = " ".join(words), " ".join(reversed(words))
    rows = [(None, copy), (None, copy), (1, copy), (1, copy), (2, copy + " x"), (3, other), (4, None), (4, None), (5, ""), (3, other + " y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=repr) == sorted([(None, copy), (None, copy), (1, copy), (3, other), (3, other + " y"), (4, None), (5, "")], key=repr)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
