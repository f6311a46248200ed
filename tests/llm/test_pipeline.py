import random

import corpus_pipeline
from tests.llm.rows import DOCUMENTS, odd_documents, prose

TABLES = {"documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}


def corpus(spark, folder, documents, labels=(), benchmark=()):
    for name, rows in (("documents", documents), ("labels", labels), ("benchmark", benchmark)):
        spark.createDataFrame(list(rows), TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(1)
    clean = [(i, prose(rng, 200), "en", "a", 0) for i in range(120)]
    bad = [(500 + i, prose(rng, 100).upper().replace(" ", "!! "), "en", "a", 0) for i in range(60)]
    item = prose(rng, 40)
    leaks = [(700 + i, prose(rng, 100) + "\n" + item, "en", "a", 0) for i in range(5)]
    copies = [(800 + i, clean[i][1].replace(".", "", 1), "en", "b", 0) for i in range(20)]
    lined = [(i, text + "\nShare this page", *rest) for i, text, *rest in clean]
    labels = [(r[0], int(r[0] < 500), 0) for r in clean + bad]
    folder = corpus(spark, tmp_path / "tables", lined + bad + leaks + copies + odd_documents(rng), labels, [(1, item)])
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name != "mixing sources":
            assert len({r[0] for r in clean} - {1, 2, 3, 4, 5, 6, 7} - ids[name]) <= 2
        if name == "line dedup":
            assert docs.where("text LIKE '%Share this page%'").count() == 0
    assert len({r[0] for r in bad} & ids["quality classifier"]) <= 2
    assert {r[0] for r in leaks} <= ids["SimHash near-dedup"]
    assert not {r[0] for r in leaks} & ids["benchmark decontamination"]
    assert len({r[0] for r in copies} & ids["SimHash near-dedup"]) < 10


def test_run_over_odd_and_empty_tables(spark, tmp_path):
    odd = corpus_pipeline.run(spark, corpus(spark, tmp_path / "odd", odd_documents(random.Random(2))))
    assert odd.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path / "empty", [])).collect() == []
