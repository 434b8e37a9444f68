"""The whole pipeline on a small corpus, stage by stage."""

import corpus_pipeline
from tests.llm.test_links_and_text import prose


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    item = prose(700, 40)
    rows = [(i, prose(i, 80)) for i in range(40)]
    rows += [(100, rows[3][1]), (101, f"{prose(41, 50)} {item} {prose(42, 50)}"), (102, None),
             (103, prose(43, 80) + " write to ann.b7@mail.example.org")]  # an invented address
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert sorted(result.columns) == sorted(docs.columns), name
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(40), 102, 103}
    assert "ann.b7@" not in kept[103] and "@mail.example.org" in kept[103]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(kept)
