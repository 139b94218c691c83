"""The stages of the corpus pipeline as they are wired, over small tables."""

import os

import corpus_pipeline
from specweave.sources.tables import load


def test_stages(spark, sf0001, tmp_path):
    """Toxic documents go, other stages drop what they should, and all columns last."""
    docs = load(spark, sf0001, "documents").selectExpr("*", "1 AS score", "2 AS removed_lines", "3 AS _copy")
    toxic = {r.doc_id for r in load(spark, sf0001, "labels").filter("toxic = 1").collect()}
    columns, ids = docs.columns, [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES:
        folder = os.path.join(tmp_path, name)
        stage(spark, docs, sf0001).write.parquet(folder)
        docs = spark.read.parquet(folder)
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == "packing" or docs.columns == columns
        assert name == "packing" or docs.filter("score != 1 OR removed_lines != 2 OR _copy != 3").isEmpty()
    after_toxicity = ids[0] - ids[1]
    assert len(after_toxicity & toxic) >= 5 and len(after_toxicity - toxic) <= 2
    assert ids[1] == ids[2] and ids[2] > ids[3] >= ids[4] == ids[5]
