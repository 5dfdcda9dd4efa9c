"""The corpus pipeline, stage by stage, on the small tables."""

import os

import numpy as np

import corpus_pipeline
from locusfold.llm.tables import read


def test_stages_hand_on_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = read(spark, folder, "documents")
    toxic = {r.doc_id: r.toxic for r in read(spark, folder, "labels").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.saved(kept, "stage")
        if name == "toxicity":
            left = {r.doc_id for r in docs.select("doc_id").collect()}
            kept = [np.mean([i in left for i, t in toxic.items() if t == kind]) for kind in (0, 1)]
            assert kept[0] > 0.99 and kept[1] < 0.3
        if name == "near duplicates":
            assert docs.count() == docs.select("text").distinct().count()
    assert corpus_pipeline.run(spark, folder).count() >= docs.count()


def test_near_duplicates_with_null_and_repeated_ids(spark):
    texts = ["the red fox runs over the hill at night", "nine ships sail west in heavy rain today", "", "we bake bread with rye and salt each week"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[0]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert len(kept) == 4 and {(r.doc_id, r.text) for r in kept} == {(7, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3])}
