import os

import corpus_pipeline
from marketlens.llm.common import table
from marketlens.llm.decontamination import contaminated
from marketlens.llm.simhash import near_duplicates


def test_each_stage_keeps_its_columns_and_promises(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    docs = table(spark, location, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, location).cache()
        assert kept.schema == docs.schema and 0 < kept.count() <= docs.count(), name
        assert kept.exceptAll(docs).count() == 0, name
        if name == "near_duplicates":
            assert near_duplicates(kept).where("doc_id <> component_id").count() == 0
            assert near_duplicates(docs).select("component_id").distinct().count() == kept.count()
        docs = kept
    assert contaminated(docs, table(spark, location, "benchmark")).count() == 0
    assert corpus_pipeline.run(spark, location).count() == docs.count()


def test_rows_with_a_shared_or_no_doc_id_are_judged_by_their_own_text(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    leak = table(spark, location, "benchmark").where("length(text) > 60").first().text
    # Made-up documents.
    bread = "Knead the dough well, let it rest under a cloth for an hour and bake it until the crust is brown."
    boats = "Small boats left the bay before dawn, and by noon their crews had sold the whole catch on the pier."
    docs = spark.createDataFrame([(1, bread), (1, boats), (None, bread), (2, boats), (None, leak), (3, leak), (3, "Clean.")],
                                 "doc_id long, text string").selectExpr("*", "'own' AS row_key")
    assert {r.row_key for r in corpus_pipeline.drop_near_duplicates(spark, docs, location).collect()} == {"own"}

    def rows(stage):
        return sorted(((r.doc_id or 0, r.text) for r in stage(spark, docs, location).collect()))

    assert rows(corpus_pipeline.drop_near_duplicates) == sorted([(1, bread), (1, boats), (3, leak), (3, "Clean.")])
    assert rows(corpus_pipeline.drop_benchmark_leaks) == sorted([(1, bread), (1, boats), (0, bread), (2, boats), (3, "Clean.")])


def test_odd_rows_pass_all_stages(spark, data_root, odd_docs, no_docs):
    location = os.path.join(data_root, "sf0.001")
    for docs in (odd_docs.unionByName(odd_docs.limit(2).selectExpr("cast(null as long) doc_id", "text", "fp", "n_tokens")), no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, location).columns == docs.columns, name
            assert stage(spark, docs, location).count() <= docs.count(), name
        assert stage(spark, docs, location).count() <= docs.count()
