"""Stages of the corpus pipeline on small rows made up for the test."""

from pathlib import Path

import corpus_pipeline
from tickwise.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string"


def test_unlabelled_documents_stay(spark):
    texts = ["kana loso mive", "12 !", None, "", "\u00e9"]
    docs = spark.createDataFrame([(k, text, None, "a") for k, text in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted((row["doc_id"], row["lang"]) for row in kept.collect()) == [(0, None), (4, None)]


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = "kana loso mive rudu tepi kaxo lona", "mina ruso teve kadu lopi mixo runa"
    rows = [(1, text), (1, text), (2, text.upper()), (None, text), (None, other), (None, other), (3, "te"), (4, "te ka")]
    docs = spark.createDataFrame([(*row, "xx", "a") for row in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert {(row["doc_id"], row["text"]) for row in kept.collect()} == {(1, text), (None, other), (3, "te"), (4, "te ka")}
    assert kept.count() == 4 and kept.columns == docs.columns


def test_mix_repeats_documents_of_heavy_sources(spark):
    docs = spark.createDataFrame([(k, "kana loso", "xx", "abc"[k % 3]) for k in range(300)], SCHEMA)
    taken = corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count().collect()
    assert {row["source"]: row["count"] for row in taken} == {"a": 200, "b": 167, "c": 83}


CLASHING = SCHEMA + ", score double, lang_pred string, number long, row string, row_number long, component_id long, repeats int"


def test_stages_keep_columns_with_clashing_names(spark):
    texts = ["kana loso mive rudu tepi kaxo", "kana loso mive rudu tepi kaxo", "mina ruso teve kadu lopi mixo", "", None, "te " * 30_000, "12"]
    rows = [(k, text, [None, "xx", "yy"][k % 3], [None, "a", "b"][k % 3], k / 2, f"p{k}", -k, f"r{k}", k * 10, k * 100, 7) for k, text in enumerate(texts)]
    given = {row[0]: row for row in rows}
    docs = spark.createDataFrame(rows, CLASHING).repartition(3)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [field.split()[0] for field in CLASHING.split(", ")], name
        for row in docs.collect():
            before = given[row["doc_id"]]
            assert (*row[:2], *row[3:]) == (*before[:2], *before[3:]) and row["lang"] == (before[2] or row["lang"]), name
        assert docs.count() == {"language": 4, "near copies": 3}.get(name, docs.count())
    assert {row["doc_id"] for row in corpus_pipeline.encode_pieces(spark, docs, "").collect()} <= {0, 2, 5}


def test_empty_tables_pass_every_stage(spark):
    docs = spark.createDataFrame([], CLASHING)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_run_leaves_only_the_results_of_its_stages(spark, tmp_path):
    texts = ["kana loso mive rudu tepi kaxo"] * 3 + ["mina ruso teve kadu", "lona tepi"]
    docs = spark.createDataFrame([(k, text, "xx", "a") for k, text in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    working = Path(shared_dir(spark)) / "tickwise" / "llm"
    before = set(working.glob("*/*"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {row["doc_id"] for row in found.collect()} == {0, 3, 4}
    assert set(working.glob("*/*")) == before
