"""Every pipeline stage on odd rows: nulls, empty and long texts, repeated
rows, columns named like those the operators use, and no rows at all."""

import pytest

import corpus_pipeline

GOOD = " ".join(f"word{i}" for i in range(60))
SCHEMA = "doc_id long, text string, lang string, `_known` int, `_spans` string, `_hits` string, `_words` string, `_print` string, root string, `a.b` int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Benchmark and labels made up for the test."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("b1", "one two three four five six seven eight nine ten"), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(1, 1), (None, None)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_columns_and_clean_rows(spark, tables, name, stage):
    texts = [(1, GOOD), (2, GOOD + " " + "tail " * 3000), (None, GOOD.upper()), (None, None), (3, ""), (3, ""), (4, " \n")]
    rows = [(i, t, "en", n, "spans", "hits", "words", "print", "root", n) for n, (i, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
    # What is kept is kept as it was.
    assert set(map(tuple, kept.collect())) <= set(rows)
    assert (1, GOOD) in {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert stage(spark, docs.limit(0), tables).collect() == []


def test_packing_takes_odd_rows(spark, tables):
    docs = spark.createDataFrame([(1, GOOD, 5), (None, None, 6), (1, GOOD, 5)], "doc_id long, text string, batch int")
    assert corpus_pipeline.pack_batches(spark, docs, tables).count() == 3
    assert corpus_pipeline.pack_batches(spark, docs.limit(0), tables).count() == 0


def test_batches_hold_the_masked_text(spark, tables, tmp_path, monkeypatch):
    # Made-up addresses; two rows share an id.
    texts = [f"write to {name}@example.org soon {GOOD}" for name in ("ann", "bo")]
    spark.createDataFrame([(1, text + " " + end * 40) for text, end in zip(texts, ("north ", "south "))], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["text"] for r in rows} == {f"write to <email> soon {GOOD} " + end * 40 for end in ("north ", "south ")}
    assert all(r["end"] - r["start"] == len(r["text"]) for r in rows)
