import os

import corpus_pipeline
import pyarrow as pa
import pytest
from rows import ODD_TEXTS, documents, prose


def clean(seed, count=120):
    return " ".join(f"the {word}" for word in prose(seed, count).split())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_stages_keep_clean_documents_and_columns(spark, tmp_dir):
    line = "this line stands in the first and in the second document\n"
    rows = [*ODD_TEXTS, (50, line + clean(1)), (51, clean(2) + "\n" + line), (52, clean(3)), (53, clean(3).upper().replace("É", "é").replace("THE", "the")),
            (54, clean(4) + " " + clean(90, 10) + " " + clean(5)), (55, clean(6).replace(" ", " *** ")), (56, clean(7)), (56, clean(7))]
    spark.createDataFrame([(1, clean(90, 10))], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tmp_dir)
        assert out.columns == docs.columns
        docs = corpus_pipeline.stored(out, "stage")
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert [i for i in kept["quality rules"] if i >= 50] == [50, 51, 52, 53, 54, 56, 56]
    assert kept["line deduplication"] == kept["quality rules"]
    assert [i for i in kept["near copies"] if i >= 50] in ([50, 51, 52, 54, 56], [50, 51, 52, 53, 54, 56])
    assert 54 not in kept["benchmark decontamination"] and {50, 51, 52, 56} <= set(kept["benchmark decontamination"])
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert {r.doc_id for r in packed.collect()} == set(kept["benchmark decontamination"])


def test_python_workers_get_long_texts_in_small_batches(spark, tmp_dir):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    before = spark.conf.get(corpus_pipeline.BATCH_SETTING, None)
    try:
        corpus_pipeline.remove_near_copies(spark, documents(spark, [(1, clean(1)), (2, clean(2))]), tmp_dir)
        long_texts = spark.range(0, 600, 1, 1).selectExpr("repeat('long text ', 2000) as text")
        found = [r.size for r in long_texts.mapInArrow(sizes, "size long").collect()]
    finally:
        spark.conf.unset(corpus_pipeline.BATCH_SETTING) if before is None else spark.conf.set(corpus_pipeline.BATCH_SETTING, before)
    assert sum(found) >= 600 * 20_000
    assert max(found) <= corpus_pipeline.BATCH_BYTES + 100_000
