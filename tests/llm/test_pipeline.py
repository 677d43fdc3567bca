"""The corpus pipeline on a small corpus made up for the test, odd rows included."""

import random

import corpus_pipeline
from tests.llm.samples import SCHEMA, texts


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(9)
    item = " ".join("".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(20))
    rows = [t for t in texts(3, 40)] + [f"{texts(4, 8)[7]} {item} and more"]
    docs = spark.createDataFrame([(i, t, "en", ["a", "b", None][i % 3], len(t or ""), None, None, None) for i, t in enumerate(rows)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
        if name != "source mix":
            assert kept.count() < before.count() or name == "benchmark decontamination"
        if name == "benchmark decontamination":
            assert kept.filter(f"text like '%{item}%'").count() == 0
    report = corpus_pipeline.run(spark, str(tmp_path))
    assert report.count() == kept.count() > 0
