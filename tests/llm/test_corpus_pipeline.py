"""The stages of the corpus pipeline and what they leave behind."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from timberline.session import checkpoint_root


def test_only_the_last_stage_stays_on_disk(spark, tmp_path, monkeypatch):
    spark.range(5).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    stages = [("first of two", lambda _, docs, __: docs.where("doc_id > 0")), ("second of two", lambda _, docs, __: docs.where("doc_id > 1"))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    folder = Path(checkpoint_root(spark)) / "timberline"
    kept = lambda: [len(list((folder / x).glob("*"))) for x in ("first-of-two", "second-of-two")]
    first, second = kept()
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [2, 3, 4]
    assert kept() == [first, second + 1]
