"""The pipeline's stages on odd rows: columns stay, decisions take effect, empty tables pass."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(90)) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", "short", None, ""]
    rows = [(i, t, "en", ["a", None][i % 2], len(t or ""), "own", 1.0) for i, t in enumerate(texts)]
    # Two columns of the documents have names that the stages use themselves.
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, score double")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0, name
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.simpleString() == documents.schema.simpleString(), name
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == set(range(62)) and left[1] == left[0] - {60} and left[2] == left[1] - {61}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == left[3]
