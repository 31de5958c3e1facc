"""The corpus pipeline from documents to sequences, on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from rows import sentence


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch_dir):
    rng = random.Random(15)
    passage, notice = sentence(rng, 40), "This line stands at the end of many documents, word for word"
    texts = {i: sentence(rng, rng.randint(30, 80)) for i in range(200)}
    toxic, clean = set(range(0, 60, 2)), set(range(60, 180))
    for i in toxic:
        texts[i] += " grumblor snarkwit fumblord grumblor"
    for i in range(180, 185):
        texts[i] += f"\n{notice}"
    texts[190] = f"{passage} {sentence(rng, 10)}"
    texts[191] = texts[192] = texts[193]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i in toxic)) for i in range(150)], "doc_id long, toxic int"),
        "benchmark": ([(1, passage)], "item_id long, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{scratch_dir}/{name}.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == set(texts) - toxic
    assert [i for i in range(180, 185) if notice in kept[1][i]] == [184] and len(kept[1]) == len(kept[0])
    assert set(kept[1]) - set(kept[2]) == {192, 193}
    assert set(kept[2]) - set(kept[3]) == {190}
    assert {i: kept[3][i] for i in clean} == {i: texts[i] for i in clean}

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(kept[3])
