"""The whole corpus pipeline on a small invented corpus with a planted row for every stage."""

from __future__ import annotations

import random

import corpus_pipeline
from claimsmith.llm.tokens import vocabulary_path
from tokenizers import Tokenizer


def test_each_stage_takes_effect(spark, scratch):
    dice = random.Random(12)

    def good(n: int = 120) -> str:
        return " ".join(f"w{dice.randrange(3000)}" for _ in range(n))

    texts = {k: good() for k in range(0, 200)}
    bad = {k: " ".join(w.upper() + "!!" for w in good().split()) for k in range(200, 400)}
    leaked, item = 500, good(30)
    planted = {500: f"{good()} {item} {good()}", 501: texts[3], 502: texts[4] + " more", 503: good() + " write to a.b@x.example.com", 504: None, 505: "", 506: "too short"}
    rows = [(k, text, "en", "made up", len(text or "")) for k, text in (texts | bad | planted).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200), 0) for k in (*texts, *bad)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert not kept & {leaked, 501, 502, 504, 505, 506}  # a leak, copies, and texts without enough words
    assert len(kept & set(bad)) <= 10 and len(kept & set(texts)) >= 190 and 503 in kept
    masked = planted[503].replace("a.b@x.example.com", "[EMAIL]")
    tokens = len(Tokenizer.from_file(vocabulary_path()).encode(masked, add_special_tokens=False).ids) + 1
    assert sum(r.length for r in packed if r.doc_id == 503) == tokens
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
