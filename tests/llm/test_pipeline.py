"""What each stage of the corpus pipeline keeps of a small made-up table, and hands on."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_acts_on_what_the_one_before_it_kept(spark, scratch):
    pick = random.Random(4)
    names = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(2000)]

    def words(n):
        return " ".join(pick.sample(names, n))

    shared, question, own, long = words(60), words(12), words(40), words(100)
    texts = {
        1: f"{words(30)}\n{shared}",
        2: "too short",
        3: f"{own}\n{shared}",  # loses the shared line
        4: None,
        5: long,
        6: f"{long} more",  # a near copy
        7: f"{words(20)} {question} {words(20)}",  # a benchmark passage
        8: shared,  # nothing is left of it
    }
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = {
        "quality_rules": [1, 3, 5, 6, 7, 8],
        "line_dedup": [1, 3, 5, 6, 7],
        "near_dedup": [1, 3, 5, 7],
        "decontamination": [1, 3, 5],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert sorted(r["doc_id"] for r in docs.collect()) == kept[name], name
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
    assert left == {1: (texts[1], len(texts[1])), 3: (own, len(own)), 5: (long, len(long))}

    # Sequences have no gaps.
    pieces = sorted((r["sequence_id"], r["offset"], r["length"], r["doc_id"]) for r in corpus_pipeline.run(spark, scratch).collect())
    assert sorted(p[3] for p in pieces) == [1, 3, 5]
    ends = {}
    for sequence, offset, length, _ in pieces:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert all(end <= 1024 for end in ends.values())
