"""The whole pipeline over odd rows.  All texts here are made up for the tests."""

import os
import random

import corpus_pipeline


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_all_stages_take_odd_rows_and_act(spark, tmp_out):
    item, long_line = words(40, 99), words(70, 98)
    texts = {i: words(100, i) for i in range(12)}
    texts |= {20: None, 21: "", 22: " \n ", 23: "too short", 24: words(60_000, 24)}
    texts |= {30: texts[1] + " more", 31: f"{words(80, 31)} {item} {words(80, 32)}", 32: f"{words(90, 33)}\n{long_line}", 33: f"{words(90, 34)}\n{long_line}"}
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "x") for i, t in texts.items()]
    rows += [rows[2], rows[2], (None, words(100, 50), None, None, None, None), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, pieces string")
    docs.write.parquet(os.path.join(tmp_out, "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(os.path.join(tmp_out, "benchmark.parquet"))
    found = corpus_pipeline.run(spark, tmp_out).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(map(str, [*range(12), 24, 32, 33, None]))
    assert all(r["lossless"] for r in found)
    pieces = {r["doc_id"]: r["n_pieces"] for r in found}
    assert pieces[33] < 0.8 * pieces[32]
