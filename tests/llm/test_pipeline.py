"""Stages of the corpus pipeline on rows without ids and with repeated ones; all texts are made up."""

from __future__ import annotations

from corpus_pipeline import drop_contaminated, keep_one_of_near_duplicates, run

DOCS = "doc_id long, text string, source string"


def test_one_row_of_each_group_of_near_duplicates_stays(spark, prose):
    same, lone, other = prose(40, 1), prose(40, 2), prose(40, 3)
    rows = [(7, same, "a"), (7, same, "a"), (3, same + " end", "b"), (None, same, "c"),  # near copies
            (None, lone, "d"), (None, other, "e"), (None, other, "e"), (3, prose(40, 4), "f"), (7, None, "g")]
    got = keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[2], rows[4], rows[5], rows[7], rows[8]], key=str)


def test_only_contaminated_rows_go(spark, prose, tmp_path):
    item = prose(20, 9)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item, "a"), (None, prose(40, 1), "b"), (5, f"x {item}", "c"), (5, prose(40, 2), "d"), (6, None, "e")]
    got = drop_contaminated(spark, spark.createDataFrame(rows, DOCS), str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_all_stages_keep_clean_documents_and_drop_the_others(spark, prose, tmp_path):
    """Poor, contaminated and repeated documents go, each at its stage; the rest is packed whole."""
    poor = lambda k: " ".join(w.upper() + "!!" for w in prose(40, k).split())
    item, footer = prose(20, 999), "Subscribe now"
    rows = [(k, poor(k) if k % 3 == 0 else f"{prose(60, k)}\n{footer}", f"s{k % 9}", 0, "x") for k in range(240)]
    rows += [(500, rows[1][1] + " again", "s1", 0, "x"), (501, f"{item} and more", "s2", 0, "x"), (502, rows[2][1], "s3", 0, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, row string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {k for k in range(240) if k % 3}
