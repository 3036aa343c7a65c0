"""Contamination, boilerplate lines, pseudonyms, quality and shards on small made-up rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from storeline.llm import line_spread
from storeline.llm.common import cut
from storeline.llm.decontamination import contamination
from storeline.llm.line_spread import remove_spread_lines
from storeline.llm.pseudonyms import pseudonymise
from storeline.llm.quality import score, train
from storeline.llm.sharding import shard, write_shards


def test_contamination_equals_searching_every_window(spark, prose):
    items = [(1, prose(30, 1)), (2, prose(30, 1)[:150] + " " + prose(9, 2)), (3, "Just three words"), (4, None), (None, prose(20, 3))]
    a = items[0][1].split()
    texts = [None, "", prose(50, 8), " ".join(a), prose(40, 9) + "! " + " ".join(a[5:18]).upper() + " " + prose(300, 4),
             " ".join(a[:12]), "x just THREE, words y", prose(30, 3), " ".join(a[3:17] * 3), "É " + " ".join(a[2:15])]
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(low))
    windows = {(i, tuple(w[k:k + 13])) for i, t in items for w in [words(t)] if w for k in range(max(1, len(w) - 12))}
    expected = []
    for k, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for i, window in windows:
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {str(i)} if i else set()
        expected.append((k, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, words string")
    got = contamination(docs, spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == expected
    none = contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("n_hit > 0 or contaminated").count() == 0 and none.count() == len(texts)


def test_lines_on_many_sites_go_and_copied_documents_stay(spark, prose):
    rows = [(k, f"{prose(20, k)}\n Subscribe now \n{prose(20, 50 + k)}", f"s{k}") for k in range(6)]
    rows += [(10 + k, f"{prose(20, k + 70)}\nonly here", "s1") for k in range(9)]
    rows += [(20 + k, prose(20, 99) + "\n" + prose(20, 98), f"s{k}") for k in range(7)]
    rows += [(30, None, "s1"), (31, "", None), (32, f"{prose(30, 5)} x\nSubscribe now", None)]
    got = {r.doc_id: r for r in remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for k, text, _ in rows:
        cut = k < 6 or k == 32
        assert got[k].lines_removed == cut
        assert got[k].text == ("\n".join(x for x in text.split("\n") if "Subscribe" not in x) if cut else text)


def test_short_pages_under_a_long_licence_are_cleaned(spark, prose):
    licence = f"{prose(80, 1)}\n{prose(80, 2)}"
    rows = [(k, f"{prose(3, k + 10)}\n\n{licence}", f"s{k}") for k in range(6)]
    rows += [(10 + k, f"{prose(3, 30)}\n{licence}", "s1") for k in range(2)] + [(20, f"{licence}\n \n", "s2")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_spread_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {k: (text, 0) if k == 20 else (text.removesuffix("\n" + licence), 2) for k, text, _ in rows}


def test_sites_far_from_the_threshold_are_only_estimated(spark, monkeypatch):
    rows = [(f"everywhere\n{'few' if k < 5 else k}", f"s{k}") for k in range(60)]
    kept = []
    monkeypatch.setattr(line_spread, "cut", lambda df: kept.append(cut(df)) or kept[-1])
    got = {r.exact: r.sites for r in line_spread.spread_lines(spark.createDataFrame(rows, "text string, source string")).collect()}
    assert got[True] == 5 and abs(got[False] - 60) <= 4
    assert max(df.count() for df in kept) == 2  # one row per line, not one per line and site


def test_long_runs_of_digits_are_permuted_as_secrets(spark):
    # Made-up digits; forty zeros and the last ones pass the check of card numbers.
    found = ["0" * 40, "0" * 20, "12345678901234567890123", "0" * 64]
    df = spark.createDataFrame([(k, f"id {x}, end") for k, x in enumerate(found)], "doc_id long, text string")
    for r in pseudonymise(df, "k").collect():
        assert re.fullmatch(rf"id \d{{{len(found[r.doc_id])}}}, end", r.text)
        assert found[r.doc_id] not in r.text and r.replaced == 1


def test_phone_numbers_of_all_countries_are_replaced(spark):
    # Made-up numbers.
    found = {"+15551234567": "+1", "+1 (555) 123-4567": "+1 (", "555-123-4567": "", "+49 30 1234567": "+49 ", "+49301234567": "+49",
             "+33 1 23 45 67 89": "+33 ", "+44 (0)20 7946 0958": "+44 (", "+358-9-123456": "+358-", "+6531234567": "+65"}
    rows = [(x, f"call {x} 2 times, {x} 2021-02-28, or {x}.") for x in found]
    new = {}
    for r in pseudonymise(spark.createDataFrame(rows, "number string, text string"), "k").collect():
        new[r.number] = made = re.fullmatch(r"call (.+) 2 times, \1 (?!2021-02-28)\d{4}-\d\d-\d\d, or \1\.", r.text)[1]
        assert made != r.number and made.startswith(found[r.number])
        assert re.sub(r"\d", "9", made) == re.sub(r"\d", "9", r.number)
    digits = lambda x: re.sub(r"\D", "", new[x])
    assert digits("+15551234567") == digits("+1 (555) 123-4567") == "1" + digits("555-123-4567")
    assert digits("+49 30 1234567") == digits("+49301234567")


def test_pseudonyms_keep_formats_and_links(spark):
    # All personal data here is made up.
    text = ("Mail ann.b7@example.org or +1 (555) 555-0142, card 4111 1111 1111 1111, not 4111111111111112, "
            "from 10.0.255.3 on 2021-02-28, not 2021-02-30, born 31.12.1999, id 078-05-1120.")
    rows = [(1, text), (2, "x " + text), (3, None), (4, ""), (5, "no data, 12 items")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonymise(df, "k").collect()}
    new, shape = got[1].text, lambda t: re.sub(r"\d+", "9", re.sub("[a-z]", "a", t))
    assert got[2].text == "x " + new and got[1].replaced == 7
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "no data, 12 items")
    assert shape(new) == shape(text) and "4111111111111112" in new and "2021-02-30" in new
    for old in ("ann.b7", "555-0142", "4111 1111 1111 1111", "10.0.255.3", "2021-02-28", "31.12.1999", "078-05-1120"):
        assert old not in new
    card = re.search(r"card ([\d ]+),", new)[1].replace(" ", "")
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(card))).first()[0]
    many = spark.range(0, 1000).select(F.format_string("078-05-%04d", "id").alias("text"))
    assert pseudonymise(many, "k").select("text").distinct().count() == 1000


def test_quality_is_learned_and_held_out_texts_are_told_apart(spark, prose):
    text = lambda k: prose(40 + k % 50, k) if k % 3 else " ".join(w.upper() + "!!" for w in prose(40, k).split())
    rows = [(k, text(k)) for k in range(300)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(5, None), (None, 1), (999, 1)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in score(docs, train(docs, labels)).collect()}
    assert len(got) == 302 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[k] >= 0.5) == (k % 3 > 0) for k in range(200, 300)) >= 97
    assert {r.score for r in score(docs, train(docs, labels.where("label = 1"))).collect()} == {0.5}


def test_shards_hold_equal_counts_in_slots(spark, prose):
    rows = [(k if k % 9 else None, prose(k % 7, k) if k % 5 else None, "s1" if k % 3 else f"s{k}", k % 40) for k in range(203)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = shard(docs, ("source", "n_chars"), 8).collect()
    counts = [sorted(r.slot for r in got if r.shard == s) for s in range(8)]
    assert all(c == list(range(len(c))) for c in counts) and {len(c) for c in counts} == {25, 26}
    assert len({r.cell for r in got}) > 30
    assert shard(docs.limit(0), ("source", "n_chars"), 8).collect() == []


def test_equal_rows_are_written_once_each_and_long_names_are_told_apart(spark, prose, tmp_path):
    rows = [(k % 50, prose(5, k % 50), f"https://www.example.org/{k % 8}", k % 50, "x") for k in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, slot string")
    assert len({r.cell for r in shard(docs, ("source",), 4).collect()}) == 8
    write_shards(docs, f"{tmp_path}/shards", ("source", "n_chars"), 4)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, back.select(docs.columns).collect())) == sorted(rows)
    assert {r["count"] for r in back.groupBy("shard").count().collect()} == {40}


def test_columns_of_any_name_stay_as_they_are(spark, prose):
    # Made-up address.
    names = ("of", "starts", "drop", "row", "left", "found", "found_", "made", "new_", "kept_", "key", "line", "words")
    line = "Subscribe now"
    rows = [(k, f"{prose(20, k)}\n{line}\nwrite to ann@example.org", f"s{k}", *names) for k in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for made in (remove_spread_lines(docs, "source", 5), pseudonymise(docs, "k")):
        got = made.collect()
        assert len(got) == 6 and all(tuple(r[n] for n in names) == names for r in got)
        assert all(r.text != rows[r.doc_id][1] for r in got)
    got = contamination(docs, spark.createDataFrame([(1, prose(20, 3))], "item_id long, text string")).collect()
    assert {r.doc_id for r in got if r.contaminated} == {3}


def test_very_long_texts(spark, prose):
    # Made-up texts that need many steps of a pattern: one character, dotted parts, short lines.
    item = prose(20, 1)
    texts = ["a" * 1_000_000, " " * 1_000_000, "a." * 200_000, "me@" + "a." * 100_000 + "org", "7" * 300_000, "1-" * 200_000,
             f"{prose(60_000, 2)} {item}", "line\n" * 100_000, f"{item}\n" * 300]
    docs = spark.createDataFrame([(k, t, f"s{k}") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    hidden = {r.doc_id: r for r in pseudonymise(docs, "k").collect()}
    assert [k for k, r in hidden.items() if r.text != texts[k]] == [3] and hidden[3].text.endswith("@" + texts[3][3:])
    found = {r.doc_id: r.n_hit for r in contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert found == {k: {6: 20, 8: 6000}.get(k, 0) for k in range(9)}
    assert {r.lines_removed for r in remove_spread_lines(docs, "source", 5).collect()} == {0}
