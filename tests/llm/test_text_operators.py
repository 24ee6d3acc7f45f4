"""Text operators against brute force, round trips and held-out texts.

All texts here are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.llm import interpolated_lm, merge_dropout
from gridcast.llm.decontaminate import benchmark_leaks, drop_contaminated
from gridcast.llm.host_rules import judge_documents, keep_good_documents
from gridcast.llm.interpolated_lm import score_texts
from gridcast.llm.jaccard_join import Likeness, keep_one_of_each, near_duplicate_classes
from gridcast.llm.license_scan import scan_licenses
from gridcast.llm.line_templates import drop_repeated_lines
from gridcast.llm.quotations import conversation_roots, reply_ordered_conversations
from gridcast.llm.url_templates import judge_urls
from gridcast.llm.web_archives import archive_pages

DOCS = "doc_id long, text string, source string, n_words int"
ODD = [None, "", " \n\t ", "one", "é ñ ß 日本", "x" * 70_000, "a b " * 30_000]


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, and a column that clashes with the results'."""
    texts = [*ODD, *(words(80, i) for i in range(12))]
    rows = [(i, t, f"s{i % 3}", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, texts[9], None, -1)], DOCS)


def test_every_operator_takes_an_empty_table(spark, docs, tmp_out):
    none = docs.where("false")
    items = spark.createDataFrame([(1, words(20, 5))], "item_id long, text string")
    for found in (
        judge_documents(none),
        keep_good_documents(none),
        scan_licenses(none),
        drop_repeated_lines(none),
        near_duplicate_classes(none),
        score_texts(none, F.lit(True)),
        merge_dropout.encode_documents(none),
        benchmark_leaks(none, items),
        benchmark_leaks(docs, items.where("false")),
        reply_ordered_conversations(none.withColumnRenamed("doc_id", "message_id")),
        judge_urls(none.selectExpr("doc_id page_id", "text url", "true good"), {}),
        archive_pages(none.selectExpr("doc_id page_id", "text url", "text html"), tmp_out),
    ):
        assert found.count() == 0


def test_rules_and_hosts(spark, docs):
    found = judge_documents(docs).collect()
    assert len(found) == docs.count()
    by_id = {r["doc_id"]: r for r in found if r["doc_id"] is not None}
    assert by_id[0]["n_words"] == 0 and by_id[0]["base_failed"]
    assert by_id[4]["word_chars"] == 5
    assert by_id[6]["n_repeat_words"] == 60_000 and not by_id[6]["kept"]
    rows = [(i, words(20 if i < 45 else 60, i), "bad" if i < 50 else "good", 0) for i in range(45, 100)] + [(i, "few", "bad", 0) for i in range(45)]
    kept = keep_good_documents(spark.createDataFrame(rows, DOCS))
    assert kept.columns == DOCS.replace(",", "").split()[::2]
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(50, 100))


def test_licenses(spark):
    mit = "Released under the MIT License."
    texts = [None, "CC BY-NC and cc, by. ALL rights reserved", f"{words(30, 1)} {mit} {words(9, 2)}", "the GNU General Public License"]
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)).collect()}
    assert (found[0]["n_words"], found[0]["n_base"], found[0]["labels"], found[0]["score"]) == (0, 0, "", 0.0)
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["base_labels"]) == (3, 0, 6, "cc-by,reserved")
    assert (found[2]["n_base"], found[2]["labels"]) == (0, "mit")
    assert found[3]["base_labels"] == "gpl"


def test_repeated_lines_stay_in_their_first_document(spark):
    line = "Call us on {} for more about our cookies and terms"
    rows = [(i, f"{words(12, i)}\n{line.format(100 + i)}\nok", "s", 0) for i in range(6)]
    found = {r["doc_id"]: r for r in drop_repeated_lines(spark.createDataFrame([*rows, (9, None, "s", 0)], DOCS)).collect()}
    assert found[0]["text"] == rows[0][1] and found[9]["text"] is None
    for i in range(1, 6):
        assert found[i]["text"] == f"{words(12, i)}\nok" and found[i]["n_dropped"] == 1


@pytest.mark.parametrize("n", [10, 400])
def test_fields_with_recurring_values_stay_fields(spark, n):
    names = [words(1, i) + "x" for i in range(20)]
    rows = [(i, f"Read all our latest news about {names[i % 20]} and also {names[i // 20]} on this page", "s", 0) for i in range(n)]
    found = drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert [r["doc_id"] for r in found if not r["n_dropped"]] == [0]


def test_long_lines_are_dropped_from_the_second_document_on(spark):
    long, short = words(60, 1), words(20, 2)
    found = drop_repeated_lines(spark.createDataFrame([(i, f"{long}\n{short}", "s", 0) for i in range(2)], DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {0: f"{long}\n{short}", 1: short}


def test_a_very_common_line_hides_no_template_beside_it(spark):
    ids = spark.range(210_000).withColumnRenamed("id", "doc_id")
    word = F.when(F.col("doc_id") < 4, F.element_at(F.array(*map(F.lit, ("red", "green", "blue", "grey"))), F.col("doc_id").cast("int") % 4 + 1)).otherwise("plain")
    found = drop_repeated_lines(ids.withColumn("text", F.concat(F.lit("Order one of our "), word, F.lit(" shirts in the shop today"))))
    assert sorted(r["doc_id"] for r in found.where("n_dropped = 0").collect()) == [0, 4]


def test_near_duplicates_equal_brute_force(spark, docs):
    rng = random.Random(4)
    base = words(120, 77).split()
    edited = []
    for i in range(40):  # a family whose members are now and then close enough to each other
        text = list(base)
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(len(text))] = f"new{rng.randint(0, 9)}"
        edited.append((100 + i, " ".join(text), "s", 0))
    rows = [tuple(r) for r in docs.collect()] + edited
    sets = []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group, strict=True))
    table = spark.createDataFrame(rows, DOCS)
    found = near_duplicate_classes(table, Likeness(4, 85)).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == want
    assert 1 < len({smallest[g] for g in group[-40:]}) < 40
    kept = [r["doc_id"] for r in keep_one_of_each(table, Likeness(4, 85)).collect()]
    assert set(kept) >= {smallest[g] for g, s in zip(group, sets, strict=True) if s}


def test_benchmark_items_are_found_whole_cut_and_edited(spark):
    item = words(50, 8)
    cut = " ".join(item.split()[:44])
    edit = " ".join("changed" if i == 25 else w for i, w in enumerate(item.split()))
    texts = [f"{words(90, 1)} {item.upper()} {words(30, 2)}", f"{words(9, 3)}, {cut}", f"{edit} {words(200, 4)}", words(300, 5), " ".join(item.split()[:20]), None]
    table = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in benchmark_leaks(table, items).collect()}
    assert set(found) == {0, 1, 2}
    assert found[0]["similarity"] == 1.0 and (found[0]["start_word"], found[0]["n_words"]) == (90, 50)
    assert sorted(r["doc_id"] for r in drop_contaminated(table, items).collect()) == [3, 4, 5]


def test_long_benchmark_items_are_found(spark):
    items = {n: words(n, n) for n in (200, 1000)}
    longer = items[200].split()
    longer[100:100] = words(35, 6).split()
    texts = [f"{words(90, 1)} {items[200]} {words(30, 2)}", f"{words(2000, 3)} {items[1000]}", f"{words(50, 4)} {' '.join(longer)} {words(50, 5)}"]
    table = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)
    found = benchmark_leaks(table, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    passages = {(r["doc_id"], r["item_id"]): (r["similarity"], r["start_word"], r["n_words"]) for r in found}
    assert passages == {(0, 200): (1.0, 90, 200), (1, 1000): (1.0, 2000, 1000), (2, 200): (192 / 235, 50, 235)}


def test_pieces_vary_and_decode():
    vocab = merge_dropout.load_vocabulary()
    texts = pa.array([*ODD, "  two  spaces ▁ \x00 \N{SLIGHTLY SMILING FACE}\n\n", *(words(200, i) for i in range(5))])
    want = [t or "" for t in texts.to_pylist()]
    seen = []
    for dropout, seed in ((0, 0), (0.3, 1), (0.3, 1), (0.3, 2), (1.0, 0)):
        pieces, first = merge_dropout.encode(vocab, texts, dropout, seed)
        assert merge_dropout.decode(vocab, pieces, first).to_pylist() == want
        seen.append(pieces[first[-6] :].tolist())
    assert seen[1] == seen[2] != seen[3]
    assert len(seen[0]) < len(seen[1]) < len(seen[4])


def test_occurrences_of_a_word_vary_within_a_text():
    pieces, _ = merge_dropout.encode(vocab := merge_dropout.load_vocabulary(), pa.array(["international\n" * 300]), 0.3, 1)
    line = merge_dropout.encode(vocab, pa.array(["\n"]), 0, 0)[0][-1]
    cuts = {tuple(x.tolist()) for x in np.split(pieces, np.flatnonzero(pieces == line))}
    assert len(cuts) > 20


def test_pieces_without_dropout_equal_the_library():
    import os

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [words(300, 3), "The  quick\tbrown fox,\njumps! über 日本語", "aaaaaaaaa"]
    pieces, first = merge_dropout.encode(merge_dropout.load_vocabulary(), pa.array(texts), 0, 0)
    assert [pieces[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == [model.encode(t) for t in texts]


def test_sorted_entries_take_few_bytes_even_with_wide_steps():
    rng = np.random.default_rng(3)
    entries = np.unique(np.append(rng.integers(0, 1 << 40, 50_000, dtype=np.uint64), np.uint64(1 << 47)))
    packed = interpolated_lm._steps(entries)
    assert len(packed) < 4.5 * len(entries)
    assert np.array_equal(interpolated_lm._from_steps(packed, len(entries)), entries)


def test_scores_equal_counts_and_beat_single_words(spark, docs):
    phrases = [words(6, i) for i in range(8)]
    rows = [(100 + i, " ".join(random.Random(i).choices(phrases, k=20)), "s", 0) for i in range(60)]
    table = docs.unionByName(spark.createDataFrame(rows, DOCS))
    found = score_texts(table, F.coalesce(F.col("doc_id") % 4 != 1, F.lit(False))).collect()
    texts = [(r["doc_id"], re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower()) + [None]) for r in table.collect()]
    counts = Counter(w for i, t in texts if i is not None and i % 4 != 1 for w in t)
    n, v = counts.total(), len(counts)
    want = sorted((str(i), len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), 3)) for i, t in texts)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in found) == want
    held = [r for r in found if r["held_out"] and (r["doc_id"] or 0) >= 100]
    assert sum(r["score"] for r in held) > 0.7 * sum(r["base_score"] for r in held)


def test_url_rules_and_templates(spark):
    rows = [(i, f"http://Shop.example.net/ads/{i}?x", False) for i in range(60)] + [(100 + i, f"http://shop.example.net/news/{i}", True) for i in range(60)]
    rows += [(900, "https://a.b.org/x", False), (901, None, None), (902, "no url", None), (903, "http://borg/x", None)]
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, good boolean"), {"org/": "allow"}).collect()}
    assert found[3]["verdict"] == "block" and found[103]["verdict"] == "allow"
    assert (found[3]["host"], found[3]["path"], found[3]["template"]) == ("shop.example.net", "/ads/3", "/ads/*")
    assert found[900]["rule"] == "org/" and found[900]["verdict"] == "allow"
    assert (found[901]["host"], found[902]["path"], found[903]["rule"]) == ("", "", None)


def test_small_and_deep_branches_are_judged_by_their_own_labels(spark):
    urls = [(f"http://hot.example.net/s{s}x/{i}", s != 7) for s in range(100) for i in range(20)]
    urls += [(f"http://deep.example.net/a/b/c/d/{kind}/{i}", kind == "news") for kind in ("ads", "news") for i in range(60)]
    pages = spark.createDataFrame([(i, *x) for i, x in enumerate(urls)], "page_id long, url string, good boolean")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, {}).collect()}
    assert found == {i: "allow" if good else "block" for i, (_, good) in enumerate(urls)}


def test_archives_give_all_pages_back(spark, tmp_out):
    long = "<p>é</p>" * 500
    rows = [(3, "http://a/3", long), (1, None, long), (2, "http://a/\n2", "short"), (5, "u", "short"), (4, "u", None), (None, "u", "x" * 3_000_000)]
    found = {r["page_id"]: r for r in archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), tmp_out).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert {p: r["refers_to"] for p, r in found.items() if r["record_type"] == "revisit"} == {3: 1}


def test_quotations_lead_to_the_latest_earlier_message(spark):
    hello = "Hello all\nhow are you?"
    quote = "\n".join("> " + x for x in hello.split("\n"))
    rows = [(1, hello), (2, f"Fine\n{quote}"), (5, hello), (6, f"On Monday, Ann wrote:\n{quote}\n\nNot well"), (8, f"Why?\n> Not well\n> {quote}"), (9, None), (9, None)]
    found = {r["message_id"]: r for r in reply_ordered_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {m: r["parent_id"] for m, r in found.items()} == {1: None, 2: 1, 5: None, 6: 5, 8: 6, 9: None}
    assert (found[8]["conversation_id"], found[8]["depth"], found[8]["text"]) == (5, 2, "Why?")
    assert found[6]["text"] == "Not well"


def test_trimmed_and_interleaved_quotations_lead_to_their_message(spark):
    rows = [
        (1, "Hi all,\n\nShall we meet on Monday?\nOr rather later?\n\nWho brings the cake?"),
        (2, "> Who brings the cake?\nI do"),
        (3, "> Shall we meet on Monday?\nYes\n> Who brings the cake?\nNot me"),
        (4, "> Or rather later?\n>\n> Who brings the cake?\nLater, and Ann"),
        (5, "> Hi all,\n> this was said on another list and is not known here\nI see"),
    ]
    found = reply_ordered_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in found} == {1: None, 2: 1, 3: 1, 4: 1, 5: None}


def test_word_hashes_do_not_depend_on_slices():
    from gridcast.llm.words import hash_spans, split_words

    one = split_words(pa.array(["Abc é abc " * 400_000]))
    hashes = one.hashes()
    assert len(np.unique(hashes)) == 2
    assert hashes[0] == hash_spans(np.frombuffer(b"abc", dtype=np.uint8), np.array([0]), np.array([3]), True)[0]


def test_roots_of_long_threads_match_a_walk_up_the_links(spark):
    parents = {i: i - 1 for i in range(2, 38)} | {i: (i * 7) % (i - 40) + 40 for i in range(41, 90)}
    expected = {}
    for message in parents:
        root, depth = message, 0
        while root in parents:
            root, depth = parents[root], depth + 1
        expected[message] = (root, depth)
    found = conversation_roots(spark.createDataFrame(list(parents.items()), "message_id long, parent_id long"))
    assert {r["message_id"]: (r["conversation_id"], r["depth"]) for r in found.collect()} == expected


@pytest.mark.parametrize("dropout", [0, 0.2])
def test_long_units_are_cut_as_short_ones(monkeypatch, dropout):
    """The agenda and the joint rounds give the same pieces, on text without spaces as well."""
    vocab, rng = merge_dropout.load_vocabulary(), np.random.default_rng(3)
    words = ["international", "the", "ing", "data", "\u6771\u4eac", "\u00e9t\u00e9", "x1", "aaaa", "ation"]  # made up for the test
    texts = pa.array(["".join(rng.choice(words, n)) for n in (1, 5, 60, 400, 3000)] + ["a" * 999, ""])
    found = []
    for limit in (0, 1 << 40):
        monkeypatch.setattr(merge_dropout, "_LONG_UNIT", limit)
        found.append(merge_dropout.encode(vocab, texts, dropout, 7))
        assert merge_dropout.decode(vocab, *found[-1]).to_pylist() == texts.to_pylist()
    assert all(np.array_equal(a, b) for a, b in zip(*found, strict=True))
