"""Cases in which text operators lost data, judged wrongly or didn't end.

All texts here are made up for the tests."""

import gzip
import random

from pyspark.sql import functions as F

from gridcast.llm.host_rules import keep_good_documents
from gridcast.llm.jaccard_join import keep_one_of_each
from gridcast.llm.license_scan import scan_licenses
from gridcast.llm.quotations import reply_ordered_conversations
from gridcast.llm.url_templates import judge_urls
from gridcast.llm.web_archives import normalise_archives, read_records


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_small_hosts_are_not_rejected_for_bad_luck(spark):
    rng = random.Random(2)
    rows = [(3 * h + i, words(5 if rng.random() < 0.3 else 60, (h, i).__hash__()), f"h{h}") for h in range(400) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert keep_good_documents(docs).count() == sum(len(t.split()) > 5 for _, t, _ in rows)


def test_a_repeated_fragment_is_no_licence(spark):
    docs = spark.createDataFrame([(1, "Released under the, released under the, released under the"), (2, "Released under the MIT License")], "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(docs).collect()} == {1: "", 2: "mit"}


def test_deep_paths_take_no_longer_and_hosts_without_labels_pass(spark):
    rows = [(i, f"http://a.example.net/{'ads' if i % 3 else 'news'}/{i}", i % 3 == 0) for i in range(90)]
    rows += [(100, "http://a.example.net/" + "/".join("xyz"[i % 3] for i in range(200)), None), (101, "http://new.example.net/x/1", None)]
    found = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, good boolean"), {}).collect()}
    assert found == {i: "block" if good is False else "allow" for i, _, good in rows}


def test_rows_that_repeat_id_and_text_stay_once(spark):
    text, near = words(100, 1), words(100, 1) + " more"
    rows = [(1, text, "a"), (1, text, "b"), (2, near, "c"), (None, words(90, 2), "d"), (None, words(90, 2) + " more", "e"), (3, None, "f"), (3, None, "f")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((str(r["doc_id"]) for r in kept)) == ["1", "3", "3", "None"]


def test_own_lines_like_an_attribution_stay(spark):
    rows = [(1, "hello there"), (2, "On Monday Ann wrote:\nnothing at all"), (3, "On Monday Ann wrote:\n\n> hello there\nyes")]
    found = {r["message_id"]: (r["parent_id"], r["text"]) for r in reply_ordered_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (None, "hello there"), 2: (None, "On Monday Ann wrote:\nnothing at all"), 3: (1, "yes")}


def test_archives_of_others_keep_their_headers(spark, tmp_out):
    info = b"software: x\r\n"
    page = b"HTTP/1.1 200 OK\r\nX-A: \xff\r\n\r\n<p>hi</p>"
    head = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:1>\r\nContent-Type: application/warc-fields\r\nContent-Length: %d\r\n\r\n" % len(info)
    more = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:2>\r\nWARC-Concurrent-To: <urn:3>\r\nWARC-Concurrent-To: <urn:4>\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n" % len(page)
    whole = head + info + b"\r\n\r\n" + more + page + b"\r\n\r\n"
    with open(f"{tmp_out}/theirs.warc.gz", "wb") as out:
        out.write(gzip.compress(whole))
    index = normalise_archives(spark.createDataFrame([("theirs.warc.gz",)], "archive string"), tmp_out).persist()
    assert [r["record_type"] for r in index.orderBy("offset").collect()] == ["warcinfo", "response"]
    [new] = [r["archive"] for r in index.select("archive").distinct().collect()]
    with open(f"{tmp_out}/{new}", "rb") as stored:
        assert gzip.decompress(stored.read()) == whole
    found = read_records(index.select("archive").distinct(), tmp_out).orderBy("record_id").select("record_id", "url", "payload_bytes")
    assert [tuple(r) for r in found.collect()] == [("<urn:1>", None, len(info)), ("<urn:2>", None, 9)]
    assert index.where(F.col("length") > 0).count() == 2
