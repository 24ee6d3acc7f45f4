"""Each text operator applied to its table in a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontaminate import benchmark_leaks
from gridcast.llm.host_rules import judge_documents
from gridcast.llm.interpolated_lm import score_texts
from gridcast.llm.jaccard_join import Likeness, near_duplicate_classes
from gridcast.llm.license_scan import scan_licenses
from gridcast.llm.line_templates import drop_repeated_lines
from gridcast.llm.merge_dropout import encode_documents
from gridcast.llm.periodic_runs import collapse_runs
from gridcast.llm.repeated_passages import without_repeated_passages
from gridcast.llm.shared_search import search_all
from gridcast.llm.url_templates import judge_urls
from gridcast.llm.web_archives import archive_pages
from gridcast.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, by itself and by its source."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "failed_share")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and their similarity."""
    leaks = benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.drop("text_key")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "n_dropped")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword pieces, with a tenth of the merges skipped."""
    return encode_documents(read_table(spark, folder, "documents"), dropout=0.1, seed=1)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 % of their distinct 4-word shingles."""
    found = near_duplicate_classes(read_table(spark, folder, "documents"), Likeness(words=4, percent=85))
    return found.select("doc_id", "n_shingles", "component_id")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model that learns from six sevenths of them."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_texts(read_table(spark, folder, "documents"), training=number % 7 != 2)


#: Hosts, with their subdomains, and starts of paths that are decided beforehand.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page, by listed rules and by templates of its host's paths.

    The last number in a page's path is the document it shows, which may have labels."""
    labels = read_table(spark, folder, "labels").groupBy(F.col("doc_id").alias("shown")).agg((F.min("quality") - F.max("toxic") > 0).alias("good"))
    shown = F.expr("try_cast(regexp_extract(url, '^[^?#]*/([0-9]+)', 1) as bigint)")
    pages = read_table(spark, folder, "pages").select("page_id", "url", shown.alias("shown"))
    return judge_urls(pages.join(labels, "shown", "left"), URL_RULES)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from the archives that hold all pages."""
    return archive_pages(read_table(spark, folder, "pages"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search_all(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def single_spaced_digest(text: Column) -> Column:
    """SHA-256 of a text's words joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), 256)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in earlier ones, and a digest of the rest."""
    found = without_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", single_spaced_digest(F.col("text")).alias("kept_sha256"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, the one with the most periods (then the first,
    then the shortest period), and digests of all runs and of the text without repetitions."""
    found = collapse_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        single_spaced_digest(F.col("text")).alias("collapsed_sha256"),
    )
