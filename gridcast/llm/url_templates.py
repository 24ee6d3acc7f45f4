"""URL filter with path templates.

The paths of each host form a tree.  Segments that vary, such as ids, become wildcards;
branches whose labelled pages are like those of all branches beside them are merged; a
template is blocked when too few of its labelled pages are good, judged with a prior so that
a few labels don't decide.  Listed rules for hosts and paths come first.

All levels of all paths are handled at once, as rows of their own, so the number of steps
doesn't depend on how deep the deepest path is.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.joins import join_small
from gridcast.session import materialize

#: A segment keeps its name if this share of its host's pages has it at its level, or if it
#: has enough labelled pages of its own to be judged.
MIN_SHARE = 0.02
MIN_LABELS = 10
#: Standard errors by which a branch must differ from its siblings to stay apart.
APART = 2.0
#: Weight of the prior, in labelled pages, and the share of good pages a template needs.
PRIOR_PAGES = 10.0
MIN_PURITY = 0.5
WILDCARD = "*"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    A rule is a host, which stands for its subdomains too, and the start of a path; the path
    of ``http://a.org`` is empty and starts with no slash."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def path_templates(paths: DataFrame) -> DataFrame:
    """Templates of distinct paths (host, segments, n, n_good, n_labelled): the same rows with
    a column template, an array of the segments that stay and wildcards for the rest."""
    levels = paths.select("host", "segments", "n", "n_labelled", F.posexplode("segments").alias("level", "segment"))
    counts = materialize(levels.groupBy("host", "level", "segment").agg(F.sum("n").alias("n"), F.sum("n_labelled").alias("labels")))
    totals = counts.groupBy("host", "level").agg(F.sum("n").alias("total"))
    named = join_small(counts, totals, ["host", "level"], "inner")
    named = named.where((F.col("n") > 1) & ((F.col("n") >= MIN_SHARE * F.col("total")) | (F.col("labels") >= MIN_LABELS)))
    kept = join_small(levels.select("host", "segments", "level", "segment"), named.select("host", "level", "segment"), ["host", "level", "segment"], "inner")
    kept = kept.groupBy("host", "segments").agg(F.collect_set("level").alias("kept"))
    template = F.transform("segments", lambda x, i: F.when(F.array_contains("kept", i), x).otherwise(WILDCARD))
    return paths.join(kept, ["host", "segments"], "left").withColumn("template", F.coalesce(template, F.transform("segments", lambda _: F.lit(WILDCARD)))).drop("kept")


def merged_templates(templates: DataFrame) -> DataFrame:
    """Merge similar branches of (host, template, n_good, n_labelled): a named segment becomes
    a wildcard unless the share of good pages below it differs clearly from that of all
    branches beside it.  Adds the column merged."""
    above = F.xxhash64(F.slice("template", 1, F.col("level")))  # the branch that the segment hangs on
    steps = templates.select("host", "template", "n_good", "n_labelled", F.posexplode("template").alias("level", "segment")).withColumn("above", above)
    branches = materialize(steps.groupBy("host", "above", "level", "segment").agg(F.sum("n_good").alias("good"), F.sum("n_labelled").alias("labelled")))
    beside = branches.groupBy("host", "above", "level").agg(F.sum("good").alias("all_good"), F.sum("labelled").alias("all_labelled"))
    # one page of each kind is added, so that a share of 0 or 1 has an error too
    share = (F.col("all_good") + 1) / (F.col("all_labelled") + 2)
    gap = F.abs((F.col("good") + share) / (F.col("labelled") + 1) - share)
    apart = join_small(branches, beside, ["host", "above", "level"], "inner").where(gap > APART * F.sqrt(share * (1 - share) / (F.col("labelled") + 1)))
    kept = join_small(steps.select("host", "template", "above", "level", "segment"), apart.select("host", "above", "level", "segment"), ["host", "above", "level", "segment"], "inner")
    kept = kept.groupBy("host", "template").agg(F.collect_set("level").alias("kept"))
    merged = F.transform("template", lambda x, i: F.when(F.array_contains("kept", i), x).otherwise(WILDCARD))
    return templates.join(kept, ["host", "template"], "left").withColumn("merged", F.coalesce(merged, F.transform("template", lambda _: F.lit(WILDCARD)))).drop("kept")


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", good_col: str = "good") -> DataFrame:
    """One row per page: (page_id, host, path, rule, verdict, template, purity).

    `rules` maps host and path starts to ``allow`` or ``block``; `good_col` is a boolean
    label, null for pages without one.  purity is the smoothed share of good pages under the
    page's template; without labels there, it is never low enough to block.  A null URL has
    an empty host and path and is judged with its like."""
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.col(good_col).cast("boolean").alias("good"))
    rows = rows.withColumn("segments", F.filter(F.split("path", "/"), lambda x: x != ""))
    good, labelled = F.count(F.when(F.col("good"), 1)).alias("n_good"), F.count("good").alias("n_labelled")
    paths = materialize(rows.groupBy("host", "segments").agg(F.count("*").alias("n"), good, labelled))
    paths = materialize(path_templates(paths))
    templates = materialize(paths.groupBy("host", "template").agg(F.sum("n_good").alias("n_good"), F.sum("n_labelled").alias("n_labelled")))
    merged = materialize(merged_templates(templates))
    mean = merged.agg(F.try_divide(F.sum("n_good"), F.sum("n_labelled"))).first()[0]
    # a template without labels is no worse than one that just passes
    prior = max(MIN_PURITY, 1.0 if mean is None else mean)
    purity = merged.groupBy("host", "merged").agg(((F.sum("n_good") + PRIOR_PAGES * prior) / (F.sum("n_labelled") + PRIOR_PAGES)).alias("purity"))
    verdicts = join_small(merged, purity, ["host", "merged"], "inner").select("host", "template", "merged", "purity")
    verdicts = join_small(paths.select("host", "segments", "template"), verdicts, ["host", "template"], "inner").drop("template")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return join_small(rows, verdicts, ["host", "segments"]).select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), F.concat(F.lit("/"), F.array_join("merged", "/")).alias("template"), "purity"
    )
