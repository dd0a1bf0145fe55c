"""URL filters: written rules first, then templates of paths judged by labelled examples.

Each host gets a tree of path templates. Digits in a segment count as one sign, and a place
in the tree with many different segments becomes a wildcard. Templates beside each other whose
labelled shares don't differ beyond chance are judged together. The labels come from the pages
themselves: one with hardly any text is a bad page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lengthwise.llm.tables import read, stored

# Host with path, and whether matching pages are allowed. The longest matching rule decides.
RULES = (("org/", True), ("example.org/es/", False), ("example.org/en/1", False), ("com/fr/", True), ("com/de/", False))
DEPTH = 6            # levels of the tree; what a longer path has left is one segment of the last level
MIN_WORDS = 10       # words of text that a good page has
BRANCHES = 8         # different segments at one place in the tree before it becomes a wildcard
SIMILAR = 1.96       # standard errors by which the shares of two branches must differ to be kept apart
PRIOR, PRIOR_ROWS = 0.8, 5.0  # share of good pages assumed for a template, and the rows that belief is worth
MIN_PURITY = 0.5


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of rule and allowed; else null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = []
    for rule, allowed in rules:
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(allowed).alias("allowed"))))
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<size:int,rule:string,allowed:boolean>")


def has_text(html: Column) -> Column:
    """Whether a page has MIN_WORDS words outside its tags, scripts and styles; null for null."""
    bare = F.regexp_replace(html, r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[^>]*>", " ")
    return F.regexp_count(bare, F.lit(r"[^\x20\x09-\x0D]+")) >= MIN_WORDS


def _segments(path: Column) -> Column:
    """What comes before a path's first slash, then one segment for each level; digits count as one sign."""
    return F.split(F.regexp_replace(path, "[0-9]+", "#"), "/", DEPTH + 1)


def template_purity(examples: DataFrame) -> DataFrame:
    """Purity of the template that each host and segment list belongs to.

    ``examples`` has host, segments and good (true, false, or null for unlabelled pages).
    Returns host, segments, template and purity, the smoothed share of good pages.
    """
    paths = stored(examples.groupBy("host", "segments").agg(
        F.count("good").alias("labelled"), F.sum(F.coalesce(F.col("good").cast("long"), F.lit(0))).alias("good")), "url_filters")
    tree = paths.withColumns({"template": F.lit(""), "parent": F.lit("")})
    for level in range(1, DEPTH + 1):
        segment = F.get("segments", F.lit(level))
        here = tree.withColumn("segment", segment)
        wide = (here.where("segment is not null").select("host", "template", "segment").distinct().groupBy("host", "template").count()
                .where(F.col("count") > BRANCHES).select("host", "template", F.lit(True).alias("wide")))
        name = F.when(F.col("segment").isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), F.when(F.col("wide"), F.lit("*")).otherwise(F.col("segment"))))
        parent = F.when(F.col("segment").isNull(), F.col("parent")).otherwise(F.col("template"))
        tree = here.join(wide, ["host", "template"], "left").withColumns({"parent": parent, "template": F.concat("template", name)}).drop("segment", "wide")
    tree = stored(tree, "url_filters")
    branches = tree.groupBy("host", "parent", "template").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    share = (F.col("good") + PRIOR * PRIOR_ROWS) / (F.col("labelled") + PRIOR_ROWS)
    error = share * (1 - share) / (F.col("labelled") + PRIOR_ROWS)
    # At most BRANCHES templates lie beside each other.
    beside = Window.partitionBy("host", "parent").orderBy("share", "template")
    apart = F.coalesce((F.col("share") - F.lag("share").over(beside) > SIMILAR * F.sqrt(F.col("error") + F.lag("error").over(beside))), F.lit(False))
    merged = (branches.withColumns({"share": share, "error": error})
              .withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(beside)))
    pooled = merged.groupBy("host", "parent", "group").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good")).withColumn("purity", share)
    judged = merged.select("host", "parent", "group", "template").join(pooled.select("host", "parent", "group", "purity"), ["host", "parent", "group"])
    return tree.join(judged.select("host", "parent", "template", "purity"), ["host", "parent", "template"]).select("host", "segments", "template", "purity")


def judge_urls(pages: DataFrame, rules=RULES, good: Column | None = None) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url).

    A written rule decides first. All other pages are blocked if their template's purity is
    below MIN_PURITY. ``good`` is a boolean Column over ``pages`` from which the templates learn;
    null marks pages without a label. Returns, per input row: page_id, host, path, rule, verdict
    and template. URLs that are null or lack ``://`` have an empty host and path; templates
    without labelled pages are allowed.
    """
    label = F.lit(None).cast("boolean") if good is None else good
    host, path = address(F.col("url"))
    known = pages.select("page_id", host.alias("host"), path.alias("path"), label.alias("good"))
    known = known.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("segments", _segments(F.col("path")))
    purity = template_purity(known.select("host", "segments", "good"))
    allowed = F.coalesce("found.allowed", F.col("purity") >= MIN_PURITY)
    return known.join(purity, ["host", "segments"]).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.when(allowed, "allow").otherwise("block").alias("verdict"), "template")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all ``pages``; templates learn from which pages have text."""
    return judge_urls(read(spark, folder, "pages"), good=has_text(F.col("html")))
