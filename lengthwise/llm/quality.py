"""Quality rules on single texts, and verdicts on whole hosts from how often their texts fail.

A host with few texts says little by its own failure rate. Rates are therefore shrunk towards
the rate of all hosts: a beta distribution is fitted to the hosts' rates by its moments, and a
host's rate becomes the mean of that distribution given the host's own counts.

Everything is built-in functions, so texts stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.llm.tables import read, stored

MIN_WORDS = 10
WINDOW = 5                # words of a window that may repeat
MAX_REPEATED = 20         # per cent of words within repeated windows
MAX_HOST_FAILURES = 0.5   # shrunk share of failing texts from which a host is rejected
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with the counts that the rules use, for each whole ``text``.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines with a word that
    equal an earlier line); n_repeat_words (words in windows of WINDOW words found more than
    once). Null texts have no words. Windows are compared by 64-bit hashes.
    """
    kept = F.struct(*keep).alias("kept")
    bare = F.btrim("text", F.lit(SPACES))
    text = docs.select(kept, F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words = text.select(
        "kept", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t\\n\\x0B\\f\\r]+")).alias("words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"), lines.alias("lines"))
    hashed = words.select(
        "kept", "word_chars", "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    last = F.size("words") - WINDOW
    windows = F.when(last > 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(WINDOW)])))
    rows = hashed.withColumn("windows", windows)
    # Texts in which no window repeats, nearly all, are done after one pass over a hash set.
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    ordered = rows.withColumn("sorted", repeats)
    beside = lambda w, i: (F.get("sorted", i - 1)["hash"] == w["hash"]) | (F.get("sorted", i + 1)["hash"] == w["hash"])
    places = F.sort_array(F.transform(F.filter("sorted", lambda w, i: F.coalesce(beside(w, i), F.lit(False))), lambda w: w["at"]))
    found = ordered.withColumn("places", places)
    # Each repeated window adds the words that the one before it doesn't reach.
    new = F.transform("places", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(at - F.get("places", i - 1), F.lit(WINDOW))))
    return found.select("kept.*", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                        F.coalesce(F.aggregate(new, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"))


def host_rates(judged: DataFrame) -> DataFrame:
    """Each host's number of texts, failures, and failure rate shrunk by an empirical beta prior."""
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    total = hosts.agg(F.sum("failures") / F.sum("n"), F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n"))).first()
    mean, centre, spread, noise = (float(x or 0) for x in total)
    # Part of the spread is chance: a host with n texts varies by mean (1 - mean) / n around its true rate.
    chance = centre * (1 - centre)
    real = max(spread - chance * noise, chance / 1_000)
    weight = max(chance / real - 1, 1.0) if chance > 0 else 1.0
    return hosts.withColumn("failure_rate", (F.col("failures") + mean * weight) / (F.col("n") + weight))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge every text of ``docs`` (doc_id, text, and the column ``host``) by rules and by host.

    Returns, per input row: doc_id, the measures of :func:`text_measures`, base_failed (fewer
    than MIN_WORDS words, or more than MAX_REPEATED per cent of them in repeated windows),
    failure_rate (the host's, shrunk) and kept (neither the text nor its host fails). Texts
    without a host form one together.
    """
    named = docs.select("doc_id", F.col(host).alias("host"), "text")
    measured = text_measures(named, ["doc_id", "host"]).withColumn("host", F.coalesce(F.col("host").cast("string"), F.lit("")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = stored(measured.withColumn("base_failed", failed), "quality")
    rates = host_rates(judged).select("host", "failure_rate")
    return (judged.join(rates, "host").withColumn("kept", ~F.col("base_failed") & (F.col("failure_rate") < MAX_HOST_FAILURES)).drop("host")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, with their source as the host."""
    return judge(read(spark, folder, "documents"))
