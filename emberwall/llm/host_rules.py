"""Quality rules for documents, judged by themselves and by the host they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.llm.columns import bound
from emberwall.sources.tables import stored

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\u000b\f\r"
SPLIT = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

FACTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPLIT))


def _repeated(words: Column) -> Column:
    """Words that lie in a run of WINDOW words which the text holds twice or more."""
    def covered(hashes: Column) -> Column:
        def count(ordered: Column) -> Column:
            same = lambda x, j: (j >= 0) & (j < F.size(ordered)) & (F.get(ordered, j)["h"] == x["h"])
            places = F.sort_array(F.transform(F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))
            return bound(places, lambda p: F.aggregate(
                p, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
                lambda a: a["n"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bound(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), count))

    def windows(each: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(each) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(each, i + k) for k in range(WINDOW)]))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), lambda each: F.when(F.size(each) < WINDOW, F.lit(0)).otherwise(
        bound(windows(each), covered)))


def text_facts(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns `keep` plus FACTS of every whole text; a null text has no words.

    n_words and word_chars count words and the characters in them; n_symbols the
    characters of SYMBOLS; n_dup_lines the lines with a word that equal an earlier
    line; n_repeat_words the words inside a run of five words that occurs twice or
    more in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    chars = lambda drop: F.length(F.translate(body, drop, ""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    numbers = bound(_words(body), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated(w).cast("long").alias("n_repeat_words")))
    return (df.select(*keep, numbers.alias("word_numbers"), chars(SPACES).cast("long").alias("word_chars"),
                      (F.length(body) - chars(SYMBOLS)).cast("long").alias("n_symbols"),
                      bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
            .select(*keep, "word_numbers.*", "word_chars", "n_symbols", "n_dup_lines").select(*keep, *FACTS))


def base_failed() -> Column:
    """Too short to use, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Failure rate of every host, shrunk towards the rate of all hosts.

    The hosts' own rates give a beta prior by their mean and variance; a host with
    few documents stays near the mean, one with many near its own rate. When the
    hosts differ no more than chance would have it, the prior is as strong as the
    average host is large.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"), F.var_samp(rate).alias("spread"),
                      F.avg(1 / F.col("documents")).alias("thin"), F.avg("documents").alias("size"))
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.col("spread") - chance * F.col("thin")
    strength = F.when(between > 0, F.greatest(chance / F.nullif(between, F.lit(0.0)) - 1, F.lit(1.0))).otherwise(F.col("size"))
    prior = prior.select("mean", F.coalesce(strength, F.lit(1.0)).alias("strength"))
    return (hosts.join(F.broadcast(prior))  # one row
            .select(host, "documents", "failures",
                    ((F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))).alias("rate")))


def apply_host_rules(spark: SparkSession, df: DataFrame, key: str, text: str, host: str, most: float = 0.5) -> DataFrame:
    """FACTS, base_failed, host_rate and kept for every document.

    A document goes when it fails the base rules, or when its host's shrunk
    failure rate is above `most`. Documents without a host are judged together as
    one host. A hot host adds one row per task to the counts, and the join back
    carries numbers only, no texts.
    """
    facts = stored(spark, text_facts(df, text, [key, host]).withColumn("base_failed", base_failed()), "host_rules")
    rates = host_rates(facts, host, "base_failed").select(F.col(host).alias("rated_host"), F.col("rate").alias("host_rate"))
    return (facts.join(rates, F.col(host).eqNullSafe(F.col("rated_host")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= most)).drop("rated_host"))
