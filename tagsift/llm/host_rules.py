"""Quality rules judged per document and per host.

Each document is measured once (words, symbols, repeated lines and repeated
five-word windows).  A few rules say which measurements look bad.  One bad
measurement can be an accident, so for most rules the host's record of breaking
the same rule sets how strictly it is applied: failures are added up per host and
each host's rate is shrunk towards the rate of all hosts by a beta prior fitted
to the hosts themselves, so that a host of three pages isn't condemned for one.
On an ordinary host a document may exceed a limit up to twofold; the allowance
shrinks to nothing on a bad host and grows on one that breaks the rule less than others.

Everything here is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.llm.tables import checkpointed, let

SPACE = r"[ \t-\r]"
WINDOW = 5

# A host whose shrunk failure rate for a rule exceeds this is held to the rule's very limit.
HOST_RATE_LIMIT = 0.3

# How many times a rule's limit a document may reach on a host that breaks the rule as often as all hosts do.
USUAL_LEEWAY = 2.0

# How many times a rule's limit a document may reach on any host, however good its record.
MOST_LEEWAY = 4.0

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _repeat_words(words: Column) -> Column:
    """Words that lie in a five-word window found at least twice in ``words``."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twin = F.transform(s, lambda x, k: F.when(
                (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h), x.i))
            return F.sort_array(F.filter(twin, lambda i: i.isNotNull()))

        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        # Windows that overlap share words; each adds only those after the one before it.
        return F.aggregate(let(by_hash, starts), first, lambda s, i: F.struct(
            (s.n + F.least(F.lit(WINDOW), i - s.last)).alias("n"), i.alias("last"))).n

    return F.when(F.size(words) > WINDOW, let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)


def measures(text: Column) -> Column:
    """A struct of :data:`MEASURES` over the whole of ``text``; a null text has no words.

    Words are runs of characters other than the ASCII spaces.  Work per text is
    O(n log n) whatever it repeats: windows are compared by sorting their hashes.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    symbols = F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    by_word = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(by_word.alias("w"), by_line.alias("l"), symbols.cast("long").alias("n_symbols"))


def measured(docs: DataFrame, text: str = "text", host: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: columns ``keep`` as struct ``row``, its ``host`` and its measures."""
    row = F.struct(*[docs[f"`{c}`"] for c in keep]) if keep else F.struct(F.lit(None).alias("none"))
    m = docs.select(row.alias("row"), docs[f"`{host}`"].cast("string").alias("host"),
                    measures(docs[f"`{text}`"]).alias("m"))
    return m.select("row", "host", "m.w.*", "m.l.*", "m.n_symbols")


def broken_rules(leeway: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """Rules a document can break, over the measures.

    ``short`` and ``repetitive`` reject it on their own.  The others are broken
    by more than ``leeway`` times their limit, by default once.  Repeated lines
    are set against the distinct ones, and short words against their characters
    after the first, so that neither has a largest multiple.
    """
    times = {r: F.lit(1) for r in ("symbols", "same_lines", "odd_words")} | dict(leeway or {})
    return {
        "short": F.col("n_words") < 10,
        "repetitive": 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > times["symbols"] * F.col("n_words"),
        "same_lines": 7 * F.col("n_dup_lines") > times["same_lines"] * 3 * (F.col("n_lines") - F.col("n_dup_lines")),
        "odd_words": (F.col("n_words") > times["odd_words"] * (F.col("word_chars") - F.col("n_words")))
        | (F.col("word_chars") > times["odd_words"] * 20 * F.col("n_words")),
    }


ALONE = ("short", "repetitive")


def _beta_prior(hosts: DataFrame, rules: list[str]) -> dict[str, tuple[float, float]]:
    """Per rule the beta distribution of failure rates over hosts, by the method of moments.

    The weighted spread of the hosts' rates is compared with what chance alone
    would give; the rest is true difference between hosts.  One row of sums
    reaches the driver.
    """
    total = F.sum("n").cast("double")
    means = hosts.agg(total.alias("n"), F.count("*").alias("k"),
                      *[F.sum(r).cast("double").alias(r) for r in rules],
                      *[F.sum(F.pow(F.col(r), 2) / F.col("n")).alias(f"{r}_sq") for r in rules]).first()
    prior = {}
    n, k = means["n"] or 0.0, means["k"]
    for r in rules:
        mean = ((means[r] or 0.0) + 0.5) / (n + 1.0)
        spread = (means[f"{r}_sq"] or 0.0) - n * mean * mean
        excess = (spread / (mean * (1 - mean)) - k) / (n - k) if n > k else 0.0
        strength = 1 / min(max(excess, 1e-3), 0.5) - 1
        prior[r] = (mean * strength, (1 - mean) * strength)
    return prior


def judge(docs: DataFrame, host_rate_limit: float = HOST_RATE_LIMIT) -> DataFrame:
    """Verdicts over :func:`measured` rows, which are read twice, so pass a written table.

    Adds ``base_failed`` (fewer than ten words, or more than a fifth of them in
    repeated windows), ``host_broke`` (rules that the document breaks by more than
    its host's record allows) and ``kept``.  A document that breaks no rule is always
    kept.  Rows without a host have no record and are judged as on an ordinary host.

    A host may hold most rows: they are added up before the shuffle, and the
    table of hosts is written first, so that Spark knows its size and ships it
    whole if small, or else splits the large host's side of the join.
    """
    rules = broken_rules()
    rated = [r for r in rules if r not in ALONE]
    flags = docs.select("host", *[rules[r].cast("int").alias(r) for r in rated])
    hosts = checkpointed(flags.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(r).alias(r) for r in rated]))
    prior = _beta_prior(hosts, rated)

    def leeway(r: str) -> Column:
        rate = (F.col(r) + prior[r][0]) / (F.col("n") + sum(prior[r]))
        usual = prior[r][0] / sum(prior[r])
        return F.when(rate > host_rate_limit, 1.0).otherwise(
            F.least(F.lit(MOST_LEEWAY), F.greatest(F.lit(1.0), USUAL_LEEWAY * usual / rate)))

    record = hosts.select(F.col("host").alias("known_host"), *[leeway(r).alias(f"host_{r}") for r in rated])
    judged = docs.join(record, docs["host"] == record["known_host"], "left")
    excessive = broken_rules({r: F.coalesce(f"host_{r}", F.lit(USUAL_LEEWAY)) for r in rated})
    broke = F.array_compact(F.array(*[F.when(excessive[r], F.lit(r)) for r in rated]))
    return (judged.withColumn("base_failed", rules["short"] | rules["repetitive"])
            .withColumn("host_broke", broke)
            .withColumn("kept", ~F.col("base_failed") & (F.size("host_broke") == 0))
            .select("row", "host", *MEASURES, "base_failed", "host_broke", "kept"))


def host_rules(docs: DataFrame, keep: tuple[str, ...], text: str = "text", host: str = "source",
               host_rate_limit: float = HOST_RATE_LIMIT) -> DataFrame:
    """Measure ``docs`` once and judge them; ``keep`` names the input columns wanted as struct ``row``."""
    return judge(checkpointed(measured(docs, text, host, keep)), host_rate_limit)
