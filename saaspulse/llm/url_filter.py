"""Filter web pages by URL: host and path rules first, then a list of unwanted names.

The list is a table of any size with domains, which stand for their subdomains too, and
words. A host is listed if one of its domains or words is. This is decided once for each
host; a Bloom filter of the list spares most names the exact look-up.

The pages, which are many more, are then tested with a cascade of Bloom filters instead
of a join. The first filter holds the listed hosts; some other hosts pass it by chance.
As all hosts of the corpus are known, the second filter holds exactly those, the third the listed hosts that pass
the second by chance, and so on until no host passes wrongly. The first filter that a
host fails then tells exactly whether it is listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaspulse.llm import bloom
from saaspulse.llm.storage import stored

#: (host, start of the path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Words in host names that mark unwanted sites, by category; the list unless another is given.
UNWANTED_WORDS = {
    "advertising": ("ad", "ads", "adserver", "adservice", "advert", "adverts", "banner", "banners", "clickbait", "popads", "popunder", "tracker", "trackers"),
    "adult": ("adult", "camgirls", "escort", "escorts", "hentai", "milf", "nude", "nudes", "porn", "porno", "sex", "xxx"),
    "gambling": ("bet", "bets", "betting", "bingo", "casino", "casinos", "gambling", "jackpot", "poker", "roulette", "slots"),
    "spam": ("backlinks", "linkfarm", "seolinks", "spam", "spammer", "spammers"),
    "pharmacy": ("cialis", "levitra", "meds", "pharmacy", "pill", "pills", "tramadol", "viagra", "xanax"),
    "phishing": ("phish", "phisher", "phishing", "scam", "scams"),
    "malware": ("botnet", "crackz", "exploit", "keygen", "keygens", "malware", "ransomware", "spyware", "trojan", "warez"),
}
#: A domain name has no more labels.
MOST_LABELS = 127
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits a host or its parent domains and starts the path, and its verdict; else null."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, start, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        rule, verdict = F.when(fits, F.lit(name + start)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


class BloomCascade:
    """Exact test of keys against a list, for keys out of a known universe."""

    def __init__(self, universe: DataFrame):
        """``universe`` has one row for each ``key``, with ``listed`` telling whether it is on the list."""
        self.levels: list[tuple[DataFrame, int]] = []
        inside, outside = universe.where("listed").select("key"), universe.where("NOT listed").select("key")
        while (n := inside.count()) > 0:
            level = len(self.levels)
            self.levels.append(bloom.filter_words(inside, n, level))
            passed = stored(self._tested(outside, level).where("passes").select("key"), "passed_wrongly")
            inside, outside = passed, inside

    def _tested(self, df: DataFrame, level: int) -> DataFrame:
        """Add ``passes``: whether ``key`` passes the filter of one level."""
        bits, words = self.levels[level]
        if words <= bloom.WORDS_SENT:
            return df.withColumn("passes", bloom.passes(bits, words, F.col("key"), level))
        at, mask = bloom.word_of(F.col("key"), level, words), bloom.mask_of(F.col("key"), level)
        joined = df.withColumn("_at", at).join(bits.withColumnRenamed("word", "_at"), "_at", "left")
        return joined.withColumn("passes", F.coalesce(F.col("bits").bitwiseAND(mask) == mask, F.lit(False))).drop("_at", "bits")

    def listed(self, df: DataFrame) -> DataFrame:
        """Add ``listed`` to rows with a ``key`` of the universe: whether the key is on the list."""
        # Having passed every filter means standing in the last one.
        answer, open_ = F.lit(len(self.levels) % 2 == 1), df
        for level in range(len(self.levels)):
            open_ = self._tested(open_, level).withColumnRenamed("passes", f"passes_{level}")
        for level in reversed(range(len(self.levels))):
            answer = F.when(~F.col(f"passes_{level}"), F.lit(level % 2 == 1)).otherwise(answer)
        return open_.withColumn("listed", answer).drop(*[f"passes_{i}" for i in range(len(self.levels))])


def names_of(host: Column) -> Column:
    """What a list can name a host by: itself, its parent domains, and its words between dots and hyphens."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    starts = F.sequence(F.greatest(F.size(labels) - MOST_LABELS + 1, F.lit(1)), F.size(labels))
    domains = F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.concat(domains, F.split(host, "[.:-]")))


def unwanted_words(spark: SparkSession) -> DataFrame:
    """The words of all categories as a list of ``name``."""
    return spark.createDataFrame([(w,) for words in UNWANTED_WORDS.values() for w in words], "name string")


def mark_listed(hosts: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``listed`` to distinct hosts (``key``): whether the list has a ``name`` of theirs."""
    names = names.select(F.translate(F.trim("name"), UPPER, LOWER).alias("name")).where("name != ''").distinct()
    named = hosts.select("key", F.explode(names_of(F.col("key"))).alias("name"))
    found = named.where(bloom.likely_in(names, F.col("name"))).join(names, "name", "left_semi").select("key").distinct()
    return hosts.join(found.withColumn("listed", F.lit(True)), "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))


def judge_pages(pages: DataFrame, unwanted: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its URL.

    ``unwanted`` is the list of unwanted domains and words, one ``name`` a row; without it,
    the words of ``UNWANTED_WORDS`` are the list.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null) and
    ``verdict``: the rule's, or else ``block`` for a host on the list and ``allow``
    for any other. Missing and malformed URLs have an empty host, fit no rule and
    are allowed. Repeated rows are judged alike, other columns ignored.
    """
    host, path = host_and_path(F.col("url"))
    parsed = stored(pages.select("page_id", host.alias("host"), path.alias("path")), "page_hosts")
    hosts = stored(parsed.select(F.col("host").alias("key")).distinct(), "hosts")
    names = unwanted_words(pages.sparkSession) if unwanted is None else unwanted
    cascade = BloomCascade(stored(mark_listed(hosts, names), "marked_hosts"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"))
    tested = cascade.listed(parsed.withColumn("key", F.col("host")))
    other = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    return tested.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, other).alias("verdict"))
