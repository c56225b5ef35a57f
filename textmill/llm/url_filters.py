"""Judge urls by lists of hosts and paths, without joining the lists to the urls.

A list becomes a cascade of Bloom filters.  The first holds the listed keys; the
second the corpus's unlisted keys that the first lets through by mistake; the
third the listed keys that the second lets through, and so on until no mistake
is left.  For every key of the corpus the answer is then exact, at a few bits
for each listed key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.spans import mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY, PROBES = 24, 8
#: Words that name advertising and spam hosts, as whole parts of a host name.
SPAM_WORDS = ["ads", "adserver", "bets", "casino", "clickbait", "payday", "pills", "poker", "porn", "spam", "viagra", "xxx"]


class Bloom:
    """A Bloom filter over 64-bit keys."""

    def __init__(self, keys: np.ndarray, level: int):
        self.size, self.level = max(64, len(keys) * BITS_PER_KEY), level
        self.bits = np.zeros(-(-self.size // 8), np.uint8)
        for at in self._places(keys):
            np.bitwise_or.at(self.bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))

    def _places(self, keys: np.ndarray):
        step = mix(keys.view(np.uint64) + np.uint64(2 * self.level + 1))
        for k in range(PROBES):
            yield (mix(step + np.uint64(k)) % np.uint64(self.size)).astype(np.int64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for at in self._places(keys):
            found &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return found


@dataclass
class Cascade:
    """Exact membership for all keys that it was built over."""

    levels: list[Bloom]

    def has(self, keys: np.ndarray) -> np.ndarray:
        listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for level in self.levels:
            inside = level.has(keys[open_])
            open_ = open_[inside]
            listed[open_] = ~listed[open_]
        return listed


def finish(first: Bloom, listed: np.ndarray, mistakes: np.ndarray) -> Cascade:
    """Add levels until neither the listed keys nor the mistaken ones are misjudged."""
    levels, now, other = [first], mistakes, listed
    while len(now):
        levels.append(Bloom(now, len(levels)))
        now, other = other[levels[-1].has(other)], now
    return Cascade(levels)


def build_cascades(universe: DataFrame, lists: list[np.ndarray]) -> list[Cascade]:
    """One cascade for each list of keys, exact for all keys of `universe` (a column `key`).

    Only keys that some first filter lets through leave the executors: those
    listed, and about one in 100,000 of the others.
    """
    first = [Bloom(keys, 0) for keys in lists]
    sent = universe.sparkSession.sparkContext.broadcast(first)

    @F.pandas_udf("boolean")
    def passes_any(keys: pd.Series) -> pd.Series:
        return pd.Series(np.any([level.has(keys.to_numpy()) for level in sent.value], axis=0))

    passed = universe.select("key").filter(passes_any("key")).distinct().toArrow()["key"].to_numpy()
    return [finish(level, keys, np.setdiff1d(passed[level.has(passed)], keys)) for level, keys in zip(first, lists, strict=True)]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty for null and where `://` is missing."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.coalesce(F.regexp_extract(url, whole, 1), F.lit("")), UPPER, LOWER), F.coalesce(F.regexp_extract(url, whole, 2), F.lit(""))


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that could fit a url, longest first: its host or a parent domain, with a start of its path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.array_compact(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)))
    both = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    return F.transform(F.array_sort(F.transform(F.array_distinct(both), lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k")))), lambda x: x["k"])


def judge_urls(pages: DataFrame, allow: list[tuple[str, str]], block: list[tuple[str, str]], blocked_hosts: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per row of `pages`: its id, host, path, the longest rule that fits, and the verdict.

    Rules are (host, path) pairs.  One fits its host and all subdomains if the
    url's path starts with the rule's; an equal rule in both lists allows.
    Where none fits, hosts listed in `blocked_hosts` (column host) are blocked
    and all others allowed.  A null or broken url has an empty host and path.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url))
    lengths = sorted({len(p) for _, p in [*allow, *block]})
    keyed = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path")).withColumn("rules", rule_keys(F.col("host"), F.col("path"), lengths))
    keyed = keyed.withColumn("keys", F.concat(F.transform("rules", lambda k: F.xxhash64(k)), F.array(F.xxhash64(F.concat(F.lit("//"), "host")))))
    listed = [spark.createDataFrame([(h + p,) for h, p in rules] or [("",)], "rule string").select(F.xxhash64("rule").alias("key")) for rules in (allow, block)]
    listed.append(blocked_hosts.select(F.xxhash64(F.concat(F.lit("//"), "host")).alias("key")).distinct())
    cascades = spark.sparkContext.broadcast(build_cascades(keyed.select(F.explode("keys").alias("key")), [x.toArrow()["key"].to_numpy() for x in listed]))

    @F.pandas_udf("struct<rule int, allowed boolean>")
    def judge(keys: pd.Series) -> pd.DataFrame:
        """The position (from 1) of the first listed rule, 0 for none, and the verdict."""
        counts = keys.str.len().to_numpy().astype(np.int64)
        flat = np.concatenate([np.zeros(0, np.int64), *keys])
        allowed, blocked, spam = (c.has(flat.astype(np.int64)) for c in cascades.value)
        ends = np.cumsum(counts)
        hits = np.append(np.flatnonzero(allowed | blocked), len(flat))
        first = hits[np.searchsorted(hits, ends - counts)]
        by_rule = first < ends
        first = np.minimum(first, len(flat) - 1)
        return pd.DataFrame({"rule": np.where(by_rule, first - (ends - counts) + 1, 0).astype(np.int32), "allowed": np.where(by_rule, allowed[first], ~spam[ends - 1])})

    judged = keyed.withColumn("found", judge("keys"))
    rule = F.when(F.col("found.rule") > 0, F.get("rules", F.col("found.rule") - 1))
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.when(F.col("found.allowed"), "allow").otherwise("block").alias("verdict"))


def spam_hosts(pages: DataFrame, url: str = "url") -> DataFrame:
    """The corpus's hosts with a part of their name among SPAM_WORDS."""
    host = url_parts(F.col(url))[0]
    return pages.select(host.alias("host")).filter(F.col("host").rlike(rf"(^|[.-])({'|'.join(SPAM_WORDS)})([.-]|$)")).distinct()


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url by a few host and path rules, and by the list of spam hosts."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    allow = [("com", "/"), ("www.example.com", "/en/")]
    block = [("example.com", "/en/"), ("net", "/es/"), ("net", "/fr/")]
    return judge_urls(pages, allow, block, spam_hosts(pages))
