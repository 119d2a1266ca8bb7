"""Judging web addresses by written rules and, where none fits, by the reputation of their host.

A host's share of bad pages is estimated from labelled pages. Hosts with few of them borrow from their registered
domain, domains from their suffix and suffixes from all pages, each through a beta-binomial prior whose strength
is estimated from how much the members of one parent differ.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from riskdesk.llm.common import checkpoint
from riskdesk.llm.exact_dedup import normalized_digest

#: Suffixes of more than one label under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
                 "co.kr", "co.in", "com.br", "com.mx", "com.ar", "com.tr", "com.cn", "com.tw", "com.hk", "com.sg", "co.za")
#: A host is blocked when its share of bad pages is at least this high, with this many standard deviations to spare.
BAD_SHARE, DEVIATIONS = 0.5, 1.645
#: Weakest and strongest prior, in labelled pages.
PRIOR_RANGE = (1.0, 10_000.0)
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "'", "&#39;": "'", "&nbsp;": "", "&amp;": "&"}


@dataclass(frozen=True)
class Rule:
    """Covers a host, its subdomains, and the paths that start with the given one."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both are empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    part = lambda group: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def ruling(rules: Iterable[Rule], host: Column, path: Column) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null if none does."""
    longest_last = sorted(rules, key=lambda r: (len(r.name), r.name))
    named = lambda r: F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))
    return reduce(lambda other, r: F.when(r.fits(host, path), named(r)).otherwise(other), longest_last,
                  F.lit(None).cast("struct<rule:string,verdict:string>"))


def parents(host: Column) -> tuple[Column, Column]:
    """The registered domain and the suffix of a host. A numeric address is its own domain and suffix."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    labels = F.split(name, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    long = last(2).isin(*LONG_SUFFIXES)
    numeric = name.rlike(r"^[\d.]+$|^\[")
    return (F.when(numeric, name).when(long, last(3)).otherwise(last(2)),
            F.when(numeric, name).when(long, last(2)).otherwise(last(1)))


def page_labels(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled pages per host: (host, n, bad).

    A page has the label of the document that was extracted from it: the one whose text equals the page's article,
    tags and white space aside. Low quality and toxicity are bad. Pages are counted by text and host before they
    meet the labels, so a text that very many pages share is one row for each host.
    """
    article = F.substring_index(F.substring_index("html", "</h1>", -1), "</article>", 1)
    plain = reduce(lambda text, e: F.replace(text, F.lit(e[0]), F.lit(e[1])), ENTITIES.items(), F.regexp_replace(article, "<[^>]*>", ""))
    shown = pages.select(split_url(F.col("url"))[0].alias("host"), normalized_digest(plain).alias("digest"))
    shown = shown.where("host != '' and digest is not null").groupBy("digest", "host").agg(F.count(F.lit(1)).alias("n"))
    judged = labels.groupBy("doc_id").agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("long")).alias("bad"))
    texts = docs.where("text is not null").select("doc_id", normalized_digest(F.col("text")).alias("digest"))
    known = texts.join(judged.where("bad is not null"), "doc_id").groupBy("digest").agg(F.max("bad").alias("bad"))
    return shown.join(known, "digest").groupBy("host").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("bad")).alias("bad"))


def _strength(members: DataFrame) -> float:
    """How many labelled pages a parent's share is worth to its members (n, bad, mean), by the method of moments."""
    noise = F.col("n") * F.col("mean") * (1 - F.col("mean"))
    spread, room = members.agg(F.sum((F.col("bad") - F.col("n") * F.col("mean")) ** 2 - noise), F.sum((F.col("n") - 1) * noise)).first()
    likeness = (spread or 0.0) / room if room else 0.0
    return min(max(1 / likeness - 1, PRIOR_RANGE[0]), PRIOR_RANGE[1]) if likeness > 0 else PRIOR_RANGE[1]


def host_reputation(labelled: DataFrame, hosts: DataFrame) -> DataFrame:
    """(host, bad_share, bad_share_low) for every given host, labelled or not.

    labelled has columns host, n and bad: labelled pages and the bad ones among them. bad_share is the posterior
    mean, bad_share_low its lower bound.
    """
    domain, suffix = parents(F.col("host"))
    counted = checkpoint(hosts.select("host").distinct().join(labelled, "host", "left").na.fill(0, ["n", "bad"])
                         .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad"))
    bad, n = counted.agg(F.sum("bad"), F.sum("n")).first()
    prior = counted.select("suffix").distinct().withColumn("mean", F.lit(((bad or 0) + 1) / ((n or 0) + 2)))
    for level, below in (("suffix", "domain"), ("domain", "host"), ("host", None)):
        members = counted.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(prior, level)
        strength = _strength(members)
        alpha, total = F.col("bad") + strength * F.col("mean"), F.col("n") + strength
        if below:
            prior = counted.select(level, below).distinct().join(members.select(level, (alpha / total).alias("mean")), level).drop(level)
            continue
        share = alpha / total
        return members.select("host", share.alias("bad_share"),
                              F.greatest(share - DEVIATIONS * F.sqrt(share * (1 - share) / (total + 1)), F.lit(0.0)).alias("bad_share_low"))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], labelled: DataFrame) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, and the host's bad_share and bad_share_low.

    The longest rule that fits decides. Other pages are blocked when their host's bad_share_low reaches BAD_SHARE.
    Pages without a host are allowed and have no shares. Without any labelled page no host is blocked. Repeated rows
    are judged alike and null ids stay. An empty table gives no rows. Columns other than page_id and url are ignored.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = host_reputation(labelled, split.where("host != ''"))
    ruled = ruling(rules, F.col("host"), F.col("path"))
    by_host = F.when(F.col("bad_share_low") >= BAD_SHARE, "block").otherwise("allow")
    return (split.withColumn("ruled", ruled).join(known, "host", "left")
            .select("page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", by_host).alias("verdict"), "bad_share", "bad_share_low"))
