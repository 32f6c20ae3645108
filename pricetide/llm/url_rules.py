"""Allow and block verdicts for URLs: prefix rules first, mined token combinations for the rest."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricetide.llm.arrow import read_texts, staged

#: (verdict, host, path prefix).  A rule fits its host with all subdomains; the longest fitting rule wins.
PREFIX_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Share of the labelled URLs that a token combination must block, and their least number in small tables.
MIN_SUPPORT = 0.002
MIN_PAGES = 5
#: Share of the URLs with a combination that must be blocked.
MIN_CONFIDENCE = 0.9

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def prefix_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Verdict and text of the longest rule that fits, or null."""
    fitting = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                      F.struct(F.lit(verdict).alias("verdict"), F.lit(h + p).alias("rule")))
               for verdict, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
    return F.coalesce(*fitting)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of a host and a path; numbers carry no meaning of their own and are left out."""
    def words(text: Column, mark: str) -> Column:
        return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != ""),
                           lambda w: F.concat(F.lit(mark), w))

    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               min_pages: int = MIN_PAGES) -> DataFrame:
    """Token combinations that imply a block: (rule, items, confidence, support).

    ``labelled`` has ``tokens`` and ``verdict``.  Each item of a rule is a list of
    tokens that only ever occur together, of which any one will do; so a long
    path counts as one item and not as all the subsets of its words.  Tokens that
    imply a block alone are rules at once.  Only the others that reach the support
    are combined, since a combination with a rule inside it adds nothing.
    """
    sets = staged(labelled.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if(F.col("verdict") == "block").alias("blocked")))
    total = sets.agg(F.sum("n")).first()[0] or 0
    least = max(math.ceil(min_support * total), min_pages)
    # Tokens of the same sets have the same exclusive-or of the sets' hashes.
    where = [F.bit_xor(F.xxhash64("tokens", F.lit(k))).alias(f"where_{k}") for k in (0, 1)]
    items = staged(sets.select("*", F.explode("tokens").alias("token"))
                   .groupBy("token").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"), *where)
                   .where(F.col("blocked") >= least).groupBy("n", "blocked", "where_0", "where_1")
                   .agg(F.array_sort(F.collect_set("token")).alias("item"))
                   .select("item", "blocked", (F.col("blocked") / F.col("n")).alias("confidence")))
    alone = items.where(F.col("confidence") >= min_confidence).select(
        F.col("item")[0].alias("rule"), F.array("item").alias("items"), "confidence", (F.col("blocked") / total).alias("support"))

    names = items.where(F.col("confidence") < min_confidence).select(F.col("item")[0].alias("name"), "item")
    named = (sets.select("tokens", F.explode("tokens").alias("token"))
             .join(names.select("name", F.explode("item").alias("token")), "token")
             .groupBy("tokens").agg(F.collect_set("name").alias("names")))
    baskets = staged(labelled.join(named, "tokens").select(
        F.concat("names", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items")))
    n = baskets.count()
    if not n:
        return alone
    # Half a page less than the least number, so that rounding can't ask for one more.
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / n), minConfidence=min_confidence).fit(baskets)
    found = staged(model.associationRules.where(F.col("consequent") == F.array(F.lit("verdict:block")))
                   .select(F.concat_ws(" ", F.array_sort("antecedent")).alias("rule"), F.col("antecedent").alias("names"),
                           "confidence", (F.col("support") * n / total).alias("support")))
    part = found.select(F.explode("names").alias("name"), F.col("rule").alias("part"), F.size("names").alias("n"))
    whole = found.select(F.explode("names").alias("name"), "rule", F.size("names").alias("size"))
    implied = (whole.join(part, "name").where("n < size").groupBy("rule", "part", "n").agg(F.count("*").alias("same"))
               .where("same = n").select("rule").distinct())
    combined = (found.join(implied, "rule", "left_anti").select("rule", "confidence", "support", F.explode("names").alias("name"))
                .join(names, "name").groupBy("rule", "confidence", "support").agg(F.collect_list("item").alias("items")))
    return alone.unionByName(combined)


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, matched) of token sets that hold a token of every item of at least one rule.

    Rules are indexed by token; of several that match, the first by name is given.
    """
    index = (rules.select("rule", F.size("items").alias("size"), F.posexplode("items").alias("place", "item"))
             .select("rule", "size", "place", F.explode("item").alias("token")))
    return (urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
            .join(index, "token").groupBy("tokens", "rule", "size").agg(F.size(F.collect_set("place")).alias("found"))
            .where("found = size").groupBy("tokens").agg(F.min("rule").alias("matched")))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: list[tuple[str, str, str]] | None = None, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Host, path, prefix rule and verdict of every URL, with the mined rule that matched.

    URLs that a prefix rule decides are the labelled ones from which token
    combinations are mined; the rest is blocked when a mined combination matches
    and allowed otherwise.  One row per input row.  A null URL, or one without
    ``://``, has an empty host and path and is allowed.  Of prefix rules of the same
    length the allowing one wins.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    parts = pages.select(id_col, host.alias("host"), path.alias("path"))
    judged = parts.select("*", prefix_rule(F.col("host"), F.col("path"), rules or PREFIX_RULES).alias("fixed"),
                          url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    mined = mine_rules(judged.where("fixed is not null").select("tokens", "fixed.verdict"),
                       min_support, min_confidence, min_pages)
    matched = matching_rules(judged.where("fixed is null"), mined)
    return (judged.join(matched, "tokens", "left")
            .select(id_col, "host", "path", "fixed.rule",
                    F.coalesce("fixed.verdict", F.when(F.col("matched").isNotNull(), "block"), F.lit("allow"))
                    .alias("verdict"),
                    F.when(F.col("fixed").isNull(), F.col("matched")).alias("mined_rule")))


def url_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read_texts(spark, tables_dir, "pages"))
