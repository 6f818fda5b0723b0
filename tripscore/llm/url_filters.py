"""Judging URLs by many pattern rules, of which each URL meets only a few.

A rule's pattern holds whole tokens (runs of letters and digits) that every matching URL must have.
Each rule is indexed by the one of them that the fewest URLs have. A URL's own tokens fetch the rules
that could match, and only those run their regular expression.

Patterns are matched anywhere in a URL's host and path, with capitals told apart in the path.
``||`` at the start stands for the start of the host or of a parent domain, ``*`` for any text and
``^`` for a separator or the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripscore.session import materialize

#: Pages that hold no text worth keeping: sign-in, shopping, searches, feeds and downloads.
SERVICE_PAGES = ("/login^", "/signin^", "/signup^", "/register^", "/logout^", "/account^", "/cart^", "/checkout^",
                 "/basket^", "/wishlist^", "/search^", "/feed^", "/rss^", "/wp-admin^", "/wp-login.php^", "/cgi-bin/",
                 "/print^", ".zip^", ".exe^", ".apk^", ".jpg^", ".png^", ".gif^", ".mp4^", ".css^", ".js^")
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _SMALL)


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to a slash, question mark, hash or the end, with
    capitals A-Z made small; empty if the URL is null or has no ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty as ``host_of`` is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _url_tokens(address: Column) -> Column:
    """The distinct tokens of an address. All have the empty one, by which rules without a whole
    token are indexed."""
    return F.array_union(F.split(_lower(address), "[^a-z0-9]+"), F.array(F.lit("")))


def _rule_tokens(pattern: Column) -> Column:
    """The tokens that a pattern holds whole: what stands on either side can't lengthen them."""
    start = F.regexp_replace(pattern, r"^\|\|", "/")
    tokens = F.array_distinct(F.regexp_extract_all(_lower(start), F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0))
    return F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit("")))


def _expression(pattern: Column) -> Column:
    """The regular expression of a pattern."""
    escaped = F.regexp_replace(pattern, r"([\\\[\](){}.+?$|])", r"\\$1")
    for sign, meaning in ((r"\*", ".*"), (r"\^", r"(?:[^A-Za-z0-9_.%-]|\$)"), (r"^\\\|\\\|", r"^(?:[^/]*\\.)?")):
        escaped = F.regexp_replace(escaped, sign, meaning)
    return F.concat(F.lit("(?s)"), escaped)


def _index(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """The rules with their regular expression and the token that the fewest addresses have.

    Both tables of rules are written, so that Spark knows their size and sends them to all tasks
    only if they are small."""
    tokens = materialize(rules.withColumn("token", F.explode(_rule_tokens(F.col("pattern")))), "url-rules")
    counts = (addresses.select(F.explode(_url_tokens(F.col("address"))).alias("token"))
              .join(tokens.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls")))
    rarest = F.struct(F.coalesce("urls", F.lit(0)), "token")
    return materialize(tokens.join(counts, "token", "left").groupBy("pattern", "action", "priority")
                       .agg(F.min_by("token", rarest).alias("token"))
                       .withColumn("expression", _expression(F.col("pattern"))), "url-rules")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, and the pattern, action and priority of the rule that decides each of
    ``pages`` (page_id, url); null where none matches.

    ``rules`` has pattern, action and priority. Of several matching rules the highest priority
    decides, then the longest pattern, then the last by text. Rules with a null pattern match
    nothing. A URL that is null or has no ``://`` has no host and no path, and no rule matches it.
    Repeated pages stay repeated. Only the addresses that rules match are grouped, with equal
    ones combined before they are shuffled.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("address", F.concat("host", "path"))
    known = urls.select("address").where("address <> ''")
    index = _index(rules.select("pattern", "action", "priority").where("pattern is not null"), known)
    candidates = known.withColumn("token", F.explode(_url_tokens(F.col("address")))).join(index, "token")
    rank = F.struct("priority", F.length("pattern"), "pattern")
    best = (candidates.where(F.regexp("address", F.col("expression"))).groupBy("address")
            .agg(F.max_by(F.struct("pattern", "action", "priority"), rank).alias("rule")))
    return urls.join(best, "address", "left").select("page_id", "host", "path", "rule.*")
