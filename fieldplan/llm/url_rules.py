"""Allow and block rules for URLs, found through their rarest literal token.

Running every rule's regular expression on every URL does not scale with the
rule list.  Each rule therefore names tokens that any matching URL must hold as
whole tokens.  The rule is filed under the one that is rarest in the URLs at
hand, and a URL's own tokens fetch the few rules worth trying; only those run.

Two kinds of rules share this index:

* *place* rules, a host with its subdomains and a path prefix (``example.org/es/``).
  The longest that fits decides.
* *pattern* rules, regular expressions on the whole URL.  They decide where no
  place rule fits; one that blocks wins over one that allows.

A URL that no rule matches is allowed.

Rules can also come from a file of filter lines (:func:`read_filters`).  Their
tokens are derived from the lines themselves.  A line without any whole token is
tried on every URL.

Defined results: a null URL, or one without ``://``, has an empty host and path
and is judged by the pattern rules alone; repeated rows get the same verdict.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldplan.llm.tables import read_table, store


@dataclass(frozen=True)
class UrlRule:
    """``tokens``: lower-case words that every matching URL holds, bounded by other characters or its ends.

    Without tokens, the rule is tried on every URL.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    is_place: bool = False


#: Every URL has this token.
ANY_URL = ""


def place_rule(place: str, verdict: str) -> UrlRule:
    """A rule for ``host/path``: the host, all its subdomains, and every path that starts with the given one."""
    host, _, path = place.partition("/")
    # The last piece of a path prefix may go on in the URL, so it is no whole token.
    whole = re.findall(r"[a-z0-9]+", host.lower()) + re.findall(r"[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return UrlRule(place, verdict, rf"^(?:[^/]*\.)?{re.escape(host.lower())}/{re.escape(path)}", tuple(dict.fromkeys(whole)), True)


def word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A pattern rule for a whole word anywhere in the URL."""
    return UrlRule(word, verdict, rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", tuple(re.findall(r"[a-z0-9]+", word.lower())))


PLACES = (
    place_rule("org/", "allow"),
    place_rule("example.org/es/", "block"),
    place_rule("example.org/en/1", "block"),
    place_rule("com/fr/", "allow"),
    place_rule("com/de/", "block"),
)

PATTERNS = (
    UrlRule("spam host", "block", r"(?i)://(?:[^/?#]*[.-])?spam[.-]", ("spam",)),
    UrlRule("link farm", "block", r"(?i)://(?:[^/?#]*[.-])?farm\.", ("farm",)),
    *(word_rule(w) for w in ("casino", "poker", "viagra", "porn", "xxx", "warez", "torrent")),
    UrlRule("search result", "block", r"(?i)/search/?\?(?:.*&)?q=", ("search", "q")),
    UrlRule("login page", "block", r"(?i)/login(?:[/.?#]|$)", ("login",)),
    UrlRule("sign-in page", "block", r"(?i)/signin(?:[/.?#]|$)", ("signin",)),
)


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    rows = [(r.name, r.verdict, r.pattern, list(r.tokens) or [ANY_URL], r.is_place) for r in rules]
    return spark.createDataFrame(rows, "name string, verdict string, pattern string, tokens array<string>, is_place boolean")


def read_filters(spark: SparkSession, path: str) -> DataFrame:
    """The rules of a file of filter lines, as ad blockers write them.

    ``*`` stands for any characters and ``^`` for a separator or the end.  ``|``
    ties a line to the start or end of the URL, ``||`` to its host or a parent
    domain.  Lines block; with ``@@`` before them they allow.  Blank lines and
    comments (``!``) are left out.
    """
    lines = spark.read.text(path).select(F.trim("value").alias("name")).filter("name != '' AND name NOT LIKE '!%'").distinct()
    body = F.regexp_replace("name", "^@@", "")
    parts = lines.select(
        "name",
        F.regexp_extract(body, r"^\|{0,2}", 0).alias("start"),
        F.regexp_replace(body, r"^\|{1,2}|\|$", "").alias("core"),
        F.regexp_extract(body, r"(?<=[^|])\|$", 0).alias("end"),
    )
    begin = F.when(F.col("start") == "||", r"^[^:/?#]+://(?:[^/?#]*\.)?").when(F.col("start") == "|", "^").otherwise("")
    escaped = F.regexp_replace("core", r"([^A-Za-z0-9*^])", r"\\$1")
    pattern = F.replace(F.replace(escaped, F.lit("*"), F.lit(".*")), F.lit("^"), F.lit(r"(?:[^A-Za-z0-9_.%-]|$)"))
    # Where the line may go on with letters or digits, a word is no whole token.
    open_end = lambda mark: F.when(F.col(mark) == "", "*").otherwise("|")
    bounded = F.concat(open_end("start"), F.lower("core"), open_end("end"))
    tokens = F.regexp_extract_all(bounded, F.lit(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"), F.lit(0))
    return parts.select(
        "name", F.when(F.startswith("name", F.lit("@@")), "allow").otherwise("block").alias("verdict"),
        F.concat(F.lit("(?is)"), begin, pattern, F.when(F.col("end") == "", "").otherwise("$")).alias("pattern"),
        F.when(F.size(tokens) > 0, F.array_distinct(tokens)).otherwise(F.array(F.lit(ANY_URL))).alias("tokens"), F.lit(False).alias("is_place"),
    )


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per distinct ``url``: ``url, host, path, rule, pattern_rule, verdict``."""
    distinct = store(urls.select(F.coalesce("url", F.lit("")).alias("url")).distinct(), "urls")
    parts = distinct.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    tokens = parts.select("*", F.explode(F.array_union(F.split(F.lower("url"), "[^a-z0-9]+"), F.array(F.lit(ANY_URL)))).alias("token"))

    wanted = rules.select(F.explode("tokens").alias("token")).distinct()
    seen = tokens.join(wanted, "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    filed = (
        rules.select("*", F.explode("tokens").alias("token"))
        .join(seen, "token", "left")
        .groupBy("name", "verdict", "pattern", "is_place")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("rarest"))
        .select("name", "verdict", "pattern", "is_place", F.col("rarest.token").alias("token"))
    )
    subject = F.when(F.col("is_place"), F.concat("host", "path")).otherwise(F.col("url"))
    fits = tokens.join(filed, "token").filter(F.rlike(subject, F.col("pattern")))
    best = fits.groupBy("url").agg(
        F.max(F.when(F.col("is_place"), F.struct(F.length("name"), "name", "verdict"))).alias("place"),
        F.max(F.when(~F.col("is_place"), F.struct(F.col("verdict") == "block", "name", "verdict"))).alias("pattern"),
    )
    return parts.join(best, "url", "left").select(
        "url", "host", "path",
        F.col("place.name").alias("rule"),
        F.when(F.col("place").isNull(), F.col("pattern.name")).alias("pattern_rule"),
        F.coalesce("place.verdict", "pattern.verdict", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, and the rule that says so."""
    pages = read_table(spark, data_dir, "pages").select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    judged = judge_urls(pages, rule_table(spark, PLACES + PATTERNS))
    return pages.join(judged, "url").select("page_id", "host", "path", "rule", "verdict", "pattern_rule")
