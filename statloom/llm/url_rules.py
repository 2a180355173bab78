"""Verdicts on URLs by host and path rules, passed on to aliases.

A URL that no rule fits takes the verdict of the pages it is equivalent to:
those it redirects to, names as canonical or differs from only in form.
Connected components over these links find them. An explicit allow in a
component goes before any block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that don't change a page.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    return F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))


def host(url: Column) -> Column:
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def normal_form(url: Column) -> Column:
    """One spelling for addresses that serve the same page: without scheme, ``www.`` or ``m.``, tracking
    parameters, fragment, ``.html`` and closing slashes. A URL without ``://`` stands for itself."""
    query = F.regexp_replace(F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1), rf"(?:^|&){TRACKING}", "")
    plain = F.concat(F.regexp_replace(host(url), r"^(?:www|m)\.", ""),
                     F.regexp_replace(path(url), r"(?:\.html?|/(?:index\.html?)?)$", ""), F.lit("?"), F.regexp_replace(query, "^&", ""))
    return F.when(F.instr(url, "://") > 0, plain).otherwise(url)


def resolve(target: Column, page: Column) -> Column:
    """The address that a link on a page leads to. Null for links to no page, like ``mailto:``, and for relative
    ones on a page without ``://``."""
    name = F.regexp_extract(target, r"^[^?#]*", 0)
    tail = F.substring(target, F.length(name) + 1, F.length(target))
    folder = F.regexp_extract(path(page), r"^.*/", 0)
    whole = F.when(name == "", path(page)).when(name.startswith("/"), name).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), name))
    step = lambda done, part: (F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                               .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    plain = F.array_join(F.aggregate(F.split(whole, "/"), F.array().cast("array<string>"), step), "/")
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (F.instr(page, "://") == 0), F.lit(None))
            .when(target.startswith("//"), F.concat(F.regexp_extract(page, "^[^:]*:", 0), target))
            .when(target.startswith("#"), page)
            .otherwise(F.concat(F.regexp_extract(page, r"^.*?://[^/?#]*", 0), plain, tail)))


def judge(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url", html_col: str | None = "html",
          default: str = "allow") -> DataFrame:
    """``row`` (the whole input row), ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    ``rules`` are pairs of verdict (``allow`` or ``block``) and a host with a
    path, like ``example.com/en/``; a policy of some hundred rules is meant,
    which becomes part of the expression. A rule fits its host and all hosts
    below it where the URL's path begins with the rule's; the longest wins, of
    equally long ones an allow. Without a rule, ``verdict`` is that of the
    aliases, or ``default``. Null URLs have no host, path, rule or alias.
    """
    p = pages.select(F.struct("*").alias("row"), F.col(f"`{url_col}`").alias("url"),
                     (F.col(f"`{html_col}`") if html_col else F.lit(None).cast("string")).alias("html"))
    p = p.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    found = F.lit(None).cast("string")
    verdicts = F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        name, slash, rest = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)
        found, verdicts = F.when(fits, F.lit(rule)).otherwise(found), F.when(fits, F.lit(action)).otherwise(verdicts)
    p = p.withColumn("rule", found).withColumn("own", verdicts).withColumn("page", F.sha2(normal_form(F.col("url")), 256))
    target = lambda pattern: F.sha2(normal_form(resolve(F.nullif(F.regexp_extract("html", pattern, 1), F.lit("")), F.col("url"))), 256)
    links = (p.where(F.col("html").rlike("(?i)canonical|http-equiv"))
             .select("page", F.explode(F.array(target(_CANONICAL), target(_REFRESH))).alias("other")).dropna())
    groups = connected_components(links)
    told = (p.where("own is not null and page is not null").groupBy("page").agg(F.max(F.col("own") == "allow").alias("allowed"))
            .join(groups, F.col("page") == F.col("node"), "left")
            .groupBy(F.coalesce("root", "page").alias("group")).agg(F.max("allowed").alias("allowed")))
    p = (p.drop("html", "url").join(groups, F.col("page") == F.col("node"), "left").withColumn("of", F.coalesce("root", "page"))
         .join(told, F.col("of") == F.col("group"), "left"))
    passed_on = F.when(F.col("allowed"), "allow").when(~F.col("allowed"), "block")
    return p.select("row", "host", "path", "rule", F.coalesce("own", passed_on, F.lit(default)).alias("verdict"))
