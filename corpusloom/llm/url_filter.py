"""URL filtering by rules, and by a tree of path templates where no rule fits.

URLs that a rule decides are the labelled examples. Each host has a tree of
path templates, in which segments that vary freely are wildcards. A branch
whose share of blocked examples does not differ significantly from its
parent's is merged into it; the others keep their own, smoothed share.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm.common import stored, unused
from corpusloom.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and paths with a prefix."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

#: Segments of a template; deeper ones are one further wildcard.
DEPTH = 4

#: A position is variable if it has more different segments than this, and more than this share of its URLs.
MAX_BRANCHES, VARIABLE_SHARE = 30, 0.5

#: A segment with this many examples, over all hosts, is a branch of its own even there.
MIN_EXAMPLES = 5

#: Standard errors by which a branch must differ from its parent to stay apart,
#: examples that a parent's share counts as, and the share from which URLs are blocked.
SEPARATION, SMOOTHING, BLOCK_SHARE = 2.0, 5.0, 0.5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null for none."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _template_tree(urls: DataFrame) -> DataFrame:
    """``(host, shape, template, share)`` for each distinct shape of the URLs' paths."""
    blocked, labelled = F.sum((F.col("known") == "block").cast("long")), F.count("known")
    tree = stored(urls.groupBy("host", "shape").agg(blocked.alias("blocked"), labelled.alias("labelled"), F.count("*").alias("urls")))
    tree = tree.withColumn("template", F.lit(""))
    for depth in range(DEPTH):
        tree = tree.withColumn("segment", F.get("shape", F.lit(depth)))
        segments = tree.filter("segment is not null").groupBy("host", "template", "segment")
        segments = segments.agg(F.sum("urls").alias("seen"), F.sum("labelled").alias("examples"))
        many = (F.count("*") > MAX_BRANCHES) & (F.count("*") > VARIABLE_SHARE * F.sum("seen"))
        variable = segments.groupBy("host", "template").agg(many.alias("variable")).filter("variable")
        known = segments.groupBy("template", "segment").agg((F.sum("examples") >= MIN_EXAMPLES).alias("known")).filter("known")
        named = F.when(F.col("variable") & F.col("known").isNull(), "*").otherwise(F.col("segment"))
        below = F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), named))
        tree = tree.join(variable, ["host", "template"], "left").join(known, ["template", "segment"], "left")
        # Each level reads the one above several times, so it is stored.
        tree = stored(tree.withColumn("template", below).drop("segment", "variable", "known"))

    # A template's share over all hosts stands in where its own host has no examples.
    total = tree.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n")).first()
    overall = ((total.b or 0) + 0.5) / ((total.n or 0) + 1)
    everywhere = tree.groupBy("template").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
    everywhere = everywhere.select("template", ((F.col("b") + SMOOTHING * overall) / (F.col("n") + SMOOTHING)).alias("share"))
    tree = tree.join(everywhere, "template")
    for depth in range(DEPTH + 1):
        tree = tree.withColumn("branch", F.substring_index("template", "/", depth + 1))
        examples = tree.groupBy("host", "branch").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
        tree = tree.join(examples, ["host", "branch"])
        own, parent = F.try_divide("b", "n"), F.col("share")
        error = F.sqrt(parent * (1 - parent) / F.greatest("n", F.lit(1)))
        apart = (F.col("n") > 0) & (F.abs(own - parent) > SEPARATION * error)
        smoothed = (F.col("b") + SMOOTHING * parent) / (F.col("n") + SMOOTHING)
        tree = stored(tree.withColumn("share", F.when(apart, smoothed).otherwise(parent)).drop("branch", "b", "n"))
    return tree.select("host", "shape", "template", "share")


def judge_urls(df: DataFrame, url: str = "url", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``block_share`` to ``df``.

    Columns of these names are replaced. The longest rule that fits decides;
    other URLs are blocked if the smoothed share of blocked examples under
    their template is ``BLOCK_SHARE`` or more. Null URLs and those without
    ``://`` have an empty host and path and are judged like others.
    """
    host, path = split_url(F.col(url))
    found, shape, h = unused(df, "found"), unused(df, "shape"), unused(df, "own_host")
    out = df.withColumns({"host": host, "path": path})
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    general = F.transform(parts, lambda x: F.when(x.rlike("[0-9]"), "*").otherwise(x))
    general = F.when(F.size(general) > DEPTH, F.concat(F.slice(general, 1, DEPTH - 1), F.array(F.lit("*")))).otherwise(general)
    out = out.withColumns({found: _rule_of(F.col("host"), F.col("path"), rules), shape: general})
    out = out.withColumns({"rule": F.col(found)["rule"], "verdict": F.col(found)["verdict"]}).drop(found)
    tree = _template_tree(out.select("host", F.col(shape).alias("shape"), F.col("verdict").alias("known")))
    tree = tree.select(F.col("host").alias(h), F.col("shape").alias(shape + "_of"), F.struct("template", "share").alias(found))
    out = out.drop("template", "block_share").join(tree, (F.col("host") == F.col(h)) & (F.col(shape) == F.col(shape + "_of")), "left")
    share = F.col(found)["share"]
    judged = F.when(share >= BLOCK_SHARE, "block").otherwise("allow")
    out = out.withColumns({"verdict": F.coalesce("verdict", judged), "template": F.col(found)["template"], "block_share": share})
    return out.drop(h, shape, shape + "_of", found)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and why."""
    pages = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
    return pages.select("page_id", "host", "path", "rule", "verdict", "template", "block_share")
