"""URL filter: rules for hosts and paths, and for the rest a tree of path templates learned from labelled URLs.

Each host has a tree with a level for each path segment. Values that many URLs share
are branches of their own, and all others, such as numbers and titles, become one
wildcard. Branches of a node whose labelled URLs are rejected about equally often are
merged. What a URL's template says about it is the share of rejected URLs among the
labelled ones, drawn towards that of the node above as long as there are few.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.session import broadcast_if_small

# A segment value is a branch of its own from so many URLs and this share of its node's URLs on.
BRANCH_URLS = 5
BRANCH_SHARE = 0.02
# Segments beyond this many count as one.
LEVELS = 6
# Branches stay apart if their shares of rejected URLs differ by so many standard errors.
APART = 1.96
# The share of the node above counts as much as so many labelled URLs.
PRIOR_URLS = 5.0
# Templates are rejected from this smoothed share on.
REJECT = 0.8

WILDCARD = "*"


@dataclass(frozen=True)
class Rule:
    """A verdict, 'allow' or 'block', for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, lower)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; of equally long ones that with the longest host."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def path_segments(path: Column) -> Column:
    """Segments of a path, without empty ones; those from LEVELS on are joined into one."""
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    last = F.array_join(F.slice(parts, LEVELS, F.greatest(F.size(parts), F.lit(1))), "/")
    return F.when(F.size(parts) > LEVELS, F.concat(F.slice(parts, 1, LEVELS - 1), F.array(last))).otherwise(parts)


def branches(urls: DataFrame, level: int) -> DataFrame:
    """(host, template, segment, branch): the values that are branches at one level of all trees.

    Counting by value comes before anything else, so a host with a large share of all
    URLs is spread over the tasks. A node has at most 1 / BRANCH_SHARE branches.
    """
    node = ["host", "template"]
    values = urls.where(F.size("segments") > level).groupBy(*node, F.get("segments", F.lit(level)).alias("segment"))
    values = values.agg(F.sum("urls").alias("urls"), F.sum("labelled").alias("labelled"), F.sum("rejected").alias("rejected"))
    values = values.checkpoint()
    totals = values.groupBy(*node).agg(F.sum("urls").alias("all"))
    own = values.where(F.col("urls") >= BRANCH_URLS).join(totals, node).where(F.col("urls") >= BRANCH_SHARE * F.col("all"))
    # Branches in order of their share of rejected URLs; unlabelled ones, which give no reason to merge, come last.
    rate = F.try_divide("rejected", "labelled")
    order = Window.partitionBy(*node).orderBy(rate.asc_nulls_last(), "segment")
    labelled, rejected = F.lag("labelled").over(order), F.lag("rejected").over(order)
    pooled = F.try_divide(F.col("rejected") + rejected, F.col("labelled") + labelled)
    # One URL more on either side keeps the error above zero.
    error = F.sqrt((pooled * (1 - pooled) + 1 / (F.col("labelled") + labelled)) * (1 / F.col("labelled") + 1 / labelled))
    alike = F.when((F.col("labelled") > 0) & (labelled > 0), rate - F.try_divide(rejected, labelled) <= APART * error)
    part = own.withColumn("new", F.when(F.coalesce(alike, F.lit(False)), 0).otherwise(1))
    part = part.withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = F.array_join(F.sort_array(F.collect_set("segment").over(Window.partitionBy(*node, "part"))), "|")
    return part.select(*node, "segment", merged.alias("branch"))


def with_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (host, segments, urls, labelled, rejected) with their ``template``: an array of branches and wildcards."""
    urls = urls.withColumn("template", F.array().cast("array<string>"))
    for level in range(urls.agg(F.max(F.size("segments"))).first()[0] or 0):
        chosen = broadcast_if_small(branches(urls, level))
        segment = F.get("segments", F.lit(level))
        joined = urls.withColumn("segment", segment).join(chosen, ["host", "template", "segment"], "left")
        following = F.concat("template", F.array(F.coalesce("branch", F.lit(WILDCARD))))
        urls = joined.withColumn("template", F.when(F.size("segments") > level, following).otherwise(F.col("template")))
        urls = urls.drop("segment", "branch").checkpoint()
    return urls


def template_purity(urls: DataFrame) -> DataFrame:
    """(host, template, purity): the smoothed share of rejected URLs among the labelled ones of each template."""
    leaves = urls.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("rejected").alias("rejected"))
    leaves = leaves.checkpoint()
    overall = leaves.agg(F.coalesce(F.try_divide(F.sum("rejected"), F.sum("labelled")), F.lit(0.0))).first()[0]
    # Each template counts for every node above it, the host's root included.
    nodes = leaves.select(
        "host", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("depth"), "template", "labelled", "rejected"
    )
    nodes = nodes.groupBy("host", F.slice("template", F.lit(1), F.col("depth")).alias("node")).agg(
        F.sum("labelled").alias("labelled"), F.sum("rejected").alias("rejected")
    )
    above = leaves.select("host", "template", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("depth"))
    above = above.withColumn("node", F.slice("template", F.lit(1), F.col("depth"))).join(nodes, ["host", "node"])
    path = F.array_sort(F.collect_list(F.struct("depth", "labelled", "rejected")))
    purity = F.aggregate(
        "path", F.lit(float(overall)), lambda share, n: (n["rejected"] + PRIOR_URLS * share) / (n["labelled"] + PRIOR_URLS)
    )
    return above.groupBy("host", "template").agg(path.alias("path")).select("host", "template", purity.alias("purity"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, rejected: str | None = None) -> DataFrame:
    """``pages`` (url and any other columns) with host, path, rule, template, purity and verdict.

    ``rejected`` names a boolean column with labels, null where there is none. Without
    it, the URLs that a rule decides are the labelled ones. A rule's verdict stands;
    other URLs are blocked if the purity of their template reaches REJECT. A URL that
    is null or has no ``://`` has an empty host and path and is judged like any other.
    Without labels, all URLs that no rule blocks are allowed. Repeated rows all stay and
    count as often as they come. Columns with the names of the results are replaced.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    decided = deciding_rule(F.col("host"), F.col("path"), rules)
    label = F.col("page")[rejected] if rejected else decided["verdict"] == "block"
    counted = judged.groupBy("host", "path").agg(
        F.count("*").alias("urls"), F.count(label).alias("labelled"), F.count_if(F.coalesce(label, F.lit(False))).alias("rejected")
    )
    counted = with_templates(counted.withColumn("segments", path_segments(F.col("path"))).checkpoint())
    known = counted.select("host", "path", "template").join(broadcast_if_small(template_purity(counted)), ["host", "template"])
    learned = F.when(F.col("purity") >= REJECT, "block").otherwise("allow")
    results = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": decided["rule"],
        "template": F.concat(F.lit("/"), F.array_join("template", "/")),
        "purity": F.col("purity"),
        "verdict": F.coalesce(decided["verdict"], learned),
    }
    kept = [F.col("page")[name].alias(name) for name in pages.columns if name not in results]
    return judged.join(known, ["host", "path"]).select(*kept, *(value.alias(name) for name, value in results.items()))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL with the rule that decides it, if any, and the verdict."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
