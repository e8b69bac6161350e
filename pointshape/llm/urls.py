"""Judge web addresses by host and path rules, and by templates learned from the judged ones.

Rules name a host and the start of a path; the longest that fits an address decides.  All
other addresses are judged by a tree of path templates.  In a host's tree the parts of paths that vary
from address to address become wildcards.  Neighbouring branches with similar shares of bad
addresses among their labelled ones are merged, and these shares are smoothed towards a prior.
A template is rejected if its share reaches one half.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointshape.llm.shared import stored

#: Host, start of the path, verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none fits."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = lambda name, start: ((host == name) | host.endswith("." + name)) & path.startswith(start)
    return F.coalesce(
        *(
            F.when(fits(name, start), F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for name, start, verdict in ordered
        )
    )


def parts_of(path: Column) -> Column:
    """The parts between a path's slashes; those with digits and very long ones become ``*``."""
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.transform(parts, lambda x: F.when(x.rlike("[0-9]") | (F.length(x) > 40), "*").otherwise(x))


def path_templates(shapes: DataFrame, weight: int = 8) -> DataFrame:
    """Add ``template``: the parts of each distinct path, with ``*`` wherever its host's paths vary.

    ``shapes`` has one row per ``host`` and ``parts``, with the number ``n`` of its addresses.  The tree
    grows from the host, level by level.  The next part varies at a branch if another address would
    probably bring a new one: if the parts seen once make up half of all addresses, ``weight`` more
    included.  That takes ``weight`` different paths, so branches with fewer are complete.
    """
    grown = shapes.withColumns({"template": F.slice("parts", 1, 0), "open": F.size("parts") > 0})
    complete, level = [grown.where(~F.col("open")).drop("open")], 0
    grown = stored(grown.where("open"), "url_tree")
    while not grown.isEmpty():
        branch, part = ["host", "template"], F.get("parts", F.lit(level))
        values = grown.groupBy(*branch, part.alias("part")).agg(F.sum("n").alias("n"), F.count("*").alias("paths"))
        branches = values.groupBy(branch).agg(
            (2 * F.count_if(F.col("n") == 1) >= F.sum("n") + weight).alias("varies"), (F.sum("paths") >= weight).alias("large")
        )
        following = F.slice("parts", level + 1, F.when(F.col("large"), 1).otherwise(F.size("parts")))
        grown = grown.join(branches, branch).select(
            *shapes.columns,
            F.concat("template", F.when(F.col("varies"), F.array(F.lit("*"))).otherwise(following)).alias("template"),
            (F.col("large") & (F.size("parts") > level + 1)).alias("open"),
        )
        grown = stored(grown, "url_tree")
        complete.append(grown.where(~F.col("open")).drop("open"))
        grown, level = grown.where("open"), level + 1
    return reduce(DataFrame.unionByName, complete)


def template_shares(templates: DataFrame, prior: float = 0.25, weight: float = 4.0, z: float = 1.0) -> DataFrame:
    """Each template's smoothed share of bad addresses: ``host``, ``template`` and ``share``.

    ``templates`` has their ``labelled`` and ``n_bad`` addresses.  Branches are neighbours if their templates
    differ in the last fixed part only.  In order of their shares, neighbours within ``z`` standard errors
    of each other are merged.  ``prior`` is the share of a template without labelled addresses, and
    counts for ``weight`` addresses elsewhere.
    """
    known = templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("n_bad").alias("n_bad"))
    last = F.size("template") - F.array_position(F.reverse(F.transform("template", lambda x: x != "*")), True)
    known = known.withColumn("last", last).withColumn(
        "siblings", F.transform("template", lambda x, i: F.when(i == F.col("last"), "").otherwise(x))
    )
    # Branches with equal counts are merged in any case, so only different counts are put in order.
    alike = ["host", "siblings", "labelled", "n_bad"]
    counts = known.where("labelled > 0").groupBy(alike).agg(F.count("*").alias("branches"))
    n, bad = F.col("labelled"), F.col("n_bad")
    order = Window.partitionBy("host", "siblings").orderBy(bad / n, n)
    last_n, last_bad = F.lag(n).over(order), F.lag(bad).over(order)
    pooled = (bad + last_bad) / (n + last_n)
    apart = bad / n - last_bad / last_n > z * F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / last_n))
    counts = counts.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("merged", F.sum("apart").over(order))
    group = Window.partitionBy("host", "siblings", "merged")
    total = lambda x: F.sum(F.col(x) * F.col("branches")).over(group)
    shares = counts.select(*alike, ((total("n_bad") + weight * prior) / (total("labelled") + weight)).alias("share"))
    return known.join(shares, alike, "left").select("host", "template", F.coalesce("share", F.lit(prior)).alias("share"))


def judge(pages: DataFrame, key: str = "page_id", url: str = "url", rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Judge every address: the key, host, path, ``rule``, ``verdict``, ``template`` and ``share``.

    Addresses that a rule judges are the labelled ones the templates learn from.  Null and
    malformed addresses have an empty host and path and are judged by the template of those.
    Rows with equal keys are judged each by itself.
    """
    judged = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = judged.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules or RULES))
    judged = judged.withColumns({"bad": F.col("fit.verdict") == "block", "parts": parts_of(F.col("path"))})
    shapes = judged.groupBy("host", "parts").agg(
        F.count("*").alias("n"), F.count("bad").alias("labelled"), F.count_if("bad").alias("n_bad")
    )
    templates = path_templates(shapes)
    shares = templates.select("host", "parts", "template").join(template_shares(templates), ["host", "template"])
    learned = F.when(F.col("share") >= 0.5, "block").otherwise("allow")
    template = F.concat(F.lit("/"), F.array_join("template", "/"))
    return judged.join(shares, ["host", "parts"], "left").select(
        key, "host", "path", "fit.rule", F.coalesce("fit.verdict", learned).alias("verdict"), template.alias("template"), "share"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
