"""Judging web addresses by explicit rules and by path templates with labelled purity.

The paths of a host form a tree of segments. Level by level, segments become a wildcard unless their
labelled pages are clearly better or worse than their siblings' usually are, however many siblings
there are. What remains are templates such as ``/shop/*``. A template is rejected when too few of its
labelled pages are good, after smoothing towards its host and all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.labels import remainder
from flowlens.session import cut_lineage
from flowlens.sources.tables import read_table

# Standard errors by which the purity of a branch must differ from its siblings' median to stay apart.
# More siblings take more labels: 4 bad pages stand out among ten good siblings, 8 among a million.
APART = 3.0
# Labelled pages that the purity of a host, or of all hosts, counts for.
PRIOR_PAGES = 5.0
LEAST_PURITY = 0.5

# (host, path, verdict): a rule holds for the host and its subdomains where the path starts with its own.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty if the address is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _ADDRESS, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(rules=RULES) -> Column:
    """The longest rule that holds for the columns host and path, as struct (rule, verdict), or null."""
    found = F.lit(None)
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        holds = F.concat(F.lit("."), F.col("host")).endswith("." + host) & F.col("path").startswith(path)
        found = F.when(holds, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(pages: DataFrame) -> DataFrame:
    """Add template and purity to ``pages``, which has host, path and good (0 to 1, null if unlabelled).

    Purity is the smoothed share of good pages of the host's template; with no labels at all it is 1.
    The tree goes as deep as labelled paths do; what unlabelled paths have below that is one wildcard.
    """
    rows = pages.withColumns({"template": F.lit(""), "_left": F.filter(F.split("path", "/"), lambda s: s != "")})
    labelled, good = F.count("good").alias("labelled"), F.sum("good").alias("good")
    depth = rows.where("good IS NOT NULL").agg(F.max(F.size("_left"))).first()[0] or 0
    for _ in range(depth):
        rows = cut_lineage(rows.withColumn("_segment", F.get("_left", F.lit(0))))
        children = rows.where("_segment IS NOT NULL").groupBy("host", "template", "_segment").agg(labelled, good)
        share = F.col("good") / F.col("labelled")
        nodes = children.groupBy("host", "template").agg(
            F.count(F.when(F.col("labelled") > 0, 1)).alias("n"),
            F.percentile_approx(F.when(F.col("labelled") > 0, share), 0.5).alias("usual"))
        expected = (F.col("usual") * F.col("labelled") + 1) / (F.col("labelled") + 2)
        # Minus the log of how likely such a share is by chance, which also holds for few labels.
        part = lambda seen, usual: F.when(seen > 0, seen * F.ln(seen / usual)).otherwise(0.0)
        surprise = F.col("labelled") * (part(share, expected) + part(1 - share, 1 - expected))
        apart = (children.where("labelled > 0").join(nodes, ["host", "template"])
                 .where(surprise > APART ** 2 / 2 + F.ln("n"))
                 .select("host", "template", "_segment", F.lit(True).alias("_apart")))
        step = F.when(F.col("_segment").isNull(), "").when(F.col("_apart"), F.concat(F.lit("/"), "_segment")).otherwise("/*")
        rows = (rows.join(apart, ["host", "template", "_segment"], "left")
                .withColumns({"template": F.concat("template", step), "_left": F.slice("_left", 2, 1 << 30)}).drop("_segment", "_apart"))
    deeper = F.when(F.size("_left") > 0, "/*").otherwise("")
    rows = cut_lineage(rows.withColumn("template", F.concat("template", deeper)).drop("_left"))
    counts = rows.groupBy("host", "template").agg(labelled, good).na.fill(0)
    hosts = counts.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("good").alias("host_good"))
    n, total = hosts.agg(F.sum("host_labelled"), F.sum("host_good")).first()
    everywhere = total / n if n else 1.0
    host_purity = (F.col("host_good") + PRIOR_PAGES * everywhere) / (F.col("host_labelled") + PRIOR_PAGES)
    purity = (F.col("good") + PRIOR_PAGES * host_purity) / (F.col("labelled") + PRIOR_PAGES)
    judged = counts.join(hosts, "host").select("host", "template", purity.alias("purity"))
    return rows.join(judged, ["host", "template"])


def judge_pages(pages: DataFrame, rules=RULES) -> DataFrame:
    """Verdicts for ``pages`` (page_id, url, good): the longest rule's, else the template's.

    Returns page_id, host, path, rule (null if none holds), verdict (allow or block), template and
    purity. Null addresses have empty parts and form a template of their own. Repeated rows are
    judged alike and all returned.
    """
    host, path = host_and_path(F.col("url"))
    rows = path_templates(pages.select("page_id", host.alias("host"), path.alias("path"), F.col("good").cast("double")))
    by_template = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return rows.withColumn("_rule", matching_rule(rules)).select(
        "page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", by_template).alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the pages table; a page is labelled by the documents that open with its whole headline.

    Such a document is good if its quality is and it isn't toxic. Held-out documents label nothing.
    """
    headline = F.regexp_extract("html", r"(?s)<h1[^>]*>(.*?)</h1>", 1)
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        headline = F.replace(headline, F.lit(entity), F.lit(char))
    headline = F.nullif(F.translate(headline, "\n", " "), F.lit(""))
    pages = read_table(spark, root, "pages").select("page_id", "url", headline.alias("headline"))

    labels = read_table(spark, root, "labels").where(remainder("doc_id", 5) != 0).select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double").alias("good")).dropna()
    documents = read_table(spark, root, "documents").select("doc_id", F.translate("text", "\n", " ").alias("text"))
    # Documents first meet headlines by an opening whose length is a power of two, of which each text has
    # few, and only where one agrees do they try the lengths of whole headlines.
    size = F.expr("shiftleft(1, length(bin(length(headline))) - 1)")
    heads = pages.where("headline IS NOT NULL").select(
        size.alias("size"), F.xxhash64(F.substring("headline", F.lit(1), size)).alias("start"), F.length("headline").alias("n")).distinct()
    sizes = [r[0] for r in heads.select("size").distinct().collect()]   # 31 at most
    documents = documents.withColumn("text", F.substring("text", 1, 2 * max(sizes, default=1) - 1))     # no headline is longer
    starts = (documents.join(labels, "doc_id")
              .select("good", "text", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size"))
              .where(F.length("text") >= F.col("size"))
              .select("good", "size", F.xxhash64(F.substring("text", F.lit(1), F.col("size"))).alias("start"),
                      F.substring("text", F.lit(1), 2 * F.col("size") - 1).alias("text")))
    openings = (starts.join(heads, ["size", "start"]).where(F.length("text") >= F.col("n"))
                .groupBy(F.xxhash64(F.substring("text", F.lit(1), F.col("n"))).alias("opening"))
                .agg(F.avg("good").alias("good")))
    titled = pages.where("headline IS NOT NULL").join(openings, F.xxhash64("headline") == F.col("opening"), "left")
    untitled = pages.where("headline IS NULL").withColumn("good", F.lit(None).cast("double"))
    return judge_pages(titled.select("page_id", "url", "good").union(untitled.select("page_id", "url", "good")))
