"""Allow or block urls by rules, and by what the rules say about similar paths of the same host.

Where no rule decides, a path-template tree does. Per host, a path segment stays as it is where many of the pages beside it share it, and
becomes ``*`` where it varies. Sibling branches whose pages are alike (rules treat them alike and paths go on alike) are merged. The pages that
rules block or allow then label each template; one with mostly blocked labels is rejected, with all its pages. Templates without labels are allowed.

A null url, or one without ``://``, has an empty host and path. Repeated rows count each time. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agriprice.llm.chunks import stored

ALLOW, BLOCK = "allow", "block"

#: Parts of the web that are decided outright: host with its subdomains, start of the path, verdict.
RULES = [("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW), ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK)]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_COUNTS = ["pages", "blocked", "allowed", "last"]


@dataclass(frozen=True)
class TreeSettings:
    """``levels``: segments that templates tell apart, the rest of a path being one. ``least_share``: part of the pages under a template that a
    segment needs to stay as it is. ``doubt``: chance of taking like branches for unlike. ``prior``: labels, half of them blocked, that a
    template starts with. ``reject``: share of blocked labels from which it is rejected."""
    levels: int = 4
    least_share: float = 0.05
    doubt: float = 0.05
    prior: float = 10.0
    reject: float = 0.8


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def with_rule(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``rule`` and ``ruled``, text and verdict of the longest rule that fits; both null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,ruled:string>")
    for host, path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        chosen = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("ruled"))).otherwise(chosen)
    return pages.withColumn("_chosen", chosen).withColumns({"rule": F.col("_chosen.rule"), "ruled": F.col("_chosen.ruled")}).drop("_chosen")


def _outline(path: Column) -> Column:
    """The path with every number as one ``#``: numbers always vary."""
    return F.regexp_replace(path, "[0-9]+", "#")


def _alike(a: Column, b: Column, doubt: float) -> Column:
    """Whether two branches differ by less than chance explains, in each of their shares (Hoeffding bound)."""
    bound = math.sqrt(math.log(2 / doubt) / 2) * (1 / F.sqrt(a["pages"]) + 1 / F.sqrt(b["pages"]))
    near = F.lit(True)
    for c in _COUNTS[1:]:
        near = near & (F.abs(a[c] / a["pages"] - b[c] / b["pages"]) < bound)
    return near


def _merged(branches: Column, doubt: float) -> Column:
    """Put each branch, largest first, to the first group that it is like."""
    alone = lambda b: F.struct(F.array(b["segment"]).alias("segments"), *[b[c].alias(c) for c in _COUNTS])
    joined = lambda g, b: F.struct(F.concat(g["segments"], F.array(b["segment"])).alias("segments"), *[(g[c] + b[c]).alias(c) for c in _COUNTS])

    def place(groups: Column, b: Column) -> Column:
        at = F.array_position(F.transform(groups, lambda g: _alike(g, b, doubt)), True)
        return F.when(at == 0, F.concat(groups, F.array(alone(b)))).otherwise(
            F.transform(groups, lambda g, i: F.when(i == at - 1, joined(g, b)).otherwise(g)))

    start = F.array().cast(f"array<struct<segments:array<string>,{','.join(f'{c}:bigint' for c in _COUNTS)}>>")
    return F.aggregate(branches, start, place)


def _extend(tree: DataFrame, level: int, settings: TreeSettings) -> DataFrame:
    """Add the segment of one more level to every template."""
    segment = F.get("segments", F.lit(level))
    at = tree.withColumn("segment", segment)
    ends = F.get("segments", F.lit(level + 1)).isNull()
    branches = at.where("segment is not null and segment not like '%#%'").groupBy("host", "template", "segment").agg(
        *[F.sum(c).alias(c) for c in _COUNTS[:3]], F.sum(F.when(ends, F.col("pages")).otherwise(0)).alias("last"))
    beside = at.where("segment is not null").groupBy("host", "template").agg(F.sum("pages").alias("beside"))
    kept = branches.join(beside, ["host", "template"]).where(F.col("pages") >= F.col("beside") * settings.least_share)
    largest_first = F.struct((-F.col("pages")).alias("order"), "segment", *_COUNTS)
    groups = kept.groupBy("host", "template").agg(F.sort_array(F.collect_list(largest_first)).alias("branches")).select(
        "host", "template", F.explode(_merged(F.col("branches"), settings.doubt)["segments"]).alias("group"))
    names = groups.select("host", "template", F.explode("group").alias("segment"), F.array_join(F.array_sort("group"), "|").alias("name"))
    step = F.when(segment.isNotNull(), F.concat(F.lit("/"), F.coalesce("name", F.lit("*")))).otherwise("")
    return at.join(names, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", step)).select(tree.columns)


def path_templates(pages: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Template and ``purity`` (smoothed share of blocked labels) of every ``host`` and ``outline`` of ``pages`` (host, path, ruled).

    Works on counts per outline, of which a host has few however many pages it has.
    """
    known = lambda verdict: F.count_if(F.col("ruled") == verdict)
    tree = pages.groupBy("host", _outline(F.col("path")).alias("outline")).agg(
        F.count("*").alias("pages"), known(BLOCK).alias("blocked"), known(ALLOW).alias("allowed"))
    inner = F.split(F.regexp_replace("outline", "^/", ""), "/")
    rest = F.when(F.size(inner) > settings.levels, F.array(F.lit("*"))).otherwise(F.array().cast("array<string>"))
    tree = tree.select("*", F.concat(F.slice(inner, 1, settings.levels), rest).alias("segments"), F.lit("").alias("template"))
    for level in range(settings.levels + 1):
        tree = stored(_extend(tree, level, settings), "url_templates")
    labels = tree.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    purity = (F.col("blocked") + settings.prior / 2) / (F.col("blocked") + F.col("allowed") + settings.prior)
    return tree.select("host", "outline", "template").join(labels.select("host", "template", purity.alias("purity")), ["host", "template"])


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` to pages with a ``url``."""
    pages = with_rule(with_address(pages), rules)
    templates = path_templates(pages, settings)
    verdict = F.coalesce("ruled", F.when(F.col("purity") >= settings.reject, BLOCK).otherwise(ALLOW))
    return pages.withColumn("outline", _outline(F.col("path"))).join(templates, ["host", "outline"], "left").withColumn(
        "verdict", verdict).drop("outline", "ruled")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
