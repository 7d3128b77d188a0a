"""Allow or block pages by rules on the host and the start of the path.

Each rule becomes one expression (host and path), known by its SHA-256 digest. A page address is expanded into
the expressions that could match a rule: ends of its host combined with starts of its path. The first
8 hex digits of the digests find candidates in an equi-join, the full digests confirm them, and the longest
rule that fits wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import lower_ascii
from tessera.session import store_step
from tessera.sources.tables import read_table

# Each rule is joined in so many copies, so that a rule that fits a third of all pages is met by as many tasks.
SALTS = 32
# (host, path, verdict)
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _labels(host: Column) -> Column:
    return F.char_length(host) - F.char_length(F.replace(host, F.lit("."))) + 1


def _digest(host: Column, path: Column) -> Column:
    # No host or path of an address holds "#", so the halves can't be mixed up.
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (with A-Z lower-cased) and path of an address. Both are empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_addresses(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; older columns of these names are replaced.

    ``pages`` has ``url``; give only the columns that the result needs. ``rules`` has ``host``, ``path`` and ``verdict``.
    A rule fits its host and all subdomains if the path of the page starts with the rule's. The longest rule wins
    (host and path together); of equally long ones that with the longer host, then a block. Pages that no rule fits get
    ``default`` and a null ``rule``. Rules with a null field or an empty host fit nothing; repeated rules and rows are no
    problem. Long addresses are matched whole.
    """
    host, path = address_parts(F.col("url"))
    # The row numbers are stored with the rows: a repeated task can't number them anew.
    rows = store_step(
        pages.withColumns({"host": host, "path": path}).drop("rule", "verdict").withColumn("_row", F.monotonically_increasing_id()),
        "url_rules",
    )
    rules = rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").filter("host <> ''").dropna().distinct()
    # How many labels and characters the rules have. A page is expanded into expressions of these shapes only.
    shapes = rules.select(F.struct(
        _labels(F.col("host")).alias("labels"), F.char_length("path").alias("size"), F.endswith("path", F.lit("/")).alias("folder")
    ).alias("shape")).agg(F.collect_set("shape")).scalar()
    possible = F.filter("shapes", lambda s: (
        (s["labels"] <= _labels(F.col("host"))) & (s["size"] <= F.char_length("path"))
        & (~s["folder"] | (F.substr("path", s["size"], F.lit(1)) == "/"))
    ))
    expressions = rows.select("_row", "host", "path", shapes.alias("shapes")).select(
        "_row", "host", "path", F.explode(possible).alias("shape")
    ).select("_row", _digest(
        F.expr("substring_index(host, '.', -shape.labels)"), F.expr("left(path, shape.size)")
    ).alias("found"))
    known = rules.select(
        _digest(F.col("host"), F.col("path")).alias("digest"),
        F.struct(
            F.char_length(F.concat("host", "path")).alias("size"), F.char_length("host").alias("host_size"), "verdict",
            F.concat("host", "path").alias("rule"),
        ).alias("best"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    ).withColumn("prefix", F.left("digest", F.lit(8)))
    matches = expressions.withColumns({"prefix": F.left("found", F.lit(8)), "salt": (F.col("_row") % SALTS).cast("int")}).join(
        known, ["prefix", "salt"]
    ).filter(F.col("found") == F.col("digest"))
    best = matches.groupBy("_row").agg(F.max("best").alias("_best"))
    return rows.join(best, "_row", "left").withColumns(
        {"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}
    ).drop("_row", "_best")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge the address of every page by ``PAGE_RULES``."""
    literals = [F.struct(*[F.lit(v).alias(name) for name, v in zip(("host", "path", "verdict"), rule)]) for rule in PAGE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*literals)))
    return judge_addresses(read_table(spark, base, "pages", ["page_id", "url"]), rules).drop("url")
