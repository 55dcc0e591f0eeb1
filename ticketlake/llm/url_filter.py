"""URL verdicts: host and path rules first, a logistic regression for the rest.

The rules settle the URLs that they fit. Those URLs are also the labelled
table that trains the model, which judges every other URL by the character
n-grams of its host and path, hashed into a fixed number of features.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.sources.tables import read_table

# Labelled URLs that the model is fitted on, at most; they are chosen by hash.
TRAINING_URLS = 20_000
HASHED_FEATURES = 1 << 14
GRAM_SIZES = (3, 4)


class Rule(NamedTuple):
    """``block`` or ``allow`` for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between ``://`` and the path, ASCII letters in lower case; empty without one."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text from the host's end up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(part: str, n: int) -> Column:
    """Character n-grams of a column, marked with its name; shorter text gives none."""

    def joined(chars: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(chars) - n)
        grams = F.transform(starts, lambda i: F.concat(F.lit(part + ":"), *(F.get(chars, i + k) for k in range(n))))
        return F.when(F.size(chars) >= n, grams).otherwise(F.array().cast("array<string>"))

    # As the element of a list, the characters are split once and not for each n-gram.
    return F.transform(F.array(F.split(part, "")), joined)[0]


def _features(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("grams", F.concat(*(_grams(p, n) for p in ("host", "path") for n in GRAM_SIZES)))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_FEATURES).transform(grams).drop("grams")


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_probability`` for every page.

    ``rule`` is null where none fits; then ``verdict`` follows the model, whose
    probability is given for those rows only. A null URL, or one without
    ``://``, has an empty host and path. If the rules give only one verdict, or
    fit no URL at all, there is nothing to learn: other URLs then get that one
    verdict, or ``allow``. Repeated rows are judged alike. URLs of any length are
    read whole.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    settled = ruled.where("match is not null").select(
        "page_id", "host", "path", "match.rule", "match.verdict", F.lit(None).cast("double").alias("block_probability"))
    rest = ruled.where("match is null").drop("match")

    chosen = settled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).distinct()
    chosen = chosen.orderBy(F.xxhash64("host", "path"), "host", "path").limit(training_urls)
    labels = [r[0] for r in chosen.select("label").distinct().collect()]
    if len(labels) == 2:
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(_features(chosen))
        probability = vector_to_array("probability")[1]
        rest = model.transform(_features(rest)).withColumn("block_probability", probability)
    else:
        rest = rest.withColumn("block_probability", F.lit(labels[0] if labels else 0.0))
    judged = rest.select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(F.col("block_probability") > 0.5, "block").otherwise("allow").alias("verdict"), "block_probability")
    return settled.unionByName(judged)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the whole pages table."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
