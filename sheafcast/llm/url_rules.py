"""Allow and block rules for URLs, matched through hashed lookup expressions. Only built-in functions are used.

A rule (host, path, verdict) fits its host and all subdomains if the URL's path starts with its own. Each
URL is expanded into the host suffixes and path prefixes that could be a rule. Their SHA-256 digests are
joined with those of the rules on the first bytes, and a hit counts only if the full digests agree.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from sheafcast.operators.joins import join_lookup, join_salted, salt_bitmask
from sheafcast.runtime import stage

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"
# Longer rules are refused. That bounds the lists of host depths and path lengths that steer the expansion.
MAX_RULE_LENGTH = 4096
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return _lower_ascii(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a null or without ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """For each row of (page_id, url): page_id, url, host, path, the winning ``rule`` and the ``verdict``.

    The longest rule wins; among equally long ones the longer host, and then ``block``. Where no rule fits,
    as for a null or malformed URL, ``rule`` is null and the verdict is ``default``. A rule's null path fits
    every path; a rule without a host fits nothing, and one with an unknown verdict is refused. URLs of any
    length count in full. Repeated rows and rows without an id each get a result. Other columns are ignored.
    An empty table gives no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rules = _normalize_rules(rules)
    shapes = _collect_rule_shapes(rules)
    urls = pages.select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )

    expanded = urls.drop("url").withColumn(
        "expression", explode(_lookup_expressions(shapes))
    )
    hashed = expanded.withColumn("digest", _sha256("expression")).drop("expression")
    probes = hashed.withColumn("prefix", substring("digest", 1, prefix_bytes))
    hits = join_lookup(
        probes, stage(_index(rules, prefix_bytes), "url-rules"), ["prefix"], "page_id"
    )
    confirmed = hits.withColumn("entry", explode("entries")).filter(
        col("entry.digest") == col("digest")
    )
    winners = confirmed.groupBy("host", "path").agg(
        F.max("entry.rank").alias("best"), salt_bitmask("page_id")
    )

    judged = join_salted(urls, winners, ["host", "path"], "page_id", "left")
    return judged.select(
        *urls.columns,
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _sha256(expression: Column | str) -> Column:
    return unhex(sha2(expression, 256))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    tidied = rules.select(
        _lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    return tidied.filter(col("host") != "").withColumn("rule", concat("host", "path"))


def _collect_rule_shapes(rules: DataFrame) -> Row:
    """The numbers of labels in the rules' hosts, and the lengths of their paths that do and don't end in a slash."""
    path = col("path")
    usable = col("verdict").isin(*VERDICTS) & (F.length("rule") <= MAX_RULE_LENGTH)
    usable = coalesce(
        usable & ~col("host").contains("/") & (path.startswith("/") | (path == "")),
        lit(False),
    )
    shapes = rules.agg(
        collect_set(when(usable, _host_depth("host"))).alias("depths"),
        collect_set(when(usable & path.endswith("/"), F.length(path))).alias(
            "folder_lengths"
        ),
        collect_set(when(usable & ~path.endswith("/"), F.length(path))).alias(
            "open_lengths"
        ),
        F.min(when(~usable, left("rule", lit(200)))).alias("unusable"),
    ).first()
    if shapes.unusable is not None:
        raise ValueError(
            f"The rule {shapes.unusable!r} needs a verdict among {VERDICTS}, a host without a slash,"
            f" a path that is empty or starts with one, and at most {MAX_RULE_LENGTH} characters."
        )
    return shapes


def _host_depth(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _lookup_expressions(shapes: Row) -> Column:
    """Every host suffix followed by every path prefix, as far as some rule has that depth or length."""
    host, path = col("host"), col("path")
    depths, folder_lengths, open_lengths = (
        lit(sorted(numbers)).cast("array<int>") for numbers in shapes[:3]
    )
    depths = F.filter(depths, lambda depth: depth <= _host_depth("host"))
    lengths = concat(
        F.filter(folder_lengths, lambda length: substring(path, length, 1) == "/"),
        F.filter(open_lengths, lambda length: length <= F.length(path)),
    )
    suffixes = transform(
        depths, lambda depth: call_function("substring_index", host, lit("."), -depth)
    )
    prefixes = transform(lengths, lambda length: left(path, length))
    return flatten(
        transform(
            suffixes,
            lambda suffix: transform(prefixes, lambda one: concat(suffix, one)),
        )
    )


def _index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """By hash prefix, the full digest of each distinct rule and its ``rank``, of which the greatest wins."""
    rank = struct(
        F.length("rule").alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        "rule",
    )
    distinct = rules.groupBy(_sha256("rule").alias("digest")).agg(
        F.max(rank).alias("rank")
    )
    by_prefix = distinct.groupBy(substring("digest", 1, prefix_bytes).alias("prefix"))
    return by_prefix.agg(collect_list(struct("digest", "rank")).alias("entries"))
