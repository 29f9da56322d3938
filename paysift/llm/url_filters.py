"""Filter pages by host and path, using allowlists and blocklists of any size.

Reversing the labels of ``www.example.net`` gives ``net.example.www.``, so a host and its subdomains share a key
prefix, just like the paths under a directory. Matching takes two prefix joins (:mod:`~paysift.llm.prefix_sweep`):
the first finds all rule hosts that match a URL, and the second finds the longest matching path for each of them.

Only built-in Spark functions are used. The prefix joins process each distinct (host, path) pair once, without
the other page columns, and the rules are never broadcast.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    concat_ws,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    when,
)

from paysift.llm.batches import whole_text
from paysift.llm.prefix_sweep import join_on_prefix
from paysift.operators.lookups import checkpoint, prepare_lookup

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_URL_KEY_COLUMNS = ["host", "path"]


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule`` and its ``verdict``.

    The host starts after the first ``://`` and ends at ``/``, ``?`` or ``#``. It is ASCII-lowercased and includes
    any port. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. A null or empty host or path is a wildcard. The longest matching rule
    takes precedence, then the one with the longer host, then ``block``. If none matches, ``rule`` is null and
    ``default`` applies. A verdict other than ``allow`` or ``block`` raises an error.

    URLs are never truncated. All rows are preserved, including duplicates, as are all columns except those
    replaced by the four output columns. Either table may be empty.
    """
    classified = _apply_url_rules(pages, rules, default)
    new_columns = [*_URL_KEY_COLUMNS, "rule", "verdict"]
    return classified.select(
        *(
            classified["row"][name].alias(name)
            for name in pages.drop(*new_columns).columns
        ),
        *new_columns,
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows :func:`classify_urls` allows, with the columns of ``pages``. Empty input gives empty output."""
    return (
        _apply_url_rules(pages, rules, default)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )


def _apply_url_rules(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(whole_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.select(
        struct("*").alias("row"), _ascii_lower(host).alias("host"), path.alias("path")
    )
    best_rules = _find_best_matching_rules(
        checkpoint(parsed.select(*_URL_KEY_COLUMNS).distinct()),
        checkpoint(_normalize_rules(rules)),
    )
    return parsed.join(prepare_lookup(best_rules), _URL_KEY_COLUMNS, "left").fillna(
        default, ["verdict"]
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    hosts = rules.select(
        col("host_key").alias("prefix"), col("host_key").alias("value")
    ).distinct()
    host_matches = checkpoint(
        join_on_prefix(urls, _host_key(), hosts).withColumnRenamed("value", "host_key")
    )

    join_key = concat_ws("/", "host_key", "path")
    rule_name = concat("host", "path")
    priority = length(rule_name).alias("length"), length("host").alias("host_length")
    paths = rules.select(
        join_key.alias("prefix"),
        struct(*priority, "verdict", rule_name.alias("rule")).alias("value"),
    )
    return (
        join_on_prefix(host_matches, join_key, paths, longest_only=True)
        .groupBy(*_URL_KEY_COLUMNS)
        .agg(F.max("value").alias("strongest"))
        .select(*_URL_KEY_COLUMNS, "strongest.rule", "strongest.verdict")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. Drop rules whose host contains a slash, since they can never match."""
    verdict_error = raise_error(
        concat_ws(
            " ", lit(f"A rule's verdict must be {ALLOW} or {BLOCK}, not"), "verdict"
        )
    )
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        verdict_error
    )
    return (
        rules.select(
            _ascii_lower(whole_text("host")).alias("host"),
            whole_text("path").alias("path"),
            "verdict",
        )
        .filter(~col("host").contains("/"))
        .groupBy(*_URL_KEY_COLUMNS)
        .agg(when(bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict"))
        .withColumn("host_key", _host_key())
    )


def _host_key() -> Column:
    """Reverse the host's labels and end each with a dot, so ``example.net`` does not match ``examples.net``."""
    reversed_labels = array_join(reverse(split("host", r"\.")), ".")
    return when(col("host") == "", "").otherwise(concat(reversed_labels, lit(".")))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
