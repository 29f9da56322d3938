"""Test the prefix sweep over nested URL rules against a brute-force reference. All URLs are synthetic."""

import re
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from paysift.llm import queries
from paysift.llm.prefix_sweep import join_on_prefix
from paysift.llm.url_filters import RULE_SCHEMA, classify_urls, filter_allowed_pages
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows

PAGE_SCHEMA = "page_id long, url string"


def reference_verdict(
    url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = address.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in (
            (verdict, (h or "").lower(), p or "") for verdict, h, p in rules
        )
        if (not rule_host or f".{host}".endswith(f".{rule_host}"))
        and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def assert_verdicts_match_reference(
    spark, pages: list[tuple], rules: list[tuple], default: str = "allow"
) -> None:
    classified_df = classify_urls(
        create_local_dataframe(spark, pages, PAGE_SCHEMA),
        create_local_dataframe(spark, rules, RULE_SCHEMA),
        default,
    )
    assert_same_rows(
        classified_df,
        [(*page, *reference_verdict(page[1], rules, default)) for page in pages],
    )


def test_nested_and_tied_rules_match_reference_across_partitions(
    spark, many_tasks, no_broadcasts
):
    rng = Random(0)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é", "B"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_chars: int) -> str:
        return "/" + "".join(
            rng.choices(["/", "x", "X", "\U0010ffff"], k=rng.randint(0, max_chars))
        )

    rules = [
        (rng.choice(["allow", "block"]), generate_host(3), generate_path(4))
        for _ in range(500)
    ]
    pages = [
        (
            i,
            f"https://{generate_host(4)}{generate_path(6)}{rng.choice(['', '?q=/x', '#x'])}",
        )
        for i in range(3000)
    ]
    assert_verdicts_match_reference(
        spark, pages, [*rules, ("block", None, "/xx"), ("allow", "ab", None)]
    )


def test_handles_thousands_of_nested_rules(spark, many_tasks):
    verdicts = ["allow", "block"]
    rules = [(verdicts[depth % 2], "net", "/" + "x" * depth) for depth in range(3000)]
    rules += [
        (verdicts[depth % 2], "a." * depth + "net", "/x") for depth in range(1, 120)
    ]
    pages = [(i, f"http://{'a.' * (i % 150)}net/{'x' * i}y") for i in range(0, 3100, 7)]
    assert_verdicts_match_reference(spark, pages, rules)


def test_edge_case_urls_match_reference(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://example.net",
        "HTTP://WWW.Example.NET/en/a?b#c",
        "x://net/",
    ]
    urls += [
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "http://example.net:80/",
        "http://network/",
    ]
    urls += [
        "http://Ä.org?/fr/",
        "http://a.org/x?to=http://example.com/de/",
        "http://a\n.net/\n",
        "http://net.a/",
    ]
    urls += ["http://" + "sub." * 20_000 + "example.com/de/" + "x" * 200_000]
    pages = [*enumerate(urls), (None, urls[5]), (5, urls[5])]
    assert_verdicts_match_reference(
        spark,
        pages,
        [*queries.URL_RULES, ("allow", "net", "/"), ("allow", "//en.net", "")],
    )


def test_handles_empty_tables_and_applies_default_verdict(spark):
    assert_verdicts_match_reference(spark, [], queries.URL_RULES)
    assert_verdicts_match_reference(
        spark, [(1, "http://example.net/")], [], default="block"
    )


def test_preserves_extra_columns_and_rejects_unknown_verdicts(spark):
    extra_columns = {
        name: lit(name) for name in ("row", "stack", "host", "verdict", "prefix", "a.b")
    }
    pages_df = create_local_dataframe(
        spark, [(1, "http://a.net/"), (2, "http://a.org/")], PAGE_SCHEMA
    ).withColumns(extra_columns)
    rules_df = create_local_dataframe(spark, queries.URL_RULES, RULE_SCHEMA).withColumn(
        "value", lit(0)
    )
    assert_same_rows(
        filter_allowed_pages(pages_df, rules_df), pages_df.filter("page_id = 2")
    )
    classified_df = classify_urls(pages_df.filter("page_id = 1"), rules_df)
    assert_same_rows(
        classified_df,
        [
            (
                1,
                "http://a.net/",
                "row",
                "stack",
                "prefix",
                "a.b",
                "a.net",
                "/",
                "net/",
                "block",
            )
        ],
    )
    with pytest.raises(Exception, match="must be allow or block, not deny"):
        classify_urls(pages_df, rules_df.withColumn("verdict", lit("deny")))


def test_prefix_join_spreads_skewed_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(4000).withColumn(
        "key", when(col("id") % 10 > 0, "hot").otherwise("cold")
    )
    prefixes_df = create_local_dataframe(
        spark,
        [("", 0), ("h", 1), ("hot", 2), ("hotter", 3)],
        "prefix string, value int",
    )
    joined_df = join_on_prefix(skewed_df, col("key"), prefixes_df)
    matches_df = joined_df.groupBy("id", "key").agg(
        sort_array(collect_list("value")).alias("stack")
    )
    assert_same_rows(
        matches_df.groupBy("key", "stack").count(),
        [("hot", [0, 1, 2], 3600), ("cold", [0], 400)],
    )
    longest_match_df = join_on_prefix(
        skewed_df, col("key"), prefixes_df, longest_only=True
    )
    assert_same_rows(
        longest_match_df.groupBy("key", "value").count(),
        [("hot", 2, 3600), ("cold", 0, 400)],
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert (
        longest_match_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 4000 / 3
    )


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
    assert not any(
        keyword in result_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
