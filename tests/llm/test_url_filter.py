"""Tests for URL filtering, using brute-force rule matching as the reference. All URLs are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql.functions import lit

from tests.comparison import assert_agrees_with_sql
from tests.samples import rows_of
from trade_lake.llm import jobs
from trade_lake.llm.url_filter import apply_url_rules, make_rules_df


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_sample_pages_match_reference_sql(spark, medium_dir):
    assert_agrees_with_sql(spark, jobs.url_verdicts, medium_dir)


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "://net/#a": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://É.org/fr/\nhttp://x.net/": (
            "É.org",
            "/fr/\nhttp://x.net/",
            "org/fr/",
            "allow",
        ),
        "http://"
        + "a." * 50_000
        + "net"
        + "/b" * 50_000: ("a." * 50_000 + "net", "/b" * 50_000, "net/", "block"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = apply_url_rules(
        make_pages_df(spark, cases), make_rules_df(spark, jobs.URL_RULES)
    )
    assert [row[2:] for row in rows_of(verdicts_df)] == list(cases.values())


def test_rules_with_colliding_prefixes_match_brute_force(spark, any_size):
    rng = Random(1)

    def generate_host_path(num_labels):
        return ".".join(rng.choices("abc", k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(6))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path(rng.randint(2, 4)))
        for _ in range(400)
    ]
    host_paths = [generate_host_path(rng.randint(1, 5)) for _ in range(600)] + [
        ("a.a.a", "/x/y")
    ] * 300
    expected = []
    for host, path in host_paths:
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                verdict,
                len(host_suffix),
                host_suffix + path_prefix,
            )
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        expected.append(
            max(matching_rules)[3::-2] if matching_rules else (None, "block")
        )
    urls = [f"https://{host}{path}" for host, path in host_paths]
    rules_schema = "verdict string, host string, path string"
    verdicts_df = apply_url_rules(
        make_pages_df(spark, urls),
        spark.createDataFrame(rules, rules_schema),
        default="block",
        prefix_bytes=1,
    )
    assert [row[4:] for row in rows_of(verdicts_df)] == expected


def test_handles_edge_case_rules_duplicate_rows_and_column_name_collisions(spark):
    rule_rows = [
        ("block", "A.com", None),
        ("block", "a.com", ""),
        ("block", None, "/"),
        ("?", "b.com", ""),
    ]
    page_rows = [(None, "x://a.com"), (None, "x://a.com"), (1, "x://b.com/")]
    rules_df = make_rules_df(spark, rule_rows)
    pages_df = spark.createDataFrame(page_rows, "page_id long, url string")
    verdicts_df = apply_url_rules(
        pages_df.withColumns({"Verdict": lit(1), "prefix": lit(2)}), rules_df
    )
    assert rows_of(verdicts_df, "prefix", "rule", "verdict") == [
        (2, None, "allow"),
        *[(2, "a.com", "block")] * 2,
    ]


def test_handles_empty_input(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), make_rules_df(spark, jobs.URL_RULES)
        ).collect()
        == []
    )
    assert rows_of(
        apply_url_rules(make_pages_df(spark, ["x://a.net/"]), make_rules_df(spark, [])),
        "verdict",
    ) == [("allow",)]
