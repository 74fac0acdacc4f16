"""Tests for URL rules and the templates learned from labels. All sites here are fictitious."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgersieve.llm import queries
from ledgersieve.llm.url_filter import ALLOW, BLOCK, Rule, TreeSettings, classify_urls
from ledgersieve.sources.storage import create_local_df
from tests.comparing import assert_same_rows, assert_same_table, run_sql

SCHEMA = "page_id long, url string, bad boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?to=/en/",
    "HTTP://WWW.Example.COM/en/a#b?c",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/x",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://ÉX.net/es/\nline",
    "x?y://net/fr/://com/",
    "http://internet/fr/99999999999999999999999",
    "http://deep.org" + "/a" * 5000,
]


def name(number: int) -> str:
    return "".join("klmnopqrst"[int(digit)] for digit in str(number))


@pytest.fixture(scope="module")
def judged(spark) -> dict:
    pages = []
    for number in range(40):
        is_labelled = number < 30
        pages += [
            (
                f"http://shop.test/tag/{name(number)}/page/{number}",
                number != 0 if is_labelled else None,
            ),
            (
                f"http://shop.test/search/{name(number)}/page/{number}",
                number > 1 if is_labelled else None,
            ),
            (
                f"http://shop.test/article/{number}.html",
                number == 0 if is_labelled else None,
            ),
            (
                f"http://other.test/tag/{name(number)}/page/{number}",
                False if is_labelled else None,
            ),
            (f"http://new.test/item/{number:08x}ab", None),
        ]
    pages += [
        ("http://shop.test/about", True),
        ("http://tiny.test/", True),
        (None, True),
        (None, True),
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    rules = [Rule(ALLOW, "shop.test", "/tag/l/"), Rule(BLOCK, "test", "/article/39")]
    return {
        pages[row.page_id][0]: row
        for row in classify_urls(create_local_df(spark, rows, SCHEMA), rules).collect()
    }


@pytest.mark.parametrize(
    ("url", "template", "verdict"),
    [
        ("http://shop.test/tag/np/page/35", "/{search..tag}/*/page/{n}", BLOCK),
        ("http://shop.test/search/k/page/0", "/{search..tag}/*/page/{n}", BLOCK),
        ("http://shop.test/tag/l/page/1", "/{search..tag}/*/page/{n}", ALLOW),
        ("http://shop.test/article/0.html", "/article/{n}.html", ALLOW),
        ("http://shop.test/article/39.html", "/article/{n}.html", BLOCK),
        ("http://other.test/tag/np/page/35", "/tag/*/page/{n}", ALLOW),
        ("http://new.test/item/00000011ab", "/item/{id}", ALLOW),
        ("http://tiny.test/", "/", ALLOW),
        (None, "/", ALLOW),
    ],
)
def test_templates_generalise_merge_and_set_verdict_unless_rule_overrides(
    judged, url, template, verdict
):
    assert (judged[url].template, judged[url].verdict) == (template, verdict)


def test_purity_is_smoothed_towards_parent(judged):
    host_purity = (29 - 1 + 28 + 1 + 1 + 1 + 1) / (92 + 4)
    assert judged["http://shop.test/about"].purity == pytest.approx(
        (1 + 4 * host_purity) / (1 + 4)
    )
    assert judged["http://tiny.test/"].purity == pytest.approx(1 / (1 + 4))


def test_distinguishes_paths_that_differ_only_beyond_max_depth(spark):
    rows = [
        (n, f"http://deep.test/a//b/{n}/{'spam' if n % 2 else 'text'}/", n % 2 == 1)
        for n in range(40)
    ]
    classified_df = classify_urls(
        create_local_df(spark, rows, SCHEMA), settings=TreeSettings(levels=2)
    )
    expected = [("/a/b/{n}/spam", BLOCK, 20), ("/a/b/{n}/text", ALLOW, 20)]
    assert_same_rows(classified_df.groupBy("template", "verdict").count(), expected)


def test_classifies_every_row_and_handles_empty_input(spark):
    pages = create_local_df(
        spark, [(1, "a://b/", None), (1, "a://b/", None), (None, None, None)], SCHEMA
    )
    colliding_df = pages.selectExpr(
        "*", "7 AS host", "7 AS shape", "7 AS verdict", "7 AS ruling"
    )
    assert_same_rows(
        classify_urls(colliding_df).select("page_id", "verdict"),
        [(1, ALLOW), (1, ALLOW), (None, ALLOW)],
    )
    assert classify_urls(pages.limit(0)).count() == 0


def test_rule_verdicts_match_reference_sql(spark, small_dir, tmp_path):
    urls = [
        *EDGE_CASE_URLS,
        *pq.read_table(f"{small_dir}/pages.parquet")["url"].to_pylist(),
    ]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_table(
        matches_df.toArrow(), run_sql(queries.URL_RULE_MATCHES_SQL, str(tmp_path))
    )
    assert_same_rows(verdicts_df.select("verdict").distinct(), [(ALLOW,), (BLOCK,)])
