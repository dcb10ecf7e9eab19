import re

from cashloom.llm import queries
from cashloom.llm.queries import URL_RULES
from cashloom.llm.url_filter import TreeConfig, fit_templates, classify_urls
from tests.llm.support import read_column_by_id, add_conflicting_columns
from tests.support.plans import get_physical_plan
from tests.support.tables import make_df, rows

LABELLED = "url string, bad boolean"
PAGES = "page_id bigint, url string"


def reference_url_verdict(url: str | None) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        r
        for r in URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule.verdict if rule else "allow"


def test_templates_generalise_merge_and_block(spark):
    def make_url(path: str) -> str:
        return f"https://site.example/{path}"

    labelled_paths = [
        *((f"news/{n}.html", n == 0) for n in range(40)),
        *((f"tag/{first}{second}/feed", True) for first in "xyz" for second in "uvw"),
        # None of these three prefixes has enough labels to be blocked on its own.
        *(
            (f"{s}/{n}", n < 3 or None)
            for s in ("ads", "bets", "promo")
            for n in range(6)
        ),
        *((f"help/{n}", None) for n in range(9)),
        *((f"news/{n}.html/print", n == 0 or None) for n in range(9)),
    ]
    tree = fit_templates(
        make_df(
            spark,
            LABELLED,
            [(make_url(path), is_bad) for path, is_bad in labelled_paths],
        )
    )

    expected = {
        make_url("news/777.html?x=1"): ("/news/{n}.html", "allow"),
        make_url("tag/unseen/feed/"): ("/{like ads}/{like *}/feed", "block"),
        make_url("promo/99"): ("/{like ads}/{like *}", "block"),
        make_url("help/1"): ("/help/{n}", "allow"),
        make_url("news/1.html/print"): ("/news/{n}.html/print", "allow"),
        make_url("unknown/1"): (None, "allow"),
        make_url("tag/a/feed/deeper"): (None, "allow"),
        "https://other.example/promo/1": (None, "allow"),
    }
    classified_df = classify_urls(make_df(spark, PAGES, enumerate(expected)), tree)
    actual = rows(classified_df, "page_id", "template", "verdict", "bad_share")
    assert [row[1:3] for row in actual] == list(expected.values())
    assert actual[2][3] == (9 + 2 * 0.25) / (9 + 2)


def test_rules_handle_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG/",
        "x://org",
        "x://É.Example.ORG/en/12#/",
    ]
    urls += [
        "x://badexample.org/es/",
        "x://a.com?/de/",
        "x://a.com:80/de/",
        "a://b://com/de/",
    ]
    urls += ["x://a.com/de/\n1", "x://a.net/" + "a/" * 20_000]
    pages = [*enumerate(urls), (0, None), (None, "x://com/fr/")]
    labelled_df = add_conflicting_columns(
        make_df(spark, LABELLED, [(url, None) for url in urls])
    )
    tree = fit_templates(labelled_df, TreeConfig(levels=2))
    classified_df = classify_urls(
        add_conflicting_columns(make_df(spark, PAGES, pages)), tree, URL_RULES
    )
    actual = [row[:5] for row in rows(classified_df)]
    assert sorted(actual, key=repr) == sorted(
        ((n, *reference_url_verdict(url)) for n, url in pages), key=repr
    )


def test_handles_empty_input(spark):
    tree = fit_templates(make_df(spark, LABELLED, []))
    assert classify_urls(make_df(spark, PAGES, []), tree).isEmpty()
    assert rows(
        classify_urls(make_df(spark, PAGES, [(1, "x://a/b")]), tree), "verdict"
    ) == [("allow",)]


def test_query_blocks_by_learned_template_when_no_rule_matches(spark, tmp_path):
    # These hostnames are synthetic.
    verdicts = {"http://news.example.net/en/casino-closes": "allow"}
    for n in range(8):
        verdicts[f"http://Casino-win.example.net/en/{n}"] = "block"
        verdicts[f"http://free-bets.example.com/en/{n}"] = "block"
        verdicts[f"http://free-bets.example.com/fr/{n}"] = "allow"
        verdicts[f"http://news.example.net/pills/{n}"] = "block"
        verdicts[f"http://news.example.net/en/{n}"] = "allow"
        verdicts[f"http://alphabets.example.net/en/{n}"] = "allow"
    make_df(spark, PAGES, enumerate(verdicts)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = rows(queries.url_verdicts(spark, str(tmp_path)), "page_id", "verdict")
    assert actual == list(enumerate(verdicts.values()))


def test_query_applies_rules_without_python_udfs(spark, sample_data):
    result = queries.url_verdicts(spark, str(sample_data / "sf0.01"))
    assert not re.search("Python|Arrow|Pandas|html", get_physical_plan(result))
    urls = read_column_by_id(sample_data / "sf0.01", "pages", "url")
    actual = result.collect()
    assert len(actual) == len(urls)
    for row in actual:
        *parsed, verdict = reference_url_verdict(urls[row.page_id])
        assert [row.host, row.path, row.rule] == parsed
        assert row.rule is None or row.verdict == verdict
