"""Tests that trie-based URL filtering agrees with brute-force rule matching."""

import random

import duckdb
import pytest

from ledgerstar.llm import url_filter
from ledgerstar.llm.queries import URL_VERDICTS_SQL, url_verdicts
from ledgerstar.llm.url_filter import build_trie, classify_urls, longest_match
from ledgerstar.session import create_local_df
from tests.helpers import plan_of, rows
from tests.llm.helpers import with_clashing_columns

EDGE_CASE_URLS = (
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?/en/",
    "HTTP://WWW.Example.NET/en/A?b#c",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://myexample.net/en/",
    "http://É.example.com/de/\nx",
    "http://example.com:80/de/",
    "http://example.org/fr/?to=http://example.net/",
    "http://" + "a." * 50_000 + "net" + "/" * 50_000,
)


@pytest.fixture
def odd_pages(spark, tmp_path):
    pages = create_local_df(
        spark, list(enumerate(EDGE_CASE_URLS)), "page_id bigint, url string"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    return tmp_path


@pytest.fixture
def sample(sample_data):
    return sample_data / "sf0.01"


@pytest.mark.parametrize("corpus", ["sample", "odd_pages"])
def test_verdicts_match_reference_sql(spark, request, corpus):
    folder = request.getfixturevalue(corpus)
    pages = duckdb.from_arrow(spark.read.parquet(f"{folder}/pages.parquet").toArrow())
    verdicts = url_verdicts(spark, str(folder))
    assert (
        rows(verdicts)
        == pages.query("pages", URL_VERDICTS_SQL).order("page_id").fetchall()
    )
    assert "Exchange" not in plan_of(verdicts) and "html:string" not in plan_of(
        verdicts
    )


def test_trie_returns_longest_matching_rule():
    rng = random.Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(("a", "b", "ab"), k=rng.randint(1, 3)))
        return host, rng.choice(
            ("", "/" + "".join(rng.choices("ab/", k=rng.randint(0, 4))))
        )

    rules = [
        (*random_host_and_path(), rng.choice(("allow", "block"))) for _ in range(150)
    ]
    trie = build_trie(
        *(
            [h + p for h, p, verdict in rules if verdict == action]
            for action in ("allow", "block")
        )
    )
    for host, path in (random_host_and_path() for _ in range(3_000)):
        matches = [
            (len(h + p), verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        actual = longest_match(trie, host, path)
        assert (actual and (len(actual[0]), actual[1])) == max(matches, default=None)


def test_port_or_userinfo_does_not_bypass_rules(spark):
    urls = (
        "http://me@Bad.example.:8080/x",
        "http://bad.example@good.example/",
        None,
        None,
    )
    pages = with_clashing_columns(
        create_local_df(spark, [(url, 1) for url in urls], "url string, verdict int")
    )
    classified = classify_urls(
        pages, allow=["example"], block=["BAD.example"], default="block"
    )
    assert rows(classified, "host", "rule", "verdict") == [
        *[("", None, "block")] * 2,
        ("bad.example", "BAD.example", "block"),
        ("good.example", "example", "allow"),
    ]
    assert rows(classify_urls(pages.limit(0))) == []


@pytest.mark.parametrize("rule", ["/no/host", "example.org/too/long/to/broadcast"])
def test_invalid_rules_are_rejected(monkeypatch, rule):
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", 20)
    with pytest.raises(ValueError):
        build_trie([], [rule])
