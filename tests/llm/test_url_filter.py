import pytest

from simtally.llm.url_filter import UNWANTED_URLS, WANTED_URLS, judge_urls, train_url_model


@pytest.fixture(scope="module")
def model(spark):
    rows = [(u, 1.0) for u in UNWANTED_URLS] + [(u, 0.0) for u in WANTED_URLS]
    return train_url_model(spark.createDataFrame(rows, "url string, unwanted double"))


def test_rules_and_parts(spark, model):
    urls = [
        ("https://Shop.Example.COM/en/1?x=/es/", "shop.example.com", "/en/1", "example.com/en/", "block"),
        ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://a.www.example.com/en/2#t", "a.www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("http://example.com/EN/2", "example.com", "/EN/2", "com/", "allow"),
        ("http://notexample.com/en/2", "notexample.com", "/en/2", "com/", "allow"),
        ("ftp://x.net/es/ab://c", "x.net", "/es/ab://c", "net/es/", "block"),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://example.com?q", "example.com", "", None, None),
        ("example.com/en/1", "", "", None, None),
        (None, "", "", None, None),
        ("", "", "", None, None),
        ("http://" + "a" * 50_000 + ".org/", "a" * 50_000 + ".org", "/", None, None),
    ]
    pages = spark.createDataFrame([(i, u[0], "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, features string")
    got = {r.page_id: r for r in judge_urls(pages, model).collect()}
    assert len(got) == len(urls)
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), model).count() == 0


def test_classifier_on_urls_it_has_not_seen(spark, model):
    bad = ["https://casino-royal.test.org/a/1", "http://x.adult-xx.test.org/b", "https://spam-farms.test.org/c", "http://big-free-bets.test.org/"]
    good = ["https://museum.test.org/a/1", "http://x.library-news.test.org/b", "https://gardening.test.org/c", "http://weather-maps.test.org/"]
    pages = spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, model).collect()}
    assert [got[i] for i in range(8)] == ["block"] * 4 + ["allow"] * 4
