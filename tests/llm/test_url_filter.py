"""Url filter: the longest rule decides, and labelled templates decide for the rest."""

from agriprice.llm import url_filter

RULES = [("com", "/", "allow"), ("shop.com", "/ads/", "block"), ("www.shop.com", "/ads/", "allow"), ("org", "/x/1", "block"), ("org", "/y/1", "allow")]


def test_addresses_and_rules(spark):
    cases = {
        "http://A.Shop.COM/ads/1?q=/x#y": ("a.shop.com", "/ads/1", "shop.com/ads/", "block"),
        "https://www.shop.com/ads/1": ("www.shop.com", "/ads/1", "www.shop.com/ads/", "allow"),
        "ftp://myshop.com/ads/": ("myshop.com", "/ads/", "com/", "allow"),
        "http://com/": ("com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?b=c://d/e": ("a.com", "", None, "allow"),
        "http://É.net/É\n/x": ("É.net", "/É\n/x", None, "allow"),
        "a.com/x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://" + "a" * 50_000 + "/" + "b/" * 20_000: ("a" * 50_000, "/" + "b/" * 20_000, None, "allow"),
    }
    df = spark.createDataFrame([(u, 1, "x", "y") for u in cases], "url string, pages int, template string, segment string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(df.drop("template"), RULES).collect()}
    assert got == cases
    assert url_filter.judge(df.limit(0).select("url"), RULES).count() == 0


def test_templates_follow_their_labels(spark):
    """Rules know the numbers that begin with 1, a ninth of all; the other pages follow them."""
    urls = [f"http://{host}/{part}/{n}" for host in ("a.org", "b.org") for part in "xyz" for n in range(10, 1000)]
    urls += [f"http://c.org/x/{n}" for n in (10, 11, 12, 20)]  # too few labels
    out = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), RULES).collect()
    for r in out:
        blocked = r.path.startswith("/x/") and (r.host != "c.org" or r.path.startswith("/x/1"))
        assert (r.verdict == "block") == blocked, r
    assert {r.template for r in out if r.host == "a.org"} == {"/x/*", "/y/*", "/z/*"}


def test_rare_segments_vary_and_like_branches_merge(spark):
    urls = [f"http://a.net/{part}/{word}" for part in ("de", "en") for word in (f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400))]
    urls += [f"http://a.net/{word}" for word in ("p", "q")] + ["http://a.net/de/x/y/z/too/deep"]  # the only page there keeps its words
    out = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), RULES).collect()
    assert {r.template for r in out} == {"/de|en/*", "/*", "/de|en/*/y/z/*"}
