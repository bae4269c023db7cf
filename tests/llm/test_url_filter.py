import re

from payrail.llm.url_filter import SPAM_PATTERNS, judge_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
URLS = [None, "", "no scheme", "http://", "https://example.com", "https://example.com/", "HTTP://WWW.Example.COM/en/1?x#y",
        "http://a.example.com/en/", "http://a.example.com/EN/", "http://notexample.com/en/1", "http://x.net/es/2", "http://x.net/esp",
        "http://net/es/", "http://m.casino-win.example.org/x", "http://casino.org/win", "http://free-bets.org?y=http://z.com/",
        "http://adsxtrack.org/", "http://ok.org/a?b=spam-farm", "http://..com//a", "http://a.com?x/", "http://Casino-Win.example.org/", "http://blog.adult-x.example.net", "http://x.org/Cheap-Pills/1",
        "http://adulthood.org/", "http://x.org/adult", "a://b://c.com/", "http://ünï.org/é\n/x"]


def by_brute_force(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(rule, verdict) for verdict, rule in RULES
            if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    if fits:
        return host, path, *max(fits, key=lambda r: len(r[0]))
    blocked = any(re.search(p, host + path, re.A) for p, _ in SPAM_PATTERNS)
    return host, path, None, "block" if blocked else "allow"


def test_verdicts_equal_brute_force(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "1 as word", "2 as verdict")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert found == {i: by_brute_force(u) for i, u in enumerate(URLS)}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_spam_hosts_are_blocked_in_any_case(spark):
    urls = ["http://Casino-Win.example.org/", "http://casino-win.example.org", "http://blog.adult-x.example.net/a", "http://news.example.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [r.verdict for r in sorted(judge_urls(pages, RULES).collect())] == ["block", "block", "block", "allow"]


def test_every_pattern_needs_its_words():
    """A pattern is only tried on addresses with its words, so they must be in it."""
    for pattern, words in SPAM_PATTERNS:
        assert words and all(word in pattern for word in words)
