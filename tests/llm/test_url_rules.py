"""URL verdicts against a scan of all rules for each address."""

import itertools

import numpy as np

from gatewatch.llm.url_rules import RuleTable, judged_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_equals_scan_of_all_rules(spark):
    hosts = ["com", "example.com", "WWW.Example.com", "a.www.example.com", "badexample.com", "x.net", "NET", "É.net", "", "a..com"]
    tails = ["", "/", "/en/", "/en", "/en/x?y#z", "/es/1", "?a=/en/", "#/en/", "/fr/://x", "/EN/", "\n/en/"]
    urls = [f"{s}{h}{t}" for s, h, t in itertools.product(["http://", "", "x\n://"], hosts, tails)] + [None, "", "://"]
    pages = spark.createDataFrame([(i, u, "r", "v") for i, u in enumerate(urls)] + [(None, urls[0], "r", "v")],
                                  "page_id long, url string, rule string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judged_urls(pages, RULES).collect()}
    assert found == {i: expected(u) for i, u in enumerate(urls)} | {None: expected(urls[0])}


def test_colliding_digests_are_told_apart_by_the_stored_text(tmp_path):
    RuleTable.write(RULES, str(tmp_path / "rules"))
    table = RuleTable(str(tmp_path / "rules"))
    # As if the first two rules had the digest of the rule looked up.
    wanted = table._rule(1).decode()
    host, path = wanted.split("/", 1)
    table.digests = np.concatenate([table.digests[1:2], table.digests[1:]])
    assert table.longest([host], ["/" + path])[0][0] == wanted


def test_no_rules_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in judged_urls(pages, []).collect()] == [(1, "a.com", "/", None, "allow")]
    assert judged_urls(pages.limit(0), RULES).collect() == []
