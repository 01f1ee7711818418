from flowlens.llm.url_templates import judge_pages, page_verdicts

PAGES = "page_id long, url string, good int, host int, template string"


def judged(spark, rows):
    pages = spark.createDataFrame([(i, u, g, 1, "x") for i, (u, g) in enumerate(rows)], PAGES)
    return {r.page_id: r for r in judge_pages(pages).collect()}


def test_parts_and_rules(spark):
    urls = ["https://WWW.Example.com/en/a?x=/b", "http://m.example.com/en/1#top", "http://example.com/de/", "ftp://shop.net/fr/",
            "http://planet/es/x", "http://a.com", "http://a.com?b://c/d", "no scheme", None, "http://É.NET/es/é\n/x", "http://xcom/"]
    got = judged(spark, [(u, None) for u in urls])
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("m.example.com", "/en/1", "example.com/en/", "block"),
        ("example.com", "/de/", "com/", "allow"), ("shop.net", "/fr/", "net/fr/", "block"), ("planet", "/es/x", None, "allow"),
        ("a.com", "", None, "allow"), ("a.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("É.net", "/es/é\n/x", "net/es/", "block"), ("xcom", "/", None, "allow")]


def test_bad_branch_is_rejected_and_similar_ones_merge(spark):
    rows = [(f"http://site.org/{part}/{i}", None if i % 3 else int(part != "spam" and i % 30 > 0))
            for part in ("news", "spam", "sport", "blog") for i in range(120)]
    got = judged(spark, rows + rows[:1])
    assert {r.template for r in got.values()} == {"/*/*", "/spam/*"}
    assert all((r.verdict == "block") == ("/spam/" in r.path) for r in got.values()) and len(got) == 481


def test_bad_branch_is_rejected_among_many_sections(spark):
    rows = [(f"http://site.org/{part}/{i}", None if i % 3 else int(part != "spam"))
            for part in ["spam", *(f"section{n}" for n in range(40))] for i in range(60)]
    got = judged(spark, rows)
    assert {r.template for r in got.values()} == {"/*/*", "/spam/*"}
    assert all((r.verdict == "block") == ("/spam/" in r.path) for r in got.values())


def test_bad_branch_is_rejected_at_any_depth(spark):
    rows = [(f"http://site.org/a/b/c/d/{part}/{i}", int(part != "spam")) for part in ("news", "spam", "sport", "x") for i in range(60)]
    got = judged(spark, rows + [("http://site.org/a/b/c/d/spam/new", None)])
    assert all((r.verdict == "block") == ("/spam/" in r.path) for r in got.values()) and len(got) == 241


def test_whole_table_and_empty_table(spark, small):
    found = page_verdicts(spark, small)
    assert found.count() == spark.read.parquet(f"{small}/pages.parquet").count()
    assert found.where("purity IS NULL OR verdict IS NULL").count() == 0
    assert judge_pages(spark.createDataFrame([], PAGES)).count() == 0
