"""Test per-site boilerplate line removal against hand-computed results."""

from callsheet.llm.lines import BoilerplateConfig, boilerplate_report, drop_boilerplate
from tests.llm.support import documents, edge_case_rows
from tests.support import to_multiset, physical_plan

BOILERPLATE_RULE = BoilerplateConfig(max_share=0.5, min_pages=2)
# Each case is ((doc_id, text, source), number of lines removed, expected text).
CASES = [
    ((1, "Menu\nhalf\n\nfirst", "big"), 1, "half\n\nfirst"),
    ((2, " Menu\t\r\nhalf\n\nMenu", "big"), 2, "half\n"),
    ((3, "Menu", "big"), 1, ""),
    ((4, "echo\necho\necho\n\nmenu", "big"), 0, "echo\necho\necho\n\nmenu"),
    ((5, "Menu", "alone"), 0, "Menu"),
    ((6, "Menu\nours", "mixed"), 0, "Menu\nours"),
    ((7, "Menu\ntheirs", "mixed"), 0, "Menu\ntheirs"),
    ((8, None, "mixed"), 0, None),
    ((9, "", "mixed"), 0, ""),
    ((None, "Footer\na", None), 1, "a"),
    ((None, "b\nFooter", None), 1, "b"),
    ((10, "twice", "copied"), 1, ""),
    ((10, "twice", "copied"), 1, ""),
]


def test_removes_only_lines_above_site_frequency_threshold(spark, each_plan):
    report = boilerplate_report(
        documents(spark, [row for row, _, _ in CASES]), BOILERPLATE_RULE
    )
    expected = [
        (doc_id, 0 if text is None else text.count("\n") + 1, n_removed, cleaned_text)
        for (doc_id, text, _), n_removed, cleaned_text in CASES
    ]
    assert to_multiset(report) == to_multiset(expected)
    assert not any(
        keyword in physical_plan(report) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_site_can_be_derived_from_url_host(spark):
    urls = [
        "https://a.example/1",
        "http://A.example/2?x",
        "https://b.example/",
        "no url",
    ]
    pages = documents(spark, [(n, f"Home\n{n}", url) for n, url in enumerate(urls)])
    config = BoilerplateConfig("lower(try_parse_url(source, 'HOST'))", 0.5, 2)
    texts = [
        row.text for row in drop_boilerplate(pages, config).orderBy("doc_id").collect()
    ]
    assert texts == ["0", "1", "Home\n2", "Home\n3"]


def test_preserves_edge_case_texts_and_extra_columns(spark):
    pages = documents(spark, edge_case_rows())
    cleaned = drop_boilerplate(pages, BOILERPLATE_RULE)
    assert cleaned.dtypes == pages.dtypes
    assert to_multiset(cleaned) == to_multiset(pages)


def test_handles_any_number_of_boilerplate_lines_per_site(spark):
    sizes = [*range(1, 18), 100_000]
    rows = [
        (
            size,
            "\n".join(f"menu {n}\nown {page} {n}" for n in range(size)),
            f"site {size}",
        )
        for size in sizes
        for page in range(2)
    ]
    report = boilerplate_report(documents(spark, rows), BOILERPLATE_RULE)
    counts = report.selectExpr("doc_id", "n_removed", "contains(text, 'menu')")
    assert to_multiset(counts) == to_multiset(
        [(size, size, False) for size in sizes] * 2
    )
