"""Test main-text extraction on generated pages with known articles and on edge-case markup."""

from __future__ import annotations

import html
import json
import re
from collections import defaultdict

import pytest
from tablegraph.llm.markup import parse_page
from tablegraph.llm.templates import (
    infer_templates,
    extract_main_text,
    page_tokens,
    token_classes,
)
from tests.llm.conftest import generate_text

PAGE_SCHEMA = (
    "page_id bigint, url string, html string, host string, template string, text string"
)


def extract_article_text(source: str | None) -> str:
    article_match = re.search("<article>(.*)</article>", source or "", re.DOTALL)
    blocks = re.split("</?(?:p|h1|br)>", article_match[1]) if article_match else []
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


def make_page_without_class_hints(seed: int) -> tuple[str, str]:
    """Return the HTML and article text of a synthetic page with non-semantic class names."""
    title, *paragraphs = generate_text(seed, 4), *(
        generate_text(9 * seed + n, 40) for n in range(1 + seed % 3)
    )
    source = (
        f"<div class=a><ul><li><a href=/>Home</a><li><a href=/x>{generate_text(seed, 2)}</a></ul></div>"
        f"<div class=b><p>{generate_text(0, 300, 'xb')}</div>"
        f"<div class=c><h1>{title}</h1><div class=d>Tell a friend</div>"
        f"<div class=e><p>{'<p>'.join(paragraphs)}</div></div><div class=f>Visitor {seed}</div>"
    )
    return source, "\n".join([title, *paragraphs])


def extract_page_texts(table, pages: list[tuple]) -> dict:
    rows = [
        (page_id, url, source, "mine", "mine", "old")
        for page_id, (url, source) in enumerate(pages)
    ]
    extracted = extract_main_text(table(rows, PAGE_SCHEMA)).collect()
    assert len(extracted) == len(rows) and all(
        row.host == row.template == "mine" for row in extracted
    )
    return {row.page_id: row.text for row in extracted}


def test_template_separates_article_from_unlabelled_boilerplate(table, either_size):
    pages = [make_page_without_class_hints(seed) for seed in range(1, 13)]
    pages += [pages[0]] * 30
    texts = extract_page_texts(
        table,
        [("https://Site.example/x", source) for source, _ in pages]
        + [(None, pages[0][0])],
    )
    assert [texts[page_id] for page_id in range(len(pages))] == [
        article for _, article in pages
    ]
    assert "Tell a friend" in texts[len(pages)] or "ö" in texts[len(pages)]


def test_token_class_with_inconsistent_order_is_excluded_from_template(table):
    def make_page_row(page_id: int, swapped: bool) -> tuple:
        parts = ["<div class=x>Always</div>", "<div class=y>Here</div>"]
        source = "".join(
            parts[::-1] if swapped else parts
        ) + f"<p>{generate_text(page_id, 30)}" * (1 + page_id)
        return (
            page_id,
            f"//{'moving' if page_id >= 4 else 'still'}.example",
            source,
            None,
            None,
            None,
        )

    templates = infer_templates(
        table([make_page_row(n, n == 7) for n in range(8)], PAGE_SCHEMA)
    ).collect()
    fixed_counts = {
        row.host: len(json.loads(row.template)["fixed"]) for row in templates
    }
    assert fixed_counts == {"still.example": 2, "moving.example": 0}


def test_extracts_text_from_standalone_and_edge_case_pages(table):
    long_text = generate_text(1, 100_000)
    cases = {
        None: "",
        "": "",
        "just 1 < 2 &amp; text": "just 1 < 2 & text",
        "<p>a<b>b</b>\n c<br>d<p title='x>y'>e&#233;&nbsp;f"
        "<!-- <p>no --><script>'</p>'</script>": "ab c\nd\neé f",
        "<header>Site</header><main class='has-sidebar'><article><header><h1>Title</h1></header>"
        "<ul><li>one<li><a href=x>two</a></ul><div class='adSlot'>Buy</div><form>Name</form>"
        "<section id=comments><article>Nice</article></section></article><aside>More</aside></main>"
        "<div class=cookie-notice>Cookies</div><footer>End</footer>": "Title\none\ntwo",
        "<table><tr><td>a<td>b<tr><td>c</table></div></span>": "a\nb\nc",
        "<div>" * 5000 + "deep" + "<a " * 5000: "deep",
        f"<article><p>{long_text}": long_text,
    }
    texts = extract_page_texts(table, [(None, source) for source in cases])
    assert [texts[page_id] for page_id in range(len(cases))] == list(cases.values())


def test_element_roles_ignore_numeric_id_suffixes():
    first, second = (
        parse_page(f"<div id=post-{n}><p>x").elements for n in (1001, 1002)
    )
    assert first == second


def test_token_classes_group_tokens_by_occurrence_vector(table):
    sources = [
        make_page_without_class_hints(n)[0]
        + "<dl><dt>Tag<dd>x</dl>" * (n % 3)
        + "<pre>code</pre>" * (n % 2)
        for n in range(1, 13)
    ]
    pages = list(map(parse_page, sources))
    by_vector = defaultdict(set)
    by_class = defaultdict(set)
    for role in {role for page in pages for role in page.elements}:
        by_vector[tuple(page.counts[role] for page in pages)].add(role)

    pages_df = table(
        [("//a.example", source) for source in sources], "url string, html string"
    )
    for row in (
        token_classes(page_tokens(pages_df, "url", "html"))
        .filter("tag != '#text'")
        .collect()
    ):
        by_class[row["class"]].add(row.token)

    assert len(by_vector) > 3
    assert sorted(map(sorted, by_class.values())) == sorted(
        map(sorted, by_vector.values())
    )
