"""Extract the main text of web pages by inferring each host's template from all of its pages.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003. A token is an
element or a text, identified by its path. Its occurrence vector holds its count on each of the
host's pages. Tokens emitted by the same part of a template have equal vectors and form an
equivalence class. A frequent class is valid if its tokens appear in the same order on every page
and it nests inside a single other element. Valid classes form the template, and the variable parts
are its slots. The article is the innermost part of the template that contains nearly all prose in
those slots. Every block on a page is considered, and no element name can exclude the article slot
or its ancestors.

Each vector is reduced to a signature that can be aggregated page by page. This avoids skew even
when one host has a third of all pages, and only its frequent tokens are collected into one row.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.columns import AliasedTable, ColumnOrName, column
from tablegraph.llm.markup import NO_HINT, ROOT, Element, Page, parse_page, signed_hash
from tablegraph.llm.slots import (
    PARAGRAPH_CHARS,
    ArticleSlot,
    find_subtree_roles,
    find_article,
    find_boilerplate_roles,
    compute_subtree_totals,
)
from tablegraph.llm.workers import Columns, make_batch_udf
from tablegraph.operators.joins import lookup_join
from tablegraph.scratch import materialize, save

# With fewer distinct pages than this, long shared text next to the headline may be article content.
_MIN_CONFIDENT_PAGES = 10

_TEXT_TAG = "#text"
_TOKENS_SCHEMA = (
    "array<struct<token: bigint, parent: bigint, tag: string, hint: int, count: int,"
    " prose: bigint>>"
)


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    url: ColumnOrName = "url",
    html: ColumnOrName = "html",
) -> DataFrame:
    """Add ``text``: the article's blocks in page order, one per line, with whitespace collapsed.

    ``templates`` is the output of :func:`infer_templates` and is inferred from ``pages`` by
    default. Elements in the article slot that are marked as menus, ads, comments or similar are
    excluded. Pages with no host or no matching template fall back to single-page extraction. Null
    or empty HTML produces empty text, duplicate rows are preserved, and empty input returns no
    rows.
    """
    if templates is None:
        templates = infer_templates(pages, url=url, html=html)
    aliased = AliasedTable(pages, host=_extract_host(url), html=html)
    extract_udf = make_batch_udf(pages.sparkSession, _extract_batch, "text string")
    joined = lookup_join(aliased.rows, templates, "host", "left")
    return aliased.restore(joined, text=extract_udf("html", "template")["text"])


def infer_templates(
    pages: DataFrame,
    *,
    url: ColumnOrName = "url",
    html: ColumnOrName = "html",
    min_pages: int = 3,
    min_share: float = 0.1,
) -> DataFrame:
    """Return ``host`` and a JSON ``template`` for hosts with at least ``min_pages`` distinct pages.

    A class is frequent if it appears on at least ``min_pages`` pages and ``min_share`` of the
    host's pages. Pages with identical paragraphs are deduplicated, so a widely copied article is
    not mistaken for a template. Rows with a null URL or HTML are ignored, and empty input returns
    no rows.
    """
    spark = pages.sparkSession
    distinct_pages = save(page_tokens(pages, url, html))
    page_counts = materialize(
        distinct_pages.rows.groupBy("host").agg(F.count("*").alias("n_pages"))
    )
    token_stats = token_classes(distinct_pages.rows).filter(
        F.col("support") >= min_pages
    )
    token_struct = F.struct(
        "token", "parent", "tag", "hint", "class", "support", "prose"
    )
    frequent = materialize(
        lookup_join(token_stats, page_counts, "host")
        .filter(F.col("support") >= min_share * F.col("n_pages"))
        .groupBy("host")
        .agg(F.collect_list(token_struct).alias("frequent"))
    )

    class_lookup = frequent.selectExpr(
        "host", "map_from_arrays(frequent.token, frequent.class) AS of"
    )
    unordered = (
        lookup_join(
            distinct_pages.rows.selectExpr("host", "tokens.token AS tokens"),
            class_lookup,
            "host",
        )
        .selectExpr(
            "host", "transform(tokens, t -> struct(t AS token, of[t] AS class)) AS seen"
        )
        .selectExpr(
            "host",
            "seen",
            "explode(array_compact(array_distinct(seen.class))) AS class",
        )
        .selectExpr(
            "host", "class", "xxhash64(filter(seen, s -> s.class = class)) AS order"
        )
        .groupBy("host", "class")
        .agg((F.min("order") != F.max("order")).alias("varies"))
        .filter("varies")
        .groupBy("host")
        .agg(F.collect_list("class").alias("unordered"))
    )
    template_udf = make_batch_udf(spark, _build_templates, "template string")
    hosts = frequent.join(unordered, "host", "left")
    templates = materialize(
        hosts.select(
            "host", template_udf("frequent", "unordered")["template"].alias("template")
        )
    )
    distinct_pages.discard()
    return templates


def page_tokens(pages: DataFrame, url: ColumnOrName, html: ColumnOrName) -> DataFrame:
    """Return ``host``, ``page`` and ``tokens`` (in first-occurrence order) per distinct page."""
    tokenize_udf = make_batch_udf(
        pages.sparkSession, _tokenize, f"page bigint, tokens {_TOKENS_SCHEMA}"
    )
    valid_pages = (
        pages.select(_extract_host(url), column(html)).toDF("host", "html").dropna()
    )
    tokenized = valid_pages.select("host", tokenize_udf("html").alias("parsed")).select(
        "host", "parsed.*"
    )
    return tokenized.groupBy("host", "page").agg(F.min("tokens").alias("tokens"))


def token_classes(tokenized: DataFrame) -> DataFrame:
    """Compute the equivalence ``class``, ``support`` and total ``prose`` of each host's tokens."""
    return (
        tokenized.select("host", "page", F.inline("tokens"))
        .groupBy("host", "token", "parent", "tag", "hint")
        .agg(
            F.bit_xor(F.xxhash64("page", "count")).alias("class"),
            F.count("*").alias("support"),
            F.sum("prose").alias("prose"),
        )
    )


def _extract_host(url: ColumnOrName) -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.nullif(F.lower(F.regexp_extract(column(url), host_pattern, 1)), F.lit(""))


def _text_tokens(page: Page) -> dict[int, int]:
    """Map each role that has text to a hash token of all its text on this page."""
    texts = defaultdict(list)
    for block in page.blocks:
        texts[block.role].append(block.text)
    return {role: signed_hash("\n".join(parts), role) for role, parts in texts.items()}


def _count_prose_by_role(page: Page) -> Counter[int]:
    prose: Counter[int] = Counter()
    for block in page.blocks:
        prose[block.role] += block.prose_chars
    return prose


def _tokenize(sources: pa.Array) -> Columns:
    page_keys, token_lists = [], []
    for source in sources:
        page = parse_page(source.as_py())
        text_tokens = _text_tokens(page)
        direct_prose = _count_prose_by_role(page)
        subtree_prose = compute_subtree_totals(direct_prose, page.elements)
        tokens = []
        for role, parent, tag, hint in page.elements.values():
            tokens.append(
                (role, parent, tag, hint, page.counts[role], subtree_prose[role])
            )
            if role in text_tokens:
                tokens.append(
                    (
                        text_tokens[role],
                        role,
                        _TEXT_TAG,
                        NO_HINT,
                        page.counts[role],
                        direct_prose[role],
                    )
                )
        # Exclude dates, counters and ads from the page's deduplication key.
        boilerplate = find_boilerplate_roles(
            page.elements, find_article(direct_prose, page.elements).anchor
        )
        paragraphs = [
            block
            for block in page.blocks
            if block.prose_chars >= PARAGRAPH_CHARS and block.role not in boilerplate
        ]
        page_keys.append(
            signed_hash("\n".join(block.text for block in paragraphs or page.blocks))
        )
        token_lists.append(tokens)
    return {"page": page_keys, "tokens": token_lists}


def _build_templates(hosts: pa.Array, unordered: pa.Array) -> Columns:
    pairs = zip(hosts.to_pylist(), unordered.to_pylist())
    return {
        "template": [
            json.dumps(_build_template(tokens, set(class_ids or ())))
            for tokens, class_ids in pairs
        ]
    }


def _build_template(tokens: list[dict], unordered: set[int]) -> dict:
    """Build a host's template: its ``fixed`` text tokens and its article ``slot``."""
    by_id = {token["token"]: token for token in tokens}
    parent_classes = defaultdict(set)
    children = defaultdict(list)
    for token in sorted(tokens, key=lambda token: token["token"]):
        parent = by_id.get(token["parent"])
        if token["token"] != ROOT:
            children[token["parent"]].append(token)
        if parent is None or parent["class"] != token["class"]:
            parent_classes[token["class"]].add(parent and parent["class"])
    # A class is properly nested if all of its outermost tokens share one parent class.
    invalid_classes = unordered | {
        class_id
        for class_id, parents in parent_classes.items()
        if len(parents) > 1 or None in parents
    }

    elements: dict[int, Element] = {}
    fixed: dict[int, dict] = {}
    stack = [by_id[ROOT]] if ROOT in by_id else []
    while stack:
        token = stack.pop()
        if token["tag"] != _TEXT_TAG:
            role, parent, tag, hint = (
                token[field] for field in ("token", "parent", "tag", "hint")
            )
            elements[role] = Element(role, parent, tag, hint)
            stack += children[token["token"]]
        elif (
            token["class"] not in invalid_classes
            and token["class"] == by_id[token["parent"]]["class"]
        ):
            fixed[token["token"]] = token
    # Prose in infrequent elements is attributed to their nearest frequent ancestor.
    direct_prose = Counter({role: by_id[role]["prose"] for role in elements})
    for role in elements.keys() - {ROOT}:
        direct_prose[elements[role].parent] -= by_id[role]["prose"]
    n_pages = by_id[ROOT]["support"] if elements else 0
    fixed_prose = {text["parent"]: text["prose"] for text in fixed.values()}
    for role in _find_roles_shared_by_versions(
        direct_prose, fixed_prose, elements, n_pages
    ):
        del fixed_prose[role]
    direct_prose.subtract(fixed_prose)
    return {
        "fixed": sorted(
            token_id
            for token_id, text in fixed.items()
            if text["parent"] in fixed_prose
        ),
        "slot": find_article(direct_prose, elements, n_pages),
    }


def _find_roles_shared_by_versions(
    direct_prose: Counter[int],
    fixed_prose: dict[int, int],
    elements: dict[int, Element],
    n_pages: int,
) -> set[int]:
    """Return the roles whose text is fixed only because the pages are versions of one article.

    This covers every headline, plus the surrounding content if most of its prose is fixed. Text
    shared by many pages with different headlines is treated as template text, unless it is inside
    an ``<article>`` element.
    """
    boilerplate = find_boilerplate_roles(
        elements, find_article(direct_prose, elements, n_pages).anchor
    )
    content_elements = [
        element for role, element in elements.items() if role not in boilerplate
    ]
    headlines = {element.role for element in content_elements if element.tag == "h1"}
    scopes = {element.role for element in content_elements if element.tag == "article"}
    headline_parents = {elements[role].parent for role in headlines}
    if headlines <= fixed_prose.keys():
        scopes |= headline_parents or (
            {ROOT} if not scopes and n_pages < _MIN_CONFIDENT_PAGES else set()
        )
    elif n_pages < _MIN_CONFIDENT_PAGES:
        scopes |= headline_parents - {ROOT}
    prose_totals, fixed_totals = (
        compute_subtree_totals(
            {role: n for role, n in prose.items() if role not in boilerplate}, elements
        )
        for prose in (direct_prose, fixed_prose)
    )
    min_prose = PARAGRAPH_CHARS * n_pages
    body_roles = {
        role
        for role in scopes
        if fixed_totals[role] >= max(prose_totals[role] / 2, min_prose)
    }
    return (
        headlines | find_subtree_roles(body_roles, elements) - boilerplate
    ) & fixed_prose.keys()


@lru_cache(maxsize=256)
def _parse_template(template: str | None) -> tuple[frozenset[int], ArticleSlot]:
    parsed = json.loads(template) if template else {"fixed": (), "slot": (ROOT, ROOT)}
    return frozenset(parsed["fixed"]), ArticleSlot(*parsed["slot"])


def _extract_page_text(source: str, template: str | None) -> str:
    page = parse_page(source)
    fixed, slot = _parse_template(template)
    fixed_roles = (
        {role for role, token in _text_tokens(page).items() if token in fixed}
        if fixed
        else ()
    )
    page.blocks = [block for block in page.blocks if block.role not in fixed_roles]
    prose = _count_prose_by_role(page)
    if slot.article == ROOT or not page.elements.keys() >= set(slot):
        slot = find_article(prose, page.elements)

    article_roles = find_subtree_roles(
        {slot.article}, page.elements
    ) - find_boilerplate_roles(page.elements, slot.anchor)
    # Outside an <article> element, a slot that contains only links is treated as a menu.
    is_article_tag = page.elements[slot.article].tag == "article"
    content_roles = {
        role
        for role in article_roles
        if is_article_tag or prose[role] or page.elements[role].tag == "h1"
    }
    return "\n".join(block.text for block in page.blocks if block.role in content_roles)


def _extract_batch(sources: pa.Array, templates: pa.Array) -> Columns:
    pairs = zip(sources.to_pylist(), templates.to_pylist())
    return {
        "text": [
            _extract_page_text(source or "", template) for source, template in pairs
        ]
    }
