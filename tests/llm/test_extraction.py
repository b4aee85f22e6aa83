"""Tests for main text extraction on generated pages and synthetic sites."""

from __future__ import annotations

import html
import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsift.llm import queries
from feedsift.llm.extraction import BoilerplateOptions, extract_main_text
from feedsift.llm.host_parts import HOST_PART_BYTES, PARTITION_KEYS, partition_pages
from feedsift.llm.html_blocks import text_blocks
from tests.building import table
from tests.comparing import assert_same_rows, records, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
MARKUP = st.sampled_from(
    "< > </ <p> </p> <a <nav> <li> </div> <!-- --> <script> = ' &# 1 x".split()
)


def paragraph(seed):
    return " ".join(prose(seed, 40).split())


def extract_texts(spark, pages, hosts=("example.org",)):
    rows = [
        (n, f"https://{hosts[n % len(hosts)]}/{n}", page)
        for n, page in enumerate(pages)
    ]
    return [
        text
        for (text,) in collect_rows(
            extract_main_text(table(spark, PAGE_SCHEMA, rows)).orderBy("page_id")[
                ["text"]
            ]
        )
    ]


def extract_tag_text(tag, page):
    blocks = re.split(
        "<[^>]*>", re.search(f"<{tag}>(.*?)</{tag.split()[0]}>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_exact_article_text_from_generated_pages(spark, data_dir):
    expected = []
    for page in records(data_dir, "pages"):
        text = extract_tag_text("article", page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, data_dir).drop("n_blocks_removed"), expected
    )


@pytest.mark.parametrize("part_bytes", [HOST_PART_BYTES.default, 1])
def test_detects_template_by_repetition_without_semantic_markup(
    spark, configure, part_bytes
):
    configure(HOST_PART_BYTES.key, part_bytes)
    quotation = paragraph(900)
    articles = [
        [paragraph(2 * n), quotation if n % 9 == 0 else paragraph(2 * n + 1)]
        for n in range(100)
    ]
    pages = [
        f"<div><div>Home</div><div>News</div><div>About us</div></div><div><p>{first}</p>"
        f"<p>Sign up today to read all our stories first</p><p>{second}</p></div>"
        f"<div><div>{paragraph(1_000 + n % 3)}</div></div><div><a href='/{n}'>Next: story {n}</a></div>"
        for n, (first, second) in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == ["\n".join(article) for article in articles]


@pytest.mark.parametrize(
    "part_bytes", [HOST_PART_BYTES.default, 300_000, 100_000, 8_000]
)
def test_thresholds_apply_per_host_regardless_of_partitioning(
    spark, configure, part_bytes
):
    configure(HOST_PART_BYTES.key, part_bytes)
    # With 120 distinct pages, the threshold is 60 for template text and 12 for repeated text outside the article.
    # Each has a counterpart that falls one page short of the threshold.
    template, below_template_threshold, sidebar, below_sidebar_threshold = map(
        paragraph, range(900, 904)
    )
    pages, expected = [], []
    for n in range(120):
        body = [
            paragraph(n),
            paragraph(200 + n),
            *[template] * (n < 60),
            *[below_template_threshold] * (n > 60),
        ]
        side_blocks = [sidebar] * (n % 10 == 0) + [below_sidebar_threshold] * (
            n % 10 == 9 and n > 9
        )
        pages.append(
            "".join(
                f"<div>{''.join(f'<p>{text}</p>' for text in texts)}</div>"
                for texts in (body, side_blocks)
            )
        )
        expected.append(
            "\n".join(
                text for text in body + side_blocks if text not in (template, sidebar)
            )
        )
    rows = [
        (n, "https://example.org/", page)
        for n, page in enumerate(pages + pages[-1:] * 60)
    ]
    result = extract_main_text(
        table(spark, PAGE_SCHEMA, rows), BoilerplateOptions(side_share=0.1)
    )
    assert_same_rows(
        result["page_id", "text"], list(enumerate(expected + expected[-1:] * 60))
    )


def test_removes_repeated_boilerplate_without_semantic_markup(spark, data_dir):
    pages = records(data_dir, "pages")
    generic_html = [
        re.sub(r'<(/?)(?:nav|article|footer|div class="ad")>', r"<\1div>", page["html"])
        for page in pages
    ]
    rows = [
        (page_id, page["url"], generic_html[page_id])
        for page_id, page in enumerate(pages)
    ]
    footer_counts = Counter(extract_tag_text("footer", page["html"]) for page in pages)
    footer_removed = []
    for page_id, text in collect_rows(
        extract_main_text(table(spark, PAGE_SCHEMA, rows))["page_id", "text"]
    ):
        original_html = pages[page_id]["html"]
        advert, article, footer = (
            extract_tag_text(tag, original_html)
            for tag in ('div class="ad"', "article", "footer")
        )
        before, matched, after = text.partition(article)
        assert (
            matched == article
            and before.strip() in ("", advert)
            and after.strip() in ("", footer)
        )
        footer_removed += [not after] * (footer_counts[footer] > 1)
    assert sum(footer_removed) > 0.9 * len(footer_removed) > 0


@pytest.mark.parametrize("part_bytes", [HOST_PART_BYTES.default, 40_000])
def test_removed_blocks_match_brute_force_ngram_count(spark, configure, part_bytes):
    configure(HOST_PART_BYTES.key, part_bytes)
    rng = random.Random(0)
    side_blocks = [
        [" ".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(5)]
        for _ in range(30)
    ]
    token_streams = [
        [
            (token, n)
            for n, line in enumerate(blocks)
            for token in ["<li>", *line.split()]
        ]
        for blocks in side_blocks
    ]
    ngrams = [
        [
            tuple(token for token, _ in tokens[pos : pos + 5])
            for pos in range(len(tokens) - 4)
        ]
        for tokens in token_streams
    ]
    page_counts = Counter(ngram for page_ngrams in ngrams for ngram in set(page_ngrams))
    expected = []
    for page_id, (lines, stream, page_ngrams) in enumerate(
        zip(side_blocks, token_streams, ngrams)
    ):
        repeated_positions = {
            pos + offset
            for pos, ngram in enumerate(page_ngrams)
            if page_counts[ngram] > 1
            for offset in range(5)
        }
        repeated_counts = Counter(stream[pos][1] for pos in repeated_positions)
        retained_lines = [
            line
            for n, line in enumerate(lines)
            if repeated_counts[n] < 0.8 * (len(line.split()) + 1)
        ]
        expected.append("\n".join([paragraph(page_id), *retained_lines]))
    pages = [
        f"<div><p>{paragraph(n)}</div><ul><li>{'<li>'.join(lines)}</ul>"
        for n, lines in enumerate(side_blocks)
    ]
    assert (
        extract_texts(spark, pages) == expected
        and 10 < sum(text.count("\n") for text in expected) < 140
    )


@pytest.mark.parametrize("part_bytes", [HOST_PART_BYTES.default, 40_000])
def test_removes_section_boilerplate_from_short_articles(spark, configure, part_bytes):
    configure(HOST_PART_BYTES.key, part_bytes)
    notice = paragraph(900)
    quotation = paragraph(901)
    rows = []
    expected = []
    for n in range(40):
        story = [f"Short story {n}", *[quotation] * (n % 4 == 0)]
        section, boilerplate = ("health", [notice]) if n < 10 else ("sport", [])
        rows.append(
            (
                n,
                f"https://example.org/{section}/{n}",
                f"<article><p>{'<p>'.join(story + boilerplate)}</article>",
            )
        )
        expected.append((n, "\n".join(story)))
    assert_same_rows(
        extract_main_text(table(spark, PAGE_SCHEMA, rows))["page_id", "text"], expected
    )


def test_duplicate_pages_are_spread_across_partitions_and_counted_once(
    spark, configure, any_limits
):
    configure(HOST_PART_BYTES.key, 40_000)
    rows = [
        (n, "https://example.org/", f"<p>{paragraph(min(n, 40))}") for n in range(240)
    ]
    partitioned, split_hosts = partition_pages(table(spark, PAGE_SCHEMA, rows))
    sizes = collect_rows(partitioned.groupBy(*PARTITION_KEYS, "counted").count())
    assert max(size for *_, size in sizes) <= 40 and collect_rows(
        split_hosts[["n_pages"]]
    ) == [(41,)]
    assert (
        sum(size for _, part, n_counted_parts, size in sizes if part < n_counted_parts)
        == 41
    )


def test_all_passes_reuse_one_page_shuffle(spark, configure, data_dir):
    configure(HOST_PART_BYTES.key, 50_000)
    result = queries.page_texts(spark, data_dir)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        plan.count("ArrowEvalPython") == 1 and plan.count("FlatMapCoGroupsInArrow") == 2
    )


def test_counts_repetition_only_across_distinct_pages_of_same_host(spark):
    pages = [f"<p>{paragraph(n)}</p><p>{paragraph(100)}</p>" for n in range(8)]
    full_texts = [f"{paragraph(n)}\n{paragraph(100)}" for n in range(8)]
    assert (
        extract_texts(spark, pages, [f"{n}.example.org" for n in range(8)])
        == full_texts
    )
    assert extract_texts(spark, pages, ["example.org", "WWW.example.org:80"]) == [
        paragraph(n) for n in range(8)
    ]
    assert extract_texts(spark, pages[:1] * 8) == full_texts[:1] * 8


def test_preserves_article_duplicated_across_pages(spark):
    pages = [
        f"<div class=ad>offer {n}</div><article><p>{paragraph(1)}</article>"
        for n in range(8)
    ]
    quoting_page = f"<article><p>{paragraph(1)}<p>{paragraph(2)}</article>"
    assert extract_texts(spark, [*pages, quoting_page]) == [
        *[paragraph(1)] * 8,
        f"{paragraph(1)}\n{paragraph(2)}",
    ]


def test_extracts_expected_text_from_markup_examples(spark):
    cases = {
        "<title>t</title><script>'</p>'</script><!-- <p>c --><P>a &amp;\n\t<B>b</B>c&#33;<p>d<br>e": "a & bc!\nd\ne",
        "<header>site</header><article><header><h1>T</h1></header>body<footer>by</footer></article>": "T\nbody",
        "<article>post<div id='comments'><article>reply</article></div></article><p>stray": "post",
        "<form><div><article>wrapped</article></div>search</form>": "wrapped",
        "<div class='page has-sidebar'><p>a <span class=ad>buy</span>b</p><aside>c</aside></div>": "a b",
        "<p class='cookie-notice'>agree<p title='>'>1 < 2<p hidden>x": "1 < 2",
        "<main><p>text</p><form><label>mail</label><button>go</button></form></main><div>other</div>": "text",
        "<article><section id='related-work'>a</section><h2 id='binary-search'>b<h2 id=search>c": "a\nb\nc",
        "<article>a<div class='share-this'>b</div><div id='related-posts'>c</div></article>": "a",
        "<div class='content-sidebar-wrap'><p>the story</p><div class='sidebar'>more</div></div>": "the story",
        "<form><nav>home</nav><p>the story</p><label>mail</label></form>": "the story",
        "<main><p>story</p></main><article>a much longer teaser</article>": "story",
        "<div><p>a story without any markup</p></div><article>teaser</article>": "a story without any markup",
        "<article>story</article><article class='comment'>a much longer comment</article>": "story",
        "<article></article><form><p>a long word on our newsletter</form>": "",
        "<nav>never closed<article>story</article>": "story",
        "<nav>only a menu</nav>": "",
        "plain text": "plain text",
    }
    assert extract_texts(
        spark, list(cases), [f"{n}.example.org" for n in range(len(cases))]
    ) == list(cases.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(MARKUP).map("".join))
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(page):
    assert all(text and text == text.strip() for text, *_ in text_blocks(page)[0])


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<div>",
        "</p>",
        "<!--",
        "<a b='",
        "<script ",
        "&#" + "9" * 5_000,
        "<p><b>",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    text_blocks(piece * (400_000 // len(piece)))
    assert time.process_time() - start_time < 5


def test_handles_edge_case_inputs(spark):
    long_text = "word " * 100_000
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "no url", f"<p>{long_text}"),
        (3, None, "<p>twin"),
        (3, None, "<p>twin"),
    ]
    assert_same_rows(
        extract_main_text(with_conflicting_columns(table(spark, PAGE_SCHEMA, rows)))[
            "page_id", "url", "text"
        ],
        [
            (None, None, ""),
            (1, "", ""),
            (2, "no url", long_text.strip()),
            (3, None, "twin"),
            (3, None, "twin"),
        ],
    )
    assert extract_texts(spark, [None]) == [""] and extract_texts(spark, []) == []
