"""Tests for main text extraction using synthetic pages and hosts."""

import random
import re
import time
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rinkside.llm import extraction
from rinkside.llm.article import SiteTemplate, extract_article_text
from rinkside.llm.extraction import RecurrenceThreshold, extract_main_text
from rinkside.llm.markup import Page
from rinkside.session import create_local_df
from tests.llm.corpus import (
    random_text,
    random_sentence,
    collect_sorted,
    with_clashing_columns,
)

BODY = "<p>The first paragraph of the story.</p><p>And its second paragraph.</p>"
TEXT = "Title\nThe first paragraph of the story.\nAnd its second paragraph."
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
HTML_FRAGMENTS = '<p> </p> <div> </div> <article> <h1> <a> </a> <nav> <svg> <!-- <script> < > " = x &amp'


def run_extraction(spark, rows):
    pages = create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return collect_sorted(
        extract_main_text(with_clashing_columns(pages)), "page_id", "text"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text", "just text"),
        pytest.param(
            f"&#{'9' * 5000}; &#xD800;", "\ufffd \ufffd", id="impossible references"
        ),
        (
            "<P>a <b>b</b>c\n\t&amp;&nbsp;&lt;p&gt; &#233;<BR>d<p>1 < 2",
            "a bc & <p> é\nd\n1 < 2",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            "a",
        ),
        ("<p title=\"a > b\" data-x='<p>'>a</p></div></p><p>b<script>cut off", "a\nb"),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<p>a <span class=ad>buy <span>this</span> now</span>b<button>go</p><p>c",
            "a b\nc",
        ),
        ("<p hidden>a<p style='display: none'>b<p>c <svg/>d", "c d"),
    ],
)
def test_parses_html_into_text_blocks(html, text):
    assert extract_article_text(Page(html)) == text


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1>"
        f"</header>{BODY}<div class='shareBar'>Share</div><footer>Tags</footer></article>"
        f"<section id=comments><article>{BODY * 3}</article></section></main><aside>More</aside>",
        f"<body class=has-sidebar><form><div class=cookie-note>We count</div><div class=post>"
        f"<h1>Title</h1>{BODY}</div><div class=sidebar>About us</div></form></body>",
        f"<div>{MENU}</div><div><h1>Title</h1><div>{BODY}</div></div>{MENU}",
        f"<table><tr><td>{MENU}<td><h2>Title</h2>{BODY}</table>",
        f"<div class='page with-sidebar'><main><h2>Title</h2>{BODY}</main><div>About</div></div>",
        f"<article class='post comments-open'><h2>Title</h2>{BODY}</article>",
        f"<div class=content-sidebar-wrap><article><h2>Title</h2>{BODY}</article></div><p>Legal.",
        f"<div><h1>Title</h1>{BODY}</div><article><a href=/next>Another story</a></article>",
        f"<div><h1>Title</h1>{BODY}</div><div id=discussion><h2>Readers</h2>{BODY * 3}</div>",
        f"<header><h1>Site</h1></header><form><h2>Title</h2>{BODY}</form><footer><p>Legal.",
    ],
    ids="elements classes bare table modifier state wrapper teaser discussion form".split(),
)
def test_single_page_extraction_removes_marked_boilerplate_and_keeps_article(html):
    assert extract_article_text(Page(html)) == TEXT


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section><h1>{}</h1><p>{}</section><section>{}</section><section>{}</section>",
        "<div><div><h1>{}</h1><p>{}</div></div><aside>More</aside><div><p>{}</div>{}",
        "<div><h1>{}</h1><p>{}</div><p>{}<p>{}<div class=comments><p>A reader wrote.</div>",
        "<div><h2>{}</h2></div><div><p>{}<p>{}</div><div><p>{}</div>",
        "<div><h2>{}</h2><section id=related-work><p>{}</section><section id=binary-search><p>{}"
        "</section><section id=social-policy><p>{}</section></div>",
        "<article><h1>{}</h1><p>{}<p>{}</article><article><p>{}</article>",
        "<article><header><h2>{}</h2><p>{}</header><p>{}<section id=discussion>{}</article>",
        "<article><h1>{}</h1><ul><li><a href=/x>{}</a></ul><p>{}"
        "<pre><span class='token comment'>{}</span></pre></article>",
        "<div><h1>{}</h1><p>{}<p>{}<ul><li><a href=/x>{}</a></ul></div>",
    ],
    ids="sections nested loose untitled ids articles header code links".split(),
)
def test_keeps_all_article_blocks(layout):
    rng = random.Random(3)
    blocks = ["Title", random_text(rng, 12), random_text(rng, 300), random_text(rng, 1)]
    assert extract_article_text(Page(MENU + layout.format(*blocks))) == "\n".join(
        blocks
    )


def test_removes_boilerplate_between_sections_and_keeps_duplicated_content(spark):
    rng = random.Random(4)
    promo = random_text(rng, 3)
    articles = [(random_sentence(rng), random_text(rng, 12)) for _ in range(4)]
    rows, expected = [], []
    for page_id, (title, lead) in enumerate(articles * 3):
        body = random_text(rng, 40)
        banner = f"<div><p>{promo}</div>"
        html = f"<main><section><h1>{title}</h1><p>{lead}</section>{banner}<section><p>{body}"
        rows.append(
            (page_id, f"http://a.test/{page_id}", f"{html}</section>{banner}</main>")
        )
        expected.append((page_id, f"{title}\n{lead}\n{body}"))
    assert run_extraction(spark, rows) == expected


def test_removes_unmarked_and_dynamic_boilerplate_per_host(spark):
    layouts = [
        "<div>{menu}</div><div><h1>{title}</h1><div>{body}</div>{menu}</div><div>Imprint</div>",
        "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<tr><td>Imprint</table>",
        "<div class=a>{noise}</div><div><h1>{title}</h1>{body}</div><div class=b>{noise}</div>",
        "<div><h1>{title}</h1>{body}</div><div class=comments>{body}{body}</div>",
    ]
    rng, rows, expected = random.Random(5), [], []
    for page_id in range(160):
        title, *paragraphs = blocks = [
            random_text(rng, 2) for _ in range(rng.randint(3, 7))
        ]
        fields = {
            "title": title,
            "body": "".join(f"<p>{text}</p>" for text in paragraphs),
        }
        html = layouts[page_id % 4].format(
            menu=MENU, noise=random_sentence(rng, 5), **fields
        )
        rows.append((page_id, f"http://host{page_id % 4}.test/{page_id}", html))
        expected.append((page_id, "\n".join(blocks)))
    assert run_extraction(spark, rows) == expected


def test_recurring_subtree_removal_matches_reference_counts(spark):
    rng = random.Random(6)
    pages = []
    counts = defaultdict(Counter)
    banners = [
        f"<div class='box'><p>{random_sentence(rng, 4)}</p></div>" for _ in range(12)
    ]
    for page_id in range(90):
        host, banner_html = min(page_id % 9, 3), "".join(
            rng.sample(banners, rng.randrange(5))
        )
        html = f"<body><div><h1>{random_sentence(rng)}</h1><p>{random_text(rng, 9)}</p></div>{banner_html}</body>"
        parts = ["\n".join(part.itertext()) for part in ElementTree.fromstring(html)]
        pages.append((host, html, parts))
        counts[host].update([None, *parts])

    rows = [(n, f"//host{host}.test", html) for n, (host, html, _) in enumerate(pages)]
    pages_df = create_local_df(spark, rows, "page_id bigint, url string, html string")
    expected = [
        "\n".join(
            part
            for part in parts
            if counts[host][part] < max(3, counts[host][None] / 6)
        )
        for host, _, parts in pages
    ]
    result_df = extract_main_text(pages_df, recurring=RecurrenceThreshold(3, 1 / 6))
    assert collect_sorted(result_df, "page_id", "text") == list(enumerate(expected))
    assert (
        20
        < sum(text == "\n".join(parts) for text, (*_, parts) in zip(expected, pages))
        < 70
    )


def test_site_template_is_necessary_and_sufficient_to_clean_sample_pages(
    spark, test_data
):
    rows = [
        [*row.values()]
        for row in pq.read_table(test_data / "sf0.1/pages.parquet").to_pylist()
    ]
    articles = (
        re.search("<article>.*</article>", html, re.DOTALL)[0] for *_, html in rows
    )
    texts = [
        "\n".join(block.text for block in Page(article).blocks) for article in articles
    ]
    assert all(
        extract_article_text(Page(row[2]), SiteTemplate()) != text
        for row, text in zip(rows, texts)
    )

    def obfuscate_markup(html):
        html = re.sub(
            "<(nav|article|footer)>", lambda tag: f"<div class={tag[1][::-1]}>", html
        )
        return re.sub("</(nav|article|footer)>", "</div>", html).replace(
            'class="ad"', "class=da"
        )

    expected = sorted((row[0], text) for row, text in zip(rows, texts))
    assert run_extraction(spark, rows) == expected
    assert (
        run_extraction(spark, ((*row[:2], obfuscate_markup(row[2])) for row in rows))
        == expected
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=30).map(" ".join))
def test_arbitrary_markup_yields_normalized_lines(html):
    lines = extract_article_text(Page(html)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


@pytest.mark.parametrize(
    "piece", ["<div>a", "<a b=", '<a b="', "<!--", "</div>", "<", "<script "]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_article_text(Page(piece * 50_000))
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("broadcast_limit", [10**6, 0], ids=["broadcast", "shuffled"])
def test_removes_unmarked_boilerplate_only_when_it_recurs_on_the_host(
    spark, monkeypatch, many_partitions, broadcast_limit
):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(1)
    promo, footer, quote = (random_sentence(rng) for _ in range(3))
    rows, expected = [], []
    for page_id in range(31):
        blocks = [
            random_sentence(rng),
            random_text(rng, 9),
            *[quote] * (page_id % 4 == 0),
        ]
        banner = f"<div id='b{page_id}'><p>{promo}</p></div>" * (page_id % 3 == 0)
        html = f"<div><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</p>{banner}<p>{footer}</p></div>"
        host = (
            ("https://WWW.one.test:8080", "//me@one.test")[page_id % 2]
            if page_id
            else "two.test"
        )
        rows.append((page_id, f"{host}/{page_id}", html))
        expected.append(
            (page_id, "\n".join(blocks if page_id else [*blocks, promo, footer]))
        )
    assert run_extraction(spark, rows) == expected


def test_keeps_article_when_duplicates_or_revisions_dominate_the_host(spark):
    article = f"<article><h1>Title</h1>{BODY}"
    rows = [
        (n, f"http://copies.test/{n}", f"<nav>{n}</nav>{article}") for n in range(10)
    ]
    rows += [
        (n, f"http://revisions.test/{n}", f"{article}<p>v{n}") for n in range(10, 20)
    ]
    assert run_extraction(spark, rows) == [
        (n, TEXT + f"\nv{n}" * (n >= 10)) for n in range(20)
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    paragraphs = [random_sentence(rng) for _ in range(20_000)]
    cases = [
        (None, "http://a.test", "<p>no id", "no id"),
        (1, "http://a.test", None, ""),
        (2, None, "", ""),
        (3, "", "<nav>only a menu</nav>", ""),
        *[(4, "http://a.test/4", "<div>repeated</div>", "repeated")] * 6,
        (5, "not a url", "<p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    assert run_extraction(spark, (case[:3] for case in cases)) == [
        (n, text) for n, *_, text in cases
    ]
    assert run_extraction(spark, []) == []
