"""All pages in these tests are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadswing.llm.ballots import read_page
from loadswing.llm.extraction import extract_main_text
from loadswing.llm.queries import main_texts
from loadswing.sources.tables import read_table
from tests.helpers import make_df
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_SENTENCE = "A sentence that is long enough to outweigh the others around it."
ARTICLE_HTML = f"<p>{LONG_SENTENCE}</p>" * 3
ARTICLE_TEXT = "\n".join([LONG_SENTENCE] * 3)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
PAGE_TEMPLATE = f"<div><h1><a href=/>Site</a></h1></div><nav>{MENU_HTML}</nav>{{}}<footer>Imprint</footer>"

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": ("just  1 < 2 text", "just 1 < 2 text"),
    "all furniture": ("<nav>Home</nav><footer>Imprint</footer>", ""),
    "references": ("<p>a &amp;lt; b&nbsp;&#233;&#xE9; &lt;p&gt;", "a &lt; b éé <p>"),
    "inline tags": (
        "<P>un<b>broken</B>\n <a href='a>b'>link</a> here<br>next",
        "unbroken link here\nnext",
    ),
    "scripts": (
        '<title>t</title><script>"</p>"</script><!-- <p>no --><p>a<style>p{}',
        "a",
    ),
    "unclosed": (
        "<article><p><b>one<p class=ad>buy<p>two</i></div><ul><li>x<li>y",
        "one\ntwo\nx\ny",
    ),
    "inside the article": (
        "<article><header><h1>Title</h1><p>By someone</p></header><p>one<button>Like</button></p>"
        "<div class='ad-slot'>buy</div><form>Sign up</form><p hidden>no</p><p>two</p>"
        f"<section id=comments><article>{LONG_SENTENCE}</article></section></article>",
        "Title\none\ntwo",
    ),
    "wrapped page": (
        f"<form><div class='has-sidebar'><header>Site</header><div><h1>Title</h1><div>{LONG_SENTENCE}</div>"
        "</div><div role=complementary>More</div></div></form>",
        f"Title\n{LONG_SENTENCE}",
    ),
    "nameless menu": (
        f"<div><ul><li><a>Home</a><li><a>News</a></ul><p>{LONG_SENTENCE}</p></div>",
        LONG_SENTENCE,
    ),
    "table layout": (
        f"<table><tr><td>Left<td><p>{LONG_SENTENCE}<p>End<tr><td>Foot</table>",
        f"{LONG_SENTENCE}\nEnd",
    ),
    "state class": (
        PAGE_TEMPLATE.format(
            f"<article class='post comments-open'><h2>Title</h2>{ARTICLE_HTML}</article>"
        ),
        f"Title\n{ARTICLE_TEXT}",
    ),
    "page in a form": (
        f"<form>{PAGE_TEMPLATE.format(f'<div><h2>Title</h2>{ARTICLE_HTML}</div>')}</form>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "untitled page in a form": (
        f"<form>{PAGE_TEMPLATE.format(f'<div>{ARTICLE_HTML}</div>')}</form>",
        ARTICLE_TEXT,
    ),
    "post in a widget": (
        f"<h1>Site</h1><div class='widget Blog'><h3>Title</h3>{ARTICLE_HTML}</div>"
        f"<div class='widget Profile'><h3>About me</h3><p>{LONG_SENTENCE}</div>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "ids that spell headings": (
        f"<article><h1>Title</h1>{ARTICLE_HTML}<section id=social-history><p>One.</section>"
        "<h2 id=related-work>Related work</h2><h2><span id=Navigation>Navigation</span></h2>"
        f"<section id=cookies><h2>Cookies</h2><p>{LONG_SENTENCE}</section>"
        f"<section id=comments><h2>Comments</h2>{ARTICLE_HTML * 9}</section></article>",
        f"Title\n{ARTICLE_TEXT}\nOne.\nRelated work\nNavigation\nCookies\n{LONG_SENTENCE}",
    ),
    "lead and sources": (
        f"<article><header><h1>Title</h1><p>What it is all about.</header>{ARTICLE_HTML}"
        "<ul><li><a href=/a>First source</a><li><a href=/b>Second source</a></ul></article>",
        f"Title\nWhat it is all about.\n{ARTICLE_TEXT}\nFirst source\nSecond source",
    ),
    "comment in a listing": (
        f"<article>{ARTICLE_HTML}<pre>x = 1 <span class=comment># why</span></pre></article>",
        f"{ARTICLE_TEXT}\nx = 1 # why",
    ),
    "camel case": (
        f"<article><div class=adSlot>Buy</div>{ARTICLE_HTML}<div class=commentList>{ARTICLE_HTML * 9}</div>",
        ARTICLE_TEXT,
    ),
    "inline advert": (
        "<p><i class=ad>Buy</i> one <i class=ad>it</i>two<i class=ad>!",
        "one two",
    ),
    "title beside the body": (
        PAGE_TEMPLATE.format(
            f"<div><div><h1>Title</h1><p>What it is all about.</div><div><article>{ARTICLE_HTML * 3}"
            "</article></div><div>Print</div></div>"
        ),
        "\n".join(["Title", "What it is all about.", *[ARTICLE_TEXT] * 3]),
    ),
    "paths that differ far up": (
        "".join(
            f"<div class={name}>{'<div class=box>' * 20}{text}{'</div>' * 21}"
            for name, text in (("story", ARTICLE_HTML), ("teaser", "More"))
        ),
        ARTICLE_TEXT,
    ),
    "no article": (
        f"<div class=ad>{LONG_SENTENCE}</div><article></article><aside><h3>About</h3>{ARTICLE_HTML}</aside>",
        "",
    ),
    "long section after an introduction": (
        PAGE_TEMPLATE.format(
            f"<div><h2>Title</h2><p>{LONG_SENTENCE}<section><h2>Part</h2>{ARTICLE_HTML * 9}</div>"
        ),
        "\n".join(["Title", LONG_SENTENCE, "Part", *[ARTICLE_TEXT] * 9]),
    ),
    "text parted by an advert": (
        PAGE_TEMPLATE.format(
            f"<div><div class=x>{ARTICLE_HTML * 3}</div><div class=ad>Buy</div><div>{LONG_SENTENCE}</div></div>"
        ),
        "\n".join([*[ARTICLE_TEXT] * 3, LONG_SENTENCE]),
    ),
    "articles within an article": (
        f"<article><h1>Live</h1><p>{LONG_SENTENCE}<article><h2>Noon</h2>{ARTICLE_HTML * 9}</article></article>",
        "\n".join(["Live", LONG_SENTENCE, "Noon", *[ARTICLE_TEXT] * 9]),
    ),
    "small print after a titled text": (
        f"<div><div><h2>Title</h2>{ARTICLE_HTML * 3}</div><p>All rights are reserved.</div>",
        "\n".join(["Title", *[ARTICLE_TEXT] * 3]),
    ),
    "small print beside the main part": (
        f"<main><h1>Title</h1><p>{LONG_SENTENCE}</main><div class=x>{ARTICLE_HTML * 3}</div>",
        f"Title\n{LONG_SENTENCE}",
    ),
    "layout named after its sidebar": (
        PAGE_TEMPLATE.format(
            f"<div class=right-sidebar><div>{ARTICLE_HTML}</div><aside>{LONG_SENTENCE}</aside></div>"
        ),
        ARTICLE_TEXT,
    ),
    "long sidebar with a box of its own": (
        f"<div>{LONG_SENTENCE}</div><div class=sidebar>{ARTICLE_HTML}<div class=sidebar-box>More</div></div>",
        LONG_SENTENCE,
    ),
    "suspect name on the only article": (
        PAGE_TEMPLATE.format(
            f"<article class='post sponsored'>{ARTICLE_HTML}</article>"
        ),
        ARTICLE_TEXT,
    ),
    "comment as the only article": (
        f"<div>{LONG_SENTENCE}</div><article class=comment>{ARTICLE_HTML}</article>",
        LONG_SENTENCE,
    ),
    "menu without its end tag": (
        f"<nav>{MENU_HTML}<div><h2>Title</h2>{ARTICLE_HTML}</div>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "self-closed raw text": (
        "<p>one<svg><title/></svg><iframe src='x' /><p>two<script src=x/>no</script>",
        "one\ntwo",
    ),
    "bookmark left open": (
        f"<div><a name=top>{ARTICLE_HTML}</div><div>Print</div>",
        ARTICLE_TEXT,
    ),
    "subtitle, linked cell and credit": (
        "<article><header><h1>Title</h1><p class=subtitle>In brief</header><table><tr><td>"
        f"<a href=a>One</a> <a href=b>two</a></table><blockquote>{ARTICLE_HTML}<footer>A poet</footer>",
        f"Title\nIn brief\nOne two\n{ARTICLE_TEXT}\nA poet",
    ),
    "comments known by their heading": (
        f"<article><h1>Title</h1>{ARTICLE_HTML}<section><h2>Comments</h2><p>{LONG_SENTENCE}</section>"
        f"<section><h2>3 Comments</h2>{ARTICLE_HTML * 3}</section><div><h3>Leave a Reply</h3></div>",
        f"Title\n{ARTICLE_TEXT}\nComments\n{LONG_SENTENCE}",
    ),
    "furniture known by other attributes": (
        f"<article>{ARTICLE_HTML}<i class=sr-only>New window</i><div itemprop=comment>{LONG_SENTENCE}</div>"
        "<div aria-label=Advertisement>Buy</div><div data-ad-slot=1>Buy</div></article>",
        ARTICLE_TEXT,
    ),
    "equal scores": (
        "<article class=a>one</article><article class=b>two</article>",
        "one",
    ),
    "deep": ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    "long": (
        f"<main>{'<p>word' * 100_000}" + "<a x='" * 20_000,
        "\n".join(["word"] * 100_000),
    ),
}


def make_case_urls(name: str) -> list[str]:
    """Return a hostless URL and, except for very large cases, URLs for a one-page and a four-page host."""
    hosted_urls = [f"http://lone {name}", *[f"http://copied {name}"] * 4]
    return [name] if name in ("deep", "long") else [name, *hosted_urls]


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (None, url, html)
        for name, (html, _) in CASES.items()
        for url in make_case_urls(name)
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA))
    )
    return dict(result_df.select("url", "text").collect())


@pytest.mark.parametrize("name", CASES)
def test_extracts_expected_text(extracted, name):
    assert {extracted[url] for url in make_case_urls(name)} == {CASES[name][1]}


@given(
    st.lists(
        st.sampled_from(
            "< > </ <div <p> </div> <a> </a> <nav> <li> <!-- &# ' = x".split()
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_parses_arbitrary_malformed_html(fragments):
    page = read_page("".join(fragments))
    has_no_boilerplate = not any(is_flagged for *_, is_flagged in page["paths"])
    assert not has_no_boilerplate or (page["best"] is None) == (not page["pieces"])
    assert all(
        start < end <= len(page["pieces"]) for _, start, end, *_ in page["parts"]
    )


def test_host_consensus_overrides_outlier_page_in_each_template(session):
    def make_news_page(n: int, text: str) -> str:
        return f"<div class='x{n} odd'><p>{text}</p></div><div class=y><p>{LONG_SENTENCE}</p></div>"

    def make_blog_page(n: int, text: str) -> str:
        return f"<section>{LONG_SENTENCE}</section><section><div class=z><p>{text}</p></div></section>"

    texts = {n: LONG_SENTENCE * 9 if n > 1 else "Brief." for n in range(12)}
    rows = [
        (n, f"http://Host/{n}", (make_news_page, make_blog_page)[n % 2](n, text))
        for n, text in texts.items()
    ]
    extra_rows = [
        rows[0],
        (12, "http://elsewhere/", make_news_page(1, "Brief.")),
        (13, "http://host/", "Bare."),
    ]
    result_df = extract_main_text(make_df(session, rows + extra_rows, PAGE_SCHEMA))
    assert sorted(result_df.select("page_id", "text", "by_consensus").collect()) == [
        (0, "Brief.", True),
        *((n, text, True) for n, text in texts.items()),
        (12, LONG_SENTENCE, False),
        (13, "Bare.", False),
    ]


def test_host_consensus_handles_many_templates(spark):
    def make_page(n: int, text: str) -> str:
        return f"<div class={'x' * (1 + n % 50)}><p>{text}</div><div class=y><p>{LONG_SENTENCE}</div>"

    texts = {n: LONG_SENTENCE * 9 if n >= 50 else "Brief." for n in range(200)}
    rows = [(n, "http://host/", make_page(n, text)) for n, text in texts.items()]
    rows += [rows[0], (200, "http://host/", "Bare.")]
    result_df = extract_main_text(make_df(spark, rows, PAGE_SCHEMA))
    assert sorted(result_df.select("page_id", "text", "by_consensus").collect()) == [
        (0, "Brief.", True),
        *((n, text, True) for n, text in texts.items()),
        (200, "Bare.", False),
    ]


def test_host_consensus_removes_boilerplate_and_keeps_content(spark):
    donation_text = "Please support our work with a gift."
    source_links = "<a>One</a> <a>Two</a>"

    def make_page(n: int) -> str:
        # Page 0 has a unique note instead of the donation text, and its intro contains only links.
        intro = f"Some words about part {n}." if n else source_links
        return (
            f"<article><h1>Part {n}</h1><div class=opening>{intro}</div>{ARTICLE_HTML}"
            f"<h2 class=sub>Notes</h2><div class=x>{donation_text if n else 'A note.'}</div>{MENU_HTML}</article>"
        )

    rows = [
        *((n, f"http://host/{n}", make_page(n)) for n in range(8)),
        (8, "http://lone/", make_page(8)),
    ]
    result_df = extract_main_text(make_df(spark, rows, PAGE_SCHEMA))
    texts = dict(result_df.select("page_id", "text").collect())
    assert texts[0] == f"Part 0\nOne Two\n{ARTICLE_TEXT}\nNotes\nA note."
    assert texts[1] == f"Part 1\nSome words about part 1.\n{ARTICLE_TEXT}\nNotes"
    assert (
        texts[8]
        == f"Part 8\nSome words about part 8.\n{ARTICLE_TEXT}\nNotes\n{donation_text}\nHome\nNews"
    )


def reference_vote(pages: list[dict]) -> list[str]:
    """Extract the main text of one host's parsed pages by majority vote, in pure Python."""
    page_counts = Counter()
    content_votes = Counter()
    boilerplate_votes = Counter()
    occurrences = defaultdict(set)
    for page in pages:
        for path_index, (path, *_, is_flagged) in enumerate(page["paths"]):
            page_counts[path] += 1
            content_votes[path] += path_index == page["best"]
            boilerplate_votes[path] += is_flagged
        for path_index, _, _, *stats in page["parts"]:
            occurrences[page["paths"][path_index][0]].add((page["article"], *stats))

    def is_boilerplate(path: int, is_flagged: bool, digest: int | None) -> bool:
        if page_counts[path] < 3:
            return is_flagged
        _, digests, text_sizes, link_sizes = zip(*occurrences[path])
        repeat_counts = {
            value: n
            for value, n in Counter(digests).items()
            if value is not None and n >= 3
        }
        is_template_text = sum(link_sizes) > 0.8 * sum(
            text_sizes
        ) or 16 * repeat_counts.get(digest, 0) >= len(digests)
        is_repeating = 2 * sum(repeat_counts.values()) > len(digests)
        return 2 * boilerplate_votes[path] > page_counts[path] or (
            is_repeating and is_template_text
        )

    texts = []
    for page in pages:
        paths = page["paths"]
        candidates = [
            (content_votes[path] / page_counts[path], content_votes[path], -path_index)
            for path_index, (path, *_) in enumerate(paths)
            if content_votes[path] >= 3 and 2 * content_votes[path] > page_counts[path]
        ]
        best_index, included, excluded = (
            -max(candidates)[2] if candidates else page["best"],
            set(),
            set(),
        )
        for path_index, start, end, digest, *_ in page["parts"]:
            path, _, depth, is_flagged = paths[path_index]
            if path_index == best_index:
                included.update(range(start, end))
            elif depth > paths[best_index][2] and is_boilerplate(
                path, is_flagged, digest
            ):
                excluded.update(range(start, end))
        texts.append(
            "\n".join(page["pieces"][i].strip() for i in sorted(included - excluded))
        )
    return texts


def test_host_consensus_matches_reference(session):
    rng = Random(1)
    shared_texts = [generate_text(rng, 8) for _ in range(3)]

    def make_div(depth: int) -> str:
        class_name = rng.choice(["", "", "a", "a", "b", "post", "share"])
        children = [
            make_div(depth - 1) for _ in range(rng.randrange(3) if depth else 0)
        ]
        content = rng.choice(
            [generate_text(rng, rng.randrange(40)), *shared_texts, MENU_HTML]
        )
        return f"<div class='{class_name}'><p>{content}{''.join(children)}</div>"

    def make_page() -> str:
        article = f"<h1>{generate_text(rng, 3)}</h1><p>{generate_text(rng, rng.randrange(60))}{make_div(1)}"
        return f"{make_div(2)}<section class={rng.choice('xxy')}>{article}</section>"

    html_by_host = {
        f"h{size}": [make_page() for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 6, 30, 300)
    }
    rows = [
        (n, f"http://{host}", html)
        for host in html_by_host
        for n, html in enumerate(html_by_host[host])
    ]
    parsed_by_host = {
        host: list(map(read_page, pages)) for host, pages in html_by_host.items()
    }
    expected = [
        text for pages in parsed_by_host.values() for text in reference_vote(pages)
    ]
    result_df = extract_main_text(make_df(session, rows, PAGE_SCHEMA))
    texts = {row[:2]: row.text for row in result_df.collect()}
    assert [texts[row[:2]] for row in rows] == expected
    standalone_texts = [
        reference_vote([page])[0] for pages in parsed_by_host.values() for page in pages
    ]
    assert (
        sum(
            standalone != consensus
            for standalone, consensus in zip(standalone_texts, expected)
        )
        > 50
    )


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    sample_dir, expected = str(data_dir / "sf0.1"), []
    for page_id, url, html in read_table(spark, sample_dir, "pages").collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(row[:4] for row in main_texts(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_empty_table(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).count() == 0
