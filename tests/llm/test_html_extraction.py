"""Tests for main-text extraction from HTML. All pages and comments are synthetic."""

import html
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from siteledger.llm.html_blocks import parse_page
from siteledger.llm.html_extraction import extract_main_text, count_sharing_pages
from siteledger.llm.queries import page_texts
from siteledger.llm.tables import SCHEMAS
from siteledger.llm.words import Words
from tests.llm.support import LONG_TEXT, generate_text, split, with_conflicting_columns
from tests.support.frames import assert_rows_equal

FRAGMENTS = [
    *"< > </ /> <! <![ ]]> <!-- --> <? & &# ; = ' p a li svg script class <p> </p> <a> x".split(),
    " ",
    "\v",
]


@pytest.fixture
def texts_of(table):
    def extract(rows, **options):
        pages_df = with_conflicting_columns(table(SCHEMAS["pages"], rows))
        return extract_main_text(pages_df, **options).select("page_id", "text")

    return extract


def make_non_semantic_page(page_index, paragraphs):
    """Build a page whose markup does not distinguish the article from the surrounding boilerplate."""
    article = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return (
        f"<div class=k1><div>Home</div><div>About us</div><div>Contact</div></div>"
        f"<div class=k2>{generate_text(f'advert {page_index % 5}', 12)}</div>"
        f"<div class=k3>{article}<div>Tell your friends about this fine page</div></div>"
        f"<div class=k4>All rights are kept by the owners of this site since {1900 + page_index}</div>"
    )


@pytest.mark.parametrize("group_bytes", [2**20, 30_000])
def test_detects_templates_and_rotating_ads_by_repetition_alone(texts_of, group_bytes):
    articles = [
        [generate_text(f"{i} {part}", 25) for part in range(3)] for i in range(200)
    ]
    articles += [articles[0], [articles[1][0], "Short."]]
    rows = [
        (i, f"https://a.test/{i}", make_non_semantic_page(i, article))
        for i, article in enumerate(articles)
    ]
    assert_rows_equal(
        texts_of(rows, group_bytes=group_bytes), enumerate(map("\n".join, articles))
    )


@pytest.mark.parametrize("group_bytes", [2**20, 10_000, 1000])
def test_detects_rare_boilerplate_at_every_group_size(texts_of, group_bytes):
    articles = [generate_text(seed, 40) for seed in range(120)]
    pages = [
        f"<div class=k1>{generate_text(f'advert {i // 2}', 12)}</div><p>{text}</p>"
        for i, text in enumerate(articles)
    ]
    rows = [(i, f"https://a.test/{i}", page) for i, page in enumerate(pages)]
    assert_rows_equal(texts_of(rows, group_bytes=group_bytes), enumerate(articles))


@pytest.mark.parametrize(
    ("repeat_tokens", "count", "group_bytes"),
    [(6, 60, 200), (1, 60, 3000), (6, 4000, 40_000)],
)
def test_splitting_hosts_into_groups_does_not_change_results(
    table, repeat_tokens, count, group_bytes
):
    rng = random.Random(count)

    def random_page():
        tags = rng.choices(
            ["div", "div class=k1", "div role=main", "main", "article", "nav"], k=4
        )
        texts = [
            generate_text(rng.randrange(3 * count), rng.randrange(20), 40) for _ in tags
        ]
        elements = "".join(
            f"<{tag}>{text}</{tag.split()[0]}>" for tag, text in zip(tags, texts)
        )
        return elements + f"<article>{generate_text('notice', 9)}</article>" * (
            rng.random() < 0.93
        )

    pages = [random_page() for _ in range(count)]
    pages += [*pages[:3] * 10, "", None, "<p>", "short", "é " * 50]
    rows = [
        (i, rng.choice(["https://a.test/", "https://b.test/", None]), page)
        for i, page in enumerate(pages)
    ]
    pages_df = table(SCHEMAS["pages"], [*rows, *rows[:5], (None, None, pages[0])])
    unsplit_df = extract_main_text(
        pages_df, repeat_tokens=repeat_tokens, group_bytes=2**30
    )
    assert_rows_equal(
        extract_main_text(
            pages_df, repeat_tokens=repeat_tokens, group_bytes=group_bytes
        ),
        unsplit_df,
    )


@pytest.mark.parametrize("group_bytes", [2**20, 3000])
def test_removes_section_notice_inside_main_and_keeps_duplicate_articles(
    texts_of, group_bytes
):
    articles = [generate_text(i % 36, 30) for i in range(40)] + [
        generate_text(f"copy {i // 2}", 30) for i in range(10)
    ]
    bodies = [
        f"<p>{text}</p>" if i < 40 else f"<article>{text}</article>"
        for i, text in enumerate(articles)
    ]
    notices = [
        f"<div class=k1>{generate_text('notice', 12)}</div>" * (i % 5 == 0)
        for i in range(50)
    ]
    rows = [
        (i, "https://a.test/", f"<nav>{i}</nav><main>{notices[i]}{bodies[i]}</main>")
        for i in range(50)
    ]
    assert_rows_equal(texts_of(rows, group_bytes=group_bytes), enumerate(articles))


def test_repetition_is_counted_per_host_and_duplicate_pages_keep_their_text(texts_of):
    text = generate_text(0, 30)
    notice = "This box stands inside the article of every page"
    rows = [
        (i, f"https://host{i}.test/", f"<p>{text}</p><p>own{i}</p>") for i in range(3)
    ]
    rows += [(i, "https://mirror.test/", f"<p>{text}</p>") for i in range(3, 6)]
    rows += [
        (
            i,
            "https://news.test/",
            f"<article><p>{generate_text(i, 20)}<p>{notice}</article>",
        )
        for i in range(6, 16)
    ]
    expected = (
        [f"{text}\nown{i}" for i in range(3)]
        + [text] * 3
        + [generate_text(i, 20) for i in range(6, 16)]
    )
    assert_rows_equal(texts_of(rows), enumerate(expected))


def test_single_page_markup_edge_cases(texts_of):
    expected = {
        """<html><head><title>T</title><style>p{}</style><script>x="</p>"</script></head><body class="has-sidebar">
        <header>Site</header><nav><a>Menu</a></nav><div class="cookie-bar">We use cookies</div><!-- <p>no</p> -->
        <form><article><header><h1> A  title </h1><p>By someone</header><p>Fish &amp; ch<b>ip</b>s&#33;\n &lt;b&gt;
        <br>next&nbsp;line<p class=ad>Buy<p>On<span hidden>!</span>ward<aside>See also</aside><ul><li>one<li>two</ul>
        <form>Sign up</form><section id=comments><article>First!</article></section></article></form>
        <div>Elsewhere</div><footer>&copy;</footer>""": "A title\nFish & chips! <b>\nnext line\nOnward\none\ntwo",
        "<div><a>Home</a> <a>News</a></div><p>Text with <a>a link</a> in it": "Text with a link in it",
        "plain 1 < 2 text": "plain 1 < 2 text",
        '</div></b><p title="a>b">stray ends<p><i>never closed': "stray ends\nnever closed",
        "<nav>only a menu</nav>": "",
        "<![odd]><P>cut off <a href='x": "cut off",
        "open<!-- comment <p>never closed": "open",
        "endless " + "<a " * 100_000: "endless",
        "<p>an <svg><g><text>icon</text></g></svg> aside</p>": "an aside",
        f"&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{LONG_TEXT}</p>": LONG_TEXT,
        "": "",
        None: "",
    }
    rows = [(i, f"https://host{i}.test/", page) for i, page in enumerate(expected)]
    assert_rows_equal(
        texts_of([*rows, *[(None, None, "<p>x")] * 2]),
        [*enumerate(expected.values()), *[(None, "x")] * 2],
    )


@given(
    strategies.lists(
        strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=3)
    ).map("".join)
)
@settings(deadline=None, database=None, max_examples=500)
def test_block_offsets_match_token_stream_for_arbitrary_markup(page):
    stream, blocks = parse_page(page, {})
    assert [" ".join(split(stream)[block.start : block.end]) for block in blocks] == [
        block.text for block in blocks
    ]


def test_empty_input(texts_of):
    assert_rows_equal(texts_of([]), [])


def test_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = [
        page.values() for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    ]
    expected = [
        (page_id, url, text := extract_article(page), len(text))
        for page_id, url, page in pages
    ]
    assert_rows_equal(page_texts(spark, data_dir).drop("n_repeated_blocks"), expected)


def test_shared_substring_counts_match_brute_force():
    rng, ngram_size = random.Random(8), 3
    streams = [generate_text(seed, rng.randrange(25), 3).split() for seed in range(12)]
    ngrams_by_page = [
        [
            tuple(stream[pos : pos + ngram_size])
            for pos in range(len(stream) - ngram_size + 1)
        ]
        for stream in streams
    ]
    expected = [
        max(
            (
                sum(ngram in other for other in ngrams_by_page)
                for ngram in page_ngrams[max(pos - ngram_size + 1, 0) : pos + 1]
            ),
            default=1,
        )
        for stream, page_ngrams in zip(streams, ngrams_by_page)
        for pos in range(len(stream))
    ]
    assert (
        count_sharing_pages(
            Words.of(pa.array(map(" ".join, streams))), ngram_size
        ).tolist()
        == expected
    )
