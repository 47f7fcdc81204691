"""Tests for wrapper induction and main text extraction. All sites and pages are synthetic."""

import html
import random
import re
from functools import reduce

import pytest
from pyspark.sql.functions import lit

from bilanlake.llm import partitioning
from bilanlake.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from bilanlake.llm.markup import tokenize
from bilanlake.llm.queries import main_texts
from bilanlake.llm.wrappers import (
    descendants,
    from_json,
    generalised,
    build_page_wrapper,
    to_json,
)
from tests.llm.corpora import collect_by_id, prose, read_table_rows

PAGES = "page_id long, url string, html string"


def induce_wrapper(*pages):
    return from_json(
        to_json(
            reduce(generalised, (build_page_wrapper(tokenize(page)) for page in pages))
        )
    )


def unmarked_page(number):
    """Return a page with no semantic layout tags or class names, and its expected main text."""
    rng = random.Random(number)
    title = prose(f"t{number}", 4)
    n_blocks = 1 if number == 0 else rng.randint(2, 6)
    blocks = [
        prose(f"p{number}.{i}", 3 if number == 0 else 40) for i in range(n_blocks)
    ]
    menu = "".join(f"<li><a href=/>{prose(rng.random(), 1)}</a>" for _ in range(5))
    replies = "".join(
        f"<div class=r><h4>{prose(rng.random(), 1)}</h4><p>{prose(rng.random(), 25)}</div>"
        for _ in range(4 if number == 0 else rng.randint(0, 8))
    )
    page = (
        f"<body><div class=a><h1>The Site</h1><ul>{menu}</ul></div>"
        + f"<div class=b>{prose(rng.random(), 12)}</div>" * (number % 3 == 0)
        + f"<div class=c{number}><h1>{title}</h1><p>{'<p>'.join(blocks)}"
        + f"<div class=d>Tell your friends</div></div><div class=e>{replies}</div>"
        + f"<div class=f><p>{prose('terms', 300)}</div>"
    )
    return page, "\n".join([title, *blocks])


def class_name(number):
    """Encode a number as a unique letters-only class name, since node labels ignore digits."""
    return "k" + "".join(chr(ord("q") + int(digit)) for digit in str(number))


def large_menu(n_links):
    """Build a menu that cannot collapse into a repeat: each link adds a label and two nodes."""
    items = (
        f"<li class={class_name(i)}><a href=/>entry {i}</a>" for i in range(n_links)
    )
    return f"<ul>{''.join(items)}</ul>"


def grown(page):
    menus = "".join(
        f"<div class={class_name(i)}>{large_menu(100)}</div>" for i in range(6)
    )
    return page.replace("<body>", f"<body><div class=g>{menus}</div>")


def article_page(number, extra="", comment="", title=None, edit=""):
    """Return an article with site boilerplate and an optional quote, and its expected main text."""
    title = title or prose(f"t{number}", 4)
    first, second = (f"{prose(f'{i}.{number}', 40)}{edit}" for i in range(2))
    page = (
        f"<article><h1>{title}</h1><p>{first}<p>{second}"
        + f"<blockquote>{extra}</blockquote>" * bool(extra)
        + f"<div class=d>Tell your friends</div></article><div id=comments>{comment}</div>"
    )
    return page, "\n".join(filter(None, [title, first, second, extra]))


def extract_texts(spark, pages):
    rows = [(i, f"http://site.test/{i}", page) for i, page in enumerate(pages)]
    extracted = collect_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGES)), "page_id"
    )
    return tuple(extracted[i].text for i in range(len(pages)))


def test_mismatches_become_slots_optionals_and_repeats():
    first = "<h1>Books</h1><h2>Ann</h2><dl><dt>a<dd>1<dt>b<dd>2</dl><ul><li>x</ul>"
    second = "<h1>Books</h1><h2>Bo</h2><p>new<dl><dt>c<dd>3<dt>d<dd>4<dt>e<dd>5</dl><ul><li>y<li>z"
    assert str(induce_wrapper(first, second)) == (
        "(h1(#fixed) h2(#slot) p(#fixed)? dl((dt(#slot) dd(#slot))+) ul(li(#slot)+))"
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        ("<p>a<b>b</b> \n c<br>d&amp;lt;&#233;&nbsp;e<p> <P>f", "ab c d&lt;é e\nf"),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>x --><p title='>'>a<style>b",
            "a",
        ),
        ("<nav>a</nav><div class='top-ad'>b</div><footer>c</footer>", ""),
        (
            "<article><header><h1>T</h1><p>by</header><p>a<aside>b</aside>c</article>",
            "T\na\nc",
        ),
        ("<p>a <button>b</button><span hidden>c<span>d</span>e</span>f", "a f"),
        ("<form><main class=has-sidebar><p>a</div><p>b</main><p>c</form>", "a\nb"),
        (
            "<article><p>a<div id=comments><p>longer than the article</div></article>",
            "a",
        ),
        (
            "<p>a<h2 id=related-work>b</h2><pre>c <span class=comment># d</pre>",
            "a\nb\nc # d",
        ),
        (
            "<article><h1>Comments</h1><table><tr><td>Sponsored</table>",
            "Comments\nSponsored",
        ),
        ("<div class=header><h1>The Site</h1><p>Its motto</div>", ""),
        (f"<div><p>a</div><div><h3>Comments</h3><p>{prose(0)}</div>", "a"),
        ("<div>" * 5000 + "a<nav>b</nav>c", "a\nc"),
        ("<p>&#" + "1" * 5000 + "<a " * 100_000, "\ufffd"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_without_wrapper(page, text):
    assert extract_page_text(page, None) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<table><tr><td>{menu}<tr><td>{side}<td><h1>{title}</h1>{top}{rest}<tr><td>Terms</table>",
        "<div>{menu}</div><div><div><h1>{title}</h1>{top}{rest}</div><div>{side}</div></div>",
        "<div class=a><h1>{title}</h1><div class=b>{top}{rest}</div><div class=c>{replies}</div>",
        "<div class=a><h1>Site</h1>{menu}</div><div class=b><h2>{title}</h2><div>{top}{rest}</div>",
        "<div class=a>{side}</div><div class=b><h1>{title}</h1>{top}{rest}<div class=c>{replies}",
        "<h1>{title}</h1><div class=a>{top}</div><div class=ad>{side}</div><div class=b>{rest}",
        "<div><h1>{title}</h1>{top}{rest}</div><article>{side}</article><article>{side}</article>",
        "{menu}<main><h1>{title}</h1><section>{top}</section><section>{rest}</section></main>",
        "<form>{menu}<div class=a><h1>{title}</h1>{top}{rest}</div></form><p>Terms",
        "<div class=sidebar-left><div><h1>{title}</h1>{top}{rest}</div><div class=sidebar>{side}",
        "<div class=widget><div><h3>{title}</h3>{top}{rest}</div></div><div class=widget>{menu}",
        "<article class='post tag-social'><h2>{title}</h2>{top}{rest}</article><p>Terms",
        "<h1>Site</h1><article><header><h2>{title}</h2></header><div>{top}{rest}</div></article>",
        "<div class=a><div class=b><h2>{title}</h2></div><div class=c>{top}{rest}</div></div>",
        "<div class=a><h1>{title}</h1>{boxed}</div><div class=b>{side}{side}{side}{side}</div>",
        "<div class=a><h1>{title}</h1>{lead}<div class=b>{after_lead}</div></div>",
        "<div class=a><h1>{title}</h1>{top}<div class=b><i>Advertisement</i>{side}</div>{rest}",
        "<div class=a><h1>{title}</h1>{top}{rest}<div class=b>{side}</div><div class=b>{side}",
        "<h1>{title}</h1><div class=a>{top}{rest}</div><div class=b><h3>{count} replies</h3>{talk}",
        "<h1>{title}</h1><div class=a>{top}{rest}</div><div class=b><ol>{signed}</ol></div>",
        "<h1>{title}</h1><div class=a>{top}{rest}</div><div class=b>{unsigned}</div>",
        "<article><h1>{title}</h1>{top}{rest}<article>{talk}</article><article>{side}</article>",
    ],
)
def test_extracts_main_text_from_common_layouts(layout):
    rng, pages = random.Random(layout), {}

    def generate_words(count):
        return prose(rng.random(), count)

    for _ in range(30):
        title, blocks = generate_words(5), [
            generate_words(rng.randint(5, 60)) for _ in range(rng.randint(4, 8))
        ]
        page = layout.format(
            title=title,
            top="".join(f"<p>{block}</p>" for block in blocks[:3]),
            rest="".join(f"<p>{block}</p>" for block in blocks[3:]),
            menu=f"<ul><li><a href=/>{generate_words(1)}</a><li><a href=/>{generate_words(1)}</a></ul>",
            side=f"<h3><a href=/>{generate_words(4)}</a></h3><p>{generate_words(15)}</p>",
            replies=f"<div><b>{generate_words(1)}</b><p>{generate_words(30)}</div>"
            * rng.randint(0, 9),
            lead=f"<p>{blocks[0]}</p>",
            after_lead="".join(f"<p>{block}</p>" for block in blocks[1:]),
            boxed="".join(f"<div class=block><p>{block}</p></div>" for block in blocks),
            count=len(pages),
            talk=f"<p>{prose(title, 150)}</p>",
            signed=f"<li><b>{prose(title, 2)}</b><p>{prose(title, 60)}</li>" * 9,
            unsigned=f"<div><p>{prose(title, 30)}</div>" * 9,
        )
        pages[page] = "\n".join([title, *blocks])
    wrapper = induce_wrapper(*pages)
    assert {page: extract_page_text(page, wrapper) for page in pages} == pages


def test_free_form_articles_keep_every_block_in_order():
    rng, pages = random.Random(2), {}
    templates = [
        "<p>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<h3>{}</h3>",
        "<section><p>{}</section>",
    ]
    for _ in range(60):
        blocks = [prose(rng.random(), 8) for _ in range(rng.choice([1, 3, 9, 200]))]
        body = "".join(rng.choice(templates).format(block) for block in blocks)
        pages[f"<nav>menu</nav><article>{body}</article>"] = "\n".join(blocks)
    wrapper = induce_wrapper(*pages)
    assert len(list(descendants(wrapper))) < 100
    assert {page: extract_page_text(page, wrapper) for page in pages} == pages


def test_wrapper_preserves_all_nodes_and_text():
    pages = [f"<article><p class={class_name(i)}>{i}</article>" for i in range(1000)]
    wrapper = induce_wrapper(*pages)
    assert [node.matches for node in descendants(wrapper) if node.tag == "p"] == [
        1
    ] * 1000
    assert extract_page_text(pages[7], wrapper) == "7"


def test_infers_wrapper_for_host_with_large_pages(spark):
    pages, expected = zip(*map(unmarked_page, range(30)))
    pages = list(map(grown, pages))
    assert len(list(descendants(build_page_wrapper(tokenize(pages[0]))))) > 1000
    assert extract_texts(spark, pages) == expected


def test_learns_second_template_alongside_large_template(spark):
    pages, expected = zip(*map(unmarked_page, range(60)))
    large_pages = list(map(grown, pages[10:]))
    second_template_pages = [page.replace("class=", "class=z") for page in pages[:10]]
    assert (
        extract_texts(spark, large_pages + second_template_pages)
        == expected[10:] + expected[:10]
    )


@pytest.mark.parametrize("labels, depth", [(10, 1), (300, 1), (10, 45), (3000, 5000)])
def test_extraction_is_independent_of_label_count_and_nesting_depth(labels, depth):
    pages = {}
    for number in range(6):
        title = prose(f"t{number}", 4)
        first = prose(f"a{number}")
        second = prose(f"b{number}")
        cells = [prose(f"c{number}.{i}", 1) for i in range(6)]
        rows = "".join(f"<tr><td>{a}<td>{b}" for a, b in zip(cells[::2], cells[1::2]))
        page = (
            large_menu(labels)
            + "<div>" * depth
            + f"<div class=a>{prose(f's{number}', 9)}</div>"
            + f"<article><header class=entry-header><h1>{title}</h1></header>"
            + f"<p>{first}<table>{rows}</table><p>{second}</article>"
            + f"<div class=b><h4>{prose(number, 1)}</h4><p>{prose(f'r{number}', 25)}</div>"
        )
        pages[page] = "\n".join([title, first, *cells, second])
    for wrapper in (None, induce_wrapper(*pages)):
        assert [extract_page_text(page, wrapper) for page in pages] == list(
            pages.values()
        )


@pytest.mark.parametrize("copies", [3, 4, 200])
@pytest.mark.parametrize(
    "varying", [{}, {"comment": 150}, {"title": 4}, {"edit": 1}], ids=str
)
def test_block_unique_to_duplicated_article_is_not_boilerplate(copies, varying):
    samples = [article_page(number) for number in range(1, 30)]
    for i in range(copies):
        overrides = {part: prose(i, count) for part, count in varying.items()}
        samples.append(article_page(0, prose("quotation", 12), **overrides))
    pages, expected = zip(*samples)
    wrapper = induce_wrapper(*pages)
    assert tuple(extract_page_text(page, wrapper) for page in pages) == expected


def test_extracts_article_from_exact_duplicates_with_unique_layout():
    sidebar = "<div class=z><p>{}</div>"
    title = prose("title", 4)
    body = prose("body", 40)
    duplicate_page = (
        f"<article class=x><h1>{title}</h1><p>{body}</article>"
        + sidebar.format(prose(0, 10))
    )
    other_pages = [
        article_page(i)[0] + sidebar.format(prose(i, 10)) for i in range(1, 30)
    ]
    assert (
        extract_page_text(
            duplicate_page, induce_wrapper(*other_pages, *[duplicate_page] * 200)
        )
        == f"{title}\n{body}"
    )


def test_detects_duplicate_articles_across_tasks(spark):
    duplicates = [article_page(0, prose("quotation", 12), prose(i)) for i in range(60)]
    pages, expected = zip(*duplicates, *map(article_page, range(1, 20)))
    assert extract_texts(spark, pages) == expected


def test_block_shared_by_few_articles_is_not_boilerplate():
    samples = (
        article_page(number, prose("quotation", 12) * (number < 6))
        for number in range(200)
    )
    pages, expected = zip(*samples)
    wrapper = induce_wrapper(*pages)
    assert tuple(extract_page_text(page, wrapper) for page in pages) == expected


@pytest.mark.parametrize("count, kept", [(4, True), (5, False)])
def test_current_page_counts_once_toward_boilerplate_threshold(count, kept):
    pages = [article_page(number)[0] for number in range(count)]
    assert (
        "Tell your friends" in extract_page_text(pages[0], induce_wrapper(*pages))
    ) == kept


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_host_wrapper_succeeds_where_single_page_extraction_fails(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages, expected = zip(*map(unmarked_page, range(30)))
    assert extract_page_text(pages[0], None) != expected[0]
    rows = [(i, f"http://Site.test/{i}", page) for i, page in enumerate(pages)]
    extracted = collect_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGES)), "page_id"
    )
    assert tuple(extracted[i].text for i in range(30)) == expected


def test_handles_empty_input_nulls_duplicates_and_column_collisions(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "x://b/", None),
        *[(None, "x://c/", "<h1>t</h1><p>c")] * 9,
    ]
    pages_df = spark.createDataFrame(rows, PAGES).withColumns(
        {"text": lit(0), "wrapper": lit(1)}
    )
    actual = extract_main_text(pages_df).select("text", "wrapper").collect()
    assert sorted(actual) == [("", 1), ("a", 1), *[("t\nc", 1)] * 9]
    assert sorted(row.host for row in infer_wrappers(pages_df).collect()) == ["b", "c"]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    extracted = collect_by_id(main_texts(spark, sample_dir), "page_id")
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:h1|p)>", article)
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert extracted[page["page_id"]] == (
            page["page_id"],
            page["url"],
            expected,
            len(expected),
        )
