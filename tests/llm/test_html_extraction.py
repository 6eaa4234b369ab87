"""Tests for HTML main text extraction. All pages, adverts and reader comments are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import random_text
from tickloom.llm.dom import Node, parse
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.tree_matching import match_trees
from tickloom.llm.wrappers import extract_articles

FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <a <!-- <![ &# x > <form>".split()
LAYOUTS = {
    "semantic": (
        "<html><head><title>{title}</title><script>x='</p>'</script></head><body><header><h1>Site</h1></header>"
        "<nav>{links}</nav><div class='ad'>{noise}</div><main><article><header><h1>{title}</h1><p>by {noise}</p>"
        "</header>{body}<form><label>Mail</label></form><section id='comments'><article>{long_noise}</article>"
        "</section></article><div>{noise}</div></main><aside>{long_noise}</aside><footer>&copy; {noise}</footer>"
    ),
    "meaningless names": (
        "<div class='k'><div class='m'>{links}</div><div class='n'><p>{legal}</p><p>{legal}!</p></div>"
        "<div class='o'><h1>{title}</h1><div class='q'>{body}<div class='r'>Tell a friend</div></div></div>"
        "<div class='s'>{noise}</div></div>"
    ),
    "table": (
        "<table><tr><td colspan=2>Site<tr><td>{links}<td><h2>{title}</h2>{body}<p>Printed on recycled bytes."
        "<tr><td>{legal}</table>"
    ),
    "flat": "<div>{links}</div><div>{legal}</div><h1>{title}</h1>{body}<div>Imprint</div>",
    "page in a form": (
        "<form><div class='sidebar-layout'><div class='text'><h1>{title}</h1>{body}</div>"
        "<div class='sidebar'>{noise}</div></div></form>"
    ),
    "unmarked comments": (
        "<div class='with-sidebar'><div class='a'><h1>{title}</h1>{body}</div>"
        "<div class='b'><div><b>{noise}</b><p>{long_noise}</p></div></div></div>"
    ),
    "teasers": "<article><h2>{title}</h2>{body}</article><article><a href='/'>{noise}</a> more</article>",
}


def make_page(
    layout: str, seed: int, paragraphs: list[str] | None = None
) -> tuple[str, str]:
    """Return a generated page's HTML and its expected article text."""
    title, paragraphs = random_text(seed, 4), paragraphs or [
        random_text(100 * seed + n, 25) for n in range(1, 2 + seed % 4)
    ]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links=" ".join(
            f"<a href='/{word}'>{word}</a>"
            for word in random_text(-seed - 7000, 8).split()
        ),
        noise=random_text(seed + 5000, 6),
        long_noise=random_text(seed + 6000, 300),
        legal=random_text(9999, 120),
    )
    return html, "\n".join([title, *paragraphs])


def parse_and_extract_articles(*pages: str) -> list[str]:
    return extract_articles(list(map(parse, pages)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_site_template(layout):
    pages, expected = zip(*(make_page(layout, seed) for seed in range(1, 7)))
    assert parse_and_extract_articles(*pages) == list(expected)


def test_detecting_unmarked_template_requires_second_page():
    (first_html, article), (second_html, _) = make_page("flat", 1), make_page("flat", 2)
    assert parse_and_extract_articles(first_html)[0].endswith("Imprint")
    assert parse_and_extract_articles(first_html, second_html)[0] == article


def test_exact_and_near_duplicate_articles_are_not_treated_as_template():
    html, article = make_page("semantic", 3)
    assert parse_and_extract_articles(*[html] * 6) == [article] * 6
    shared_paragraphs = [random_text(seed, 40) for seed in range(10, 14)]
    pages, expected = zip(
        *(
            make_page("semantic", 3, [*shared_paragraphs, random_text(seed, 10)])
            for seed in range(20, 26)
        )
    )
    assert parse_and_extract_articles(*pages) == list(expected)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;\n\t b&nbsp;&#x41;&eacute; <b>bo</b>ld &lt;p&gt;<!-- no --></p>",
            "a & b Aé bold <p>",
        ),
        (
            "<article><p><b>one<br><p>two<ul><li>three<li>four</ul>five</b>!</article>",
            "one\ntwo\nthree\nfour\nfive!",
        ),
        (
            "<article><p>same</p><p>same</p><p><a href='/'>x</a></p></article>",
            "same\nsame\nx",
        ),
        (
            "<p>seen<span class='ad'>advert</span><span hidden>no</span><button>no</button></p>",
            "seen",
        ),
        ("<pre><code>x <span class='comment'># why</span></code></pre>", "x # why"),
        ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a\nb\nc"),
        ("<![if x]>plain 1 < 2 &amp", "plain 1 < 2 &"),
        ("<div>" * 5000 + "deep<script>no</script>", "deep"),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut off" + "<a " * 100_000, "cut off"),
        ("<p>cut off" + "<!--" * 100_000, "cut off"),
        ("&#" + "9" * 5000, "\ufffd"),
    ],
    ids=range(12),
)
def test_parses_markup_into_text_blocks(html, text):
    assert parse_and_extract_articles(html) == [text]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)), max_size=4))
def test_extraction_handles_arbitrary_markup(pages):
    assert len(parse_and_extract_articles(*map("".join, pages))) == len(pages)


def test_extracts_article_for_every_row_when_host_is_split_into_cohorts(spark):
    sections = [(random_text(seed, 3), random_text(seed, 40)) for seed in range(3000)]
    long_html = "<article>" + "".join(
        f"<h2>{title}</h2><p>{text}</p>" for title, text in sections
    )
    long_text = "\n".join(line for section in sections for line in section)
    cases = [
        *(
            (seed, f"http://Big.test/{seed}", *make_page("meaningless names", seed))
            for seed in range(1, 120)
        ),
        *(
            (200 + seed, f"https://small.test/{seed}", *make_page("flat", seed))
            for seed in range(1, 3)
        ),
        *[(300, "http://twice.test/", *make_page("semantic", 1))] * 2,
        (None, None, *make_page("semantic", 2)),
        (400, "http://long.test/1", long_html, long_text),
        (401, "http://long.test/2", f"{long_html}<p>more", f"{long_text}\nmore"),
        (402, "http://big.test/null", None, ""),
        (403, "no scheme", "", ""),
    ]
    pages_df = spark.createDataFrame(
        [case[:3] for case in cases], "page_id BIGINT, url STRING, html STRING"
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "0 AS site", "0 AS salt", "0 AS text"), cohort_pages=10
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def assert_articles_of_one_host(spark, cases: list[tuple[str, str]], **options) -> None:
    rows = [
        (page_id, "http://one.test/", html) for page_id, (html, _) in enumerate(cases)
    ]
    result_df = extract_main_text(
        spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING"),
        **options,
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        text for _, text in cases
    ]


def test_removes_template_from_all_duplicate_rows(no_broadcasts):
    cases = [
        (seed, "http://one.test/", *make_page("flat", seed))
        for seed in [*[1] * 100, *range(2, 12)]
    ]
    pages_df = no_broadcasts.createDataFrame(
        [case[:3] for case in cases], "page_id BIGINT, url STRING, html STRING"
    )
    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )


def test_removes_template_from_rare_layouts_on_large_host(spark):
    rare_layouts = {0: "flat", 1: "table"}
    cases = [
        make_page(rare_layouts.get(seed % 200, "meaningless names"), seed)
        for seed in range(1000, 2000)
    ]
    assert_articles_of_one_host(spark, cases)


def test_removes_template_in_single_page_cohorts(spark):
    assert_articles_of_one_host(
        spark, [make_page("flat", seed) for seed in range(1, 6)], cohort_pages=1
    )


def test_removes_template_from_large_pages_and_preserves_near_duplicates_in_separate_layout(
    spark,
):
    large_pages = [
        (f"<!--{'x' * 2_200_000}-->{html}", text)
        for html, text in (make_page("table", seed) for seed in range(1, 7))
    ]
    shared_paragraphs = [random_text(seed, 40) for seed in range(10, 14)]
    near_duplicates = [
        make_page("semantic", 3, [*shared_paragraphs, random_text(seed, 10)])
        for seed in range(20, 26)
    ]
    assert_articles_of_one_host(spark, large_pages + near_duplicates)


def test_short_page_aligns_with_start_of_long_page():
    def make_page_with_menus(
        menu_entry: str, seed: int, num_sections: int
    ) -> tuple[str, str]:
        menus = "".join(
            f"<div class='{name}'>{menu_entry}</div>" for name in "abcdefghij"
        )
        sections = [
            (random_text(seed + i, 3), random_text(seed + i, 30))
            for i in range(num_sections)
        ]
        html = menus + "".join(
            f"<h2>{title}</h2><p>{text}</p>" for title, text in sections
        )
        return html, "\n".join(line for section in sections for line in section)

    pages, expected = zip(
        make_page_with_menus("<a href='/'>a link to another page</a>", 1000, 195),
        make_page_with_menus("here", 1, 5),
    )
    assert parse_and_extract_articles(*pages) == list(expected)


@pytest.mark.parametrize("seed", range(10))
def test_wide_tree_match_count_equals_reference_implementation(seed):
    rng = random.Random(seed)

    def make_random_tree(width: int, depth: int) -> Node:
        node = Node(rng.choice("abc"))
        node.children = [
            make_random_tree(rng.randrange(4), depth - 1)
            for _ in range(width if depth else 0)
        ]
        return node

    def count_max_matches(left_tree: Node, right_tree: Node) -> int:
        current_row = [0] * (len(right_tree.children) + 1)
        for left in left_tree.children:
            previous_row = current_row.copy()
            for n, right in enumerate(right_tree.children):
                current_row[n + 1] = max(
                    current_row[n],
                    previous_row[n + 1],
                    previous_row[n]
                    + (left.label == right.label and count_max_matches(left, right)),
                )
        return 1 + current_row[-1]

    left_tree = make_random_tree(90, 3)
    right_tree = make_random_tree(30, 3)
    matches = match_trees(left_tree, right_tree)
    assert len(matches) == count_max_matches(left_tree, right_tree)
    for node, matched_node in matches.items():
        positions = [
            matched_node.children.index(matches[child])
            for child in node.children
            if child in matches
        ]
        assert positions == sorted(set(positions))


@pytest.mark.parametrize("depth", [130, 3000])
def test_keeps_articles_and_removes_boilerplate_in_deeply_nested_pages(depth):
    def make_nested_page(seed: int) -> str:
        boilerplate = (
            "<nav>menu</nav><div class='ad'>advert</div><span hidden>no</span>"
        )
        nested_html = f"{'<div>' * (depth + seed)}{boilerplate}<p>deep {seed}</p>{'</div>' * (depth + seed)}"
        return f"<div><article><h1>title {seed}</h1>{nested_html}<p>after {seed}</p></article></div>"

    assert parse_and_extract_articles(make_nested_page(1), make_nested_page(2)) == [
        f"title {seed}\ndeep {seed}\nafter {seed}" for seed in (1, 2)
    ]
    assert parse_and_extract_articles("<b>" * depth + "<nav>menu</nav><p>text</p>") == [
        "text"
    ]
