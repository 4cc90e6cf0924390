"""Test main-text extraction on synthetic HTML pages with known expected output."""

import html
import math
import random
import re
from statistics import pvariance

import numpy as np

from mailsieve.llm import queries
from mailsieve.llm.html_text import extract_main_text, find_dense_lines
from mailsieve.runtime import create_small_dataframe
from tests.llm.corpus import generate_prose
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

_LAYOUTS = [
    "<header><h1>Site</h1>{menu}</header><main><article><header>{title}</header>{body}<footer>{short}</footer></article>"
    "<section id=comments><article><p>{long}</p></article></section></main><aside><p>{long}</aside><footer>{short}</footer>",
    "<div class='page has-sidebar'><div class=topMenu>{menu}</div><div class=cookie-notice>{short}</div><div class=post>"
    "{title}{body}<div class=ad>{long}</div></div><div class=sidebar><p>{short}</div><div class=comments><p>{long}</div></div>",
    "<div class=a1>{menu}</div><div class=b2><div class=c3>{title}<div class=d4>{body}</div></div>"
    "<div class=e5><div><a href=#>name</a><p>{short}</div><div><a href=#>name</a><p>{short}</div></div></div><div>{short}</div>",
    "<form><table><tr><td>{menu}<td>{title}{body}<tr><td>&copy; <a href=#>site</a></table></form>",
    "{menu}{title}{body}<form><label>{short}</label><textarea>{long}</textarea></form>{menu}<div><b>&copy;</b> site</div>",
    "<div>{menu}</div><div>{title}<div>{body}<p hidden>{long}</p><ul><li><a href=#>{short}</a></ul></div></div>{menu}",
]


def extract_texts(spark, pages):
    pages_df = create_small_dataframe(
        spark, list(enumerate(pages)), "page_id long, html string"
    )
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


def test_extracts_article_across_layouts(spark):
    rng, pages, expected = random.Random(0), [], []
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x='<p>no</p>'</script></head><body>"
    menu = "<ul>" + "<li><a href=/>Section</a>" * 6 + "</ul>"
    for layout in _LAYOUTS * 20:
        blocks = [
            generate_prose(rng, 1),
            generate_prose(rng, 6),
            "Short.",
            *(generate_prose(rng, rng.randint(1, 9)) for _ in range(rng.randint(1, 5))),
            "End.",
        ]
        body = "".join(f"<p>{block}</p>\n" for block in blocks[1:])
        parts = {
            "title": f"<h1>{blocks[0]}</h1>",
            "short": generate_prose(rng, 1),
            "long": generate_prose(rng, 30),
        }
        pages.append(head + layout.format(menu=menu, body=body, **parts))
        expected.append("\n".join(blocks))
    assert extract_texts(spark, pages) == expected


def test_keeps_lead_and_body_in_dissimilar_sibling_elements(spark):
    rng, pages, expected = random.Random(2), [], []
    layouts = [
        "<main><div class=intro><h1>Title</h1>{lead}</div><div class=text>{body}</div></main>",
        "<div class=intro><h1>Title</h1>{lead}</div><div><div class=text>{body}</div></div>",
        "<div><h1>Title</h1>{lead}<div class=text>{body}</div></div>",
        "<div class=intro><h2>Title</h2>{lead}</div><div class=ad>{lead}</div><section>{body}</section>",
    ]
    for layout in layouts:
        for n_lead, n_body in [(1, 3), (1, 9), (3, 1), (2, 2)]:
            lead, body = (
                [generate_prose(rng, 6) for _ in range(count)]
                for count in (n_lead, n_body)
            )
            pages.append(
                layout.format(
                    lead="<p>" + "<p>".join(lead),
                    body="<p>" + "<p>".join([*body, "End."]),
                )
            )
            expected.append("\n".join(["Title", *lead, *body, "End."]))
    assert extract_texts(spark, pages) == expected


def test_keeps_full_article_despite_misleading_class_names_and_block_lengths(spark):
    rng = random.Random(4)
    first_paragraph, second_paragraph, unrelated_text = (
        generate_prose(rng, 8) for _ in range(3)
    )
    title = "<h1>Title</h1>"
    body = f"<p>{first_paragraph}</p><p>{second_paragraph}</p>"
    menu = "<ul>" + "<li><a href=/>Section</a>" * 6 + "</ul>"
    comment_thread = f"<div><div>Ann</div><p>{unrelated_text}</div>" * 3
    article_blocks = ["Title", first_paragraph, second_paragraph]
    cases = {
        f"<article>{title}<div class='article-body has-ads'>{body}</div></article>": article_blocks,
        f"{title}<div class='content has-sidebar'>{body}</div>": article_blocks,
        f"{menu}{title}<div class=sidebar>{body}</div>": article_blocks,
        f"<article class='post category-social-media'><h2>Title</h2>{body}</article>": article_blocks,
        f"<article class=sponsored><h2>Title</h2>{body}<div class=share-buttons>Tell a friend</div></article>": article_blocks,
        f"<article>{title}<p>{first_paragraph}</p><section id=related-work><p>{second_paragraph}</section></article>": article_blocks,
        f"<header><h1>Site</h1>{menu}</header><div class=story><header>{title}</header>{body}</div>": article_blocks,
        f"<article>{title}<p>{first_paragraph}<ul><li><a href=#>Source</a></ul><p>{second_paragraph}</article>": [
            "Title",
            first_paragraph,
            "Source",
            second_paragraph,
        ],
        f"<main><div class=a>{title}{body}</div><div class=b><p>End.</div></main>": [
            *article_blocks,
            "End.",
        ],
        f"{menu}<div class=a><h2>Title</h2><p>Lead.</div><div class=b>{body}</div>": [
            "Title",
            "Lead.",
            first_paragraph,
            second_paragraph,
        ],
        f"<div class=a>{unrelated_text[:200]}</div>{menu}<div class=b>{title}{body}</div><div class=c><p>{unrelated_text}</div>": article_blocks,
        f"<div class=a>{title}{body}</div><div class=b>{comment_thread}</div>": article_blocks,
    }
    assert dict(zip(cases, extract_texts(spark, cases))) == {
        page: "\n".join(blocks) for page, blocks in cases.items()
    }


def test_dense_lines_match_reference_gaussian_smoothing_and_two_means_clustering():
    rng = random.Random(5)
    kernel = {offset: math.exp(-offset * offset / 2) for offset in range(-2, 3)}
    for n_lines in range(1, 40):
        lines = [
            (rng.choice([9, 900]) * rng.random(), rng.randint(1, 9))
            for _ in range(n_lines)
        ]
        ratios = {
            i: math.log(1 + n_characters / n_tags)
            for i, (n_characters, n_tags) in enumerate(lines)
        }
        smoothed = [
            sum(ratios.get(i + offset, 0) * kernel[offset] for offset in kernel)
            / sum(kernel.values())
            for i in ratios
        ]
        sorted_values = sorted([0, *smoothed])
        split_index = min(
            range(1, n_lines + 1),
            key=lambda n: sum(
                len(cluster) * pvariance(cluster)
                for cluster in (sorted_values[:n], sorted_values[n:])
            ),
        )
        expected = [
            max(ratios[i], smoothed[i]) >= sorted_values[split_index] for i in ratios
        ]
        assert (
            find_dense_lines(*np.transpose(lines), smoothing=1.0).tolist() == expected
        )


def test_excludes_longer_comment_thread_without_class_name_hints(spark):
    rng = random.Random(3)
    text, comment_thread = generate_prose(rng, 12), "".join(
        f"<div><a href=#>name</a><p>{generate_prose(rng, 6)}</div>" for _ in range(4)
    )
    page = f"<main><div class=a1><h1>Title</h1><p>{text}</div><div class=b2>{comment_thread}</div></main>"
    assert extract_texts(spark, [page]) == [f"Title\n{text}"]


def test_extracts_content_by_text_density_without_markup_hints(spark):
    text = generate_prose(random.Random(1), 8)
    boilerplate = (
        "<div>" + "<div><span><b>item</b></span><img><i>more</i></div>" * 150 + "</div>"
    )
    assert extract_texts(
        spark, [f"{boilerplate}<div>{text}<br>{text}</div>{boilerplate}"]
    ) == [f"{text}\n{text}"]


def test_handles_html_entities_whitespace_and_malformed_markup(spark):
    cases = {
        None: "",
        "": "",
        "<nav><a href=/>only a menu</a></nav><!-- and a comment -->": "",
        "plain text": "plain text",
        "<article><p> a &amp;amp;\n\t<b>b</b>c &#233;&lt;<p><i>open<br><p>see <a href=/>this</a></article>": "a &amp; bc é<\nopen\nsee this",
        "<article><pre><span class=comment># kept</span></pre><span class=ad>gone</span></div></b><![x[": "# kept",
        f"<p>far &#{'9' * 5000}; out": "far � out",
        "<div>" * 5000 + "deep": "deep",
        "<article>"
        + "<p>one of very many</p>" * 30_000: "\n".join(["one of very many"] * 30_000),
    }
    assert extract_texts(spark, cases) == list(cases.values())


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    pages_df = create_small_dataframe(
        spark, [(None, "old", "<p>new")] * 2, "page_id long, text string, html string"
    )
    assert_same_rows(extract_main_text(pages_df), [(None, "new", "<p>new")] * 2)
    assert (
        "Exchange" not in get_physical_plan(extract_main_text(pages_df))
        and extract_texts(spark, []) == []
    )


def test_query_returns_article_text_for_each_page(spark, small_dir):
    expected = []
    for page in read_table_rows(small_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, small_dir), expected)
