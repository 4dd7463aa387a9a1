import subprocess
import sys
from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm import html_extraction
from adfunnel.llm.dom import parse
from adfunnel.llm.layouts import CONTENT_WORD, generate_synthetic_page
from adfunnel.llm.queries import read_table
from tests.llm.support import evaluate_column, generate_prose

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav><ul>{links}</ul></nav><div class='cookie-notice'>{aside}</div>"
        "<main><article>{article}<div class='ad-slot'>Buy</div><form><label>Mail</label><button>Go</button></form>"
        "<section id='comments'><article><p>{comment}</p></article></section></article></main>"
        "<aside><p>{aside}</p></aside><footer>© Site</footer>"
    ),
    "named": (
        "<div class='page has-sidebar'><div id='menu'><ul>{links}</ul></div><div class='post'>{article}</div>"
        "<div class='sidebar'><div class='content'><p>{aside}</p></div></div><div class='siteFooter'>© Site</div></div>"
    ),
    "bare": "<div><ul>{links}</ul></div><div>Buy one today</div><div>{article}</div><div>© Site</div>",
}


def page(layout, seed):
    """Return a synthetic HTML page and its expected main text."""
    blocks = [
        f"Title {seed}",
        generate_prose(27, (seed, 1)),
        "Yes.",
        generate_prose(27, (seed, 2)),
        generate_prose(20, (seed, 3)),
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    parts = {
        "links": LINKS,
        "article": article,
        "aside": generate_prose(14, (seed, 4)),
        "comment": generate_prose(27, (seed, 5)),
    }
    return (
        f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout].format(**parts)}</body>",
        "\n\n".join(blocks),
    )


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return html_extraction.fit_from_markup(
        read_table(spark, str(data_dir / "sf0.01"), "pages")
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_model_generalises_across_markup_styles(model, layout):
    pages, expected_texts = zip(*(page(layout, seed) for seed in range(5)))
    assert model.main_texts(pa.array(pages)).to_pylist() == list(expected_texts)


FIRST = generate_prose(26, "first")
SECOND = generate_prose(22, "second")
CHATTER = f"<p>{generate_prose(27, 'chatter')}</p>"
OPENING = f"<h1>Title</h1><p>{FIRST}</p>"
MENU = f"<nav><ul>{LINKS}</ul></nav>"
MISLEADING_PAGES = {
    f'<article class="post category-social">{OPENING}</article><div class="comments">{CHATTER * 6}</div>': [],
    f'<article>{OPENING}<section id="social-history"><h2>Past</h2><p>{SECOND}</p></article>': [
        "Past",
        SECOND,
    ],
    f'<article>{OPENING}<h2 id="related-work">Related work</h2><p>{SECOND}</p></article>': [
        "Related work",
        SECOND,
    ],
    f"<header>Site</header><article><header><h1>Title</h1></header><p>{FIRST}</p></article>": [],
    f'<article>{OPENING}<ins class="ad">Buy now</ins><span class="cookie-notice">We use cookies.</span></article>': [],
    f'<main><article>{OPENING}</article><div id="discussion"><h3>Readers</h3>{CHATTER * 3}</div></main>': [],
    f"<article>{OPENING}<p>Un<a class=x href=/x>link</a>ed <b class=ad>Buy</b> end.</article>": [
        "Unlinked end."
    ],
    f'<article>{OPENING}{"<div class=ad>Buy</div>" * 300}<div id="comments">{CHATTER * 3_000}</div></article>': [],
}


@pytest.mark.parametrize("number", range(len(MISLEADING_PAGES)))
def test_misleading_markup_is_classified_in_context(model, number):
    body, extra_blocks = list(MISLEADING_PAGES.items())[number]
    (text,) = model.main_texts(
        pa.array([f"{MENU}{body}<footer>© Site</footer>"])
    ).to_pylist()
    assert text.split("\n\n") == ["Title", FIRST, *extra_blocks]


def test_trained_model_outperforms_untrained_on_unseen_layouts():
    trees = [
        parse(generate_synthetic_page(html_extraction.NUM_SYNTHETIC_PAGES + n))
        for n in range(300)
    ]

    def compute_accuracy(model) -> float:
        node_predictions = (
            pair
            for tree_and_mask in zip(trees, model.content(trees))
            for pair in zip(*tree_and_mask)
        )
        return fmean(
            is_content == node.text.startswith(CONTENT_WORD)
            for node, is_content in node_predictions
            if node.text
        )

    assert (
        compute_accuracy(html_extraction.general_model())
        > 0.97
        > 0.8
        > compute_accuracy(html_extraction.ContentModel.untrained())
    )


def test_pickled_model_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer)(pyarrow.array(['<article>Hi.']))[0])"
    pickled_extractor = cloudpickle.dumps(html_extraction.general_model().main_texts)
    process = subprocess.run(
        [sys.executable, "-E", "-c", script],
        input=pickled_extractor,
        cwd=tmp_path,
        capture_output=True,
    )
    assert process.stdout == b"Hi.\n", process.stderr


def test_extracts_main_text_from_edge_case_pages(spark, model):
    long_article = [f"Paragraph {n} of many." for n in range(10_000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><script>x()</script><footer>© Site</footer>": "",
        "Plain text, and no markup at all.": "Plain text, and no markup at all.",
        f"<nav>{LINKS}</nav><article><p>Hi.</article><aside>{generate_prose(300, 1)}</aside>": "Hi.",
        "<article><p>See</p><ul><li><a href=/x>this</a></ul><table><td>1<td>2</table>": "See\n\nthis\n\n1\n\n2",
        "<nav>x</nav><article><h1>List</h1><ul>"
        + "<li>item" * 40: "List"
        + "\n\nitem" * 40,
        "<article>" + "<div>" * 3_000 + "Deep down.": "Deep down.",
        "<article><p>" + "<p>".join(long_article): "\n\n".join(long_article),
    }
    assert evaluate_column(spark, cases, model.main_text(col("text"))) == list(
        cases.values()
    )


def test_fit_learns_non_semantic_layout_from_labelled_pages(spark):
    rows = [page("bare", seed) for seed in range(30)]
    labelled_df = create_literal_table(
        spark,
        [*rows, rows[0], (None, ""), ("<p>x", None)],
        "html string, main_text string",
    )
    model = html_extraction.fit(labelled_df.withColumn("text", lit("x")))
    html, expected_text = page("bare", "unseen")
    assert model.main_texts(pa.array([html])).to_pylist() == [expected_text]
    assert (
        model.field.edge_weights != html_extraction.general_model().field.edge_weights
    ).any()


def test_fit_from_markup_learns_corpus_specific_class_names(spark):
    def build_page(tag, seed):
        return f'{MENU}<{tag} class="inhalt"><p>{generate_prose(20, seed)}</{tag}><div class="kommentare">{CHATTER * 2}</div>'

    pages_df = create_literal_table(
        spark, [(build_page("main", n),) for n in range(40)], "html string"
    )
    model = html_extraction.fit_from_markup(pages_df)
    non_semantic_pages = pa.array([build_page("div", "unseen")])
    assert model.main_texts(non_semantic_pages).to_pylist() == [
        generate_prose(20, "unseen")
    ]
    assert html_extraction.general_model().main_texts(
        non_semantic_pages
    ) != model.main_texts(non_semantic_pages)


def test_model_fitted_on_empty_input_falls_back_to_semantic_markup(spark):
    empty_df = create_literal_table(spark, [], "html string")
    model, (html, expected_text) = html_extraction.fit_from_markup(empty_df), page(
        "semantic", 0
    )
    assert model.main_texts(pa.array([html])).to_pylist() == [expected_text]
    assert empty_df.select(model.main_text(col("html"))).collect() == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; b&#x21; &lt;i&gt; &copy 1 < 2</p>", ["a & b! <i> © 1 < 2"]),
        (
            "<p> un<b>break</b>able\n\t here<br>too <p>next",
            ["unbreakable here too", "next"],
        ),
        ("<div>before<p>inside</p>after</div>", ["before", "inside", "after"]),
        (
            "<p>a<script>t='</p>'</script><!-- c -->b<span hidden><span>x</span>y</span>c</p>",
            ["abc"],
        ),
        (
            "<p style='display: none'>x<p>shown</p></div></p><![bogus[ x ]]><svg><title>x</title></svg>",
            ["shown"],
        ),
        (
            "<ul><li>one<ul><li>inner</ul><li>two</ul><h1>a</h2>b",
            ["one", "inner", "two", "a", "b"],
        ),
    ],
)
def test_parses_text_blocks_from_malformed_and_nested_markup(html, blocks):
    assert [node.text for node in parse(html) if node.text] == blocks


HTML_FRAGMENTS = (
    "<p> </p> <a <li> </ul> <svg> <td> <![ <!-- &# > x <b\thidden> </b> <main>".split(
        " "
    )
)


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_valid_tree_and_non_null_text(fragments):
    tree = parse("".join(fragments))
    assert (
        html_extraction.general_model()
        .main_texts(pa.array(["".join(fragments)]))[0]
        .is_valid
    )
    assert all(
        node.parent < index and node.depth == tree[node.parent].depth + 1
        for index, node in enumerate(tree)
        if index
    )
