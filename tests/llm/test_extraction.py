import html
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outagelens.llm import crf, queries
from outagelens.llm.block_features import block_features, classify_zones
from outagelens.llm.extraction import extract_main_text, train_extractor
from outagelens.llm.html_blocks import parse_leaf_blocks
from outagelens.llm.page_layouts import generate_labelled_layouts
from outagelens.plans.reuse import materialize
from tests.llm.corpus import create_df, generate_text, read_parquet_rows

LABELLED_PAGE_SCHEMA = pa.schema([("html", pa.string()), ("main_text", pa.string())])


def make_non_semantic_page(seed):
    """Return the HTML and main text of a synthetic page without semantic markup."""
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    title = random_text(3, 8)
    paragraphs = [random_text(3, 80) + "." for _ in range(rng.randint(2, 7))]
    body = [f"<p>{text}</p>" for text in paragraphs]
    body.insert(
        rng.randrange(1, len(body)),
        f'<div><a href="/buy">{random_text(3, 12)}</a></div>',
    )
    menu = "".join(f'<li><a href="/">{random_text(1, 2)}</a>' for _ in range(4))
    comments = "".join(
        f"<div><b>{random_text(1, 2)}</b><p>{random_text(3, 60)}.</div>"
        for _ in range(seed % 4)
    )
    page = f"<ul>{menu}</ul><div><h1>{title}</h1>{''.join(body)}</div><div>{comments}</div>"
    return f"{page}<div><p>{random_text(5, 20)}.</p></div>", "\n\n".join(
        [title, *paragraphs]
    )


@pytest.fixture(scope="module")
def model(spark):
    pages = [make_non_semantic_page(seed) for seed in range(300)] + [
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    return train_extractor(create_df(spark, pages, LABELLED_PAGE_SCHEMA), max_pages=150)


def test_held_out_pages_have_high_exact_match_rate(spark, model):
    pages = create_df(
        spark,
        [make_non_semantic_page(seed) for seed in range(1000, 1100)],
        LABELLED_PAGE_SCHEMA,
    )
    results = extract_main_text(pages, model).collect()
    assert sum(row.text == row.main_text for row in results) >= 97


def test_query_extracts_article_from_every_page(spark, sample_dir):
    results_by_id = {
        row.page_id: row
        for row in queries.main_texts(spark, sample_dir, None, 40).collect()
    }
    for page in read_parquet_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert tuple(results_by_id[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_unseen_layouts_have_high_precision_and_recall(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages")
    model = train_extractor(materialize(generate_labelled_layouts(pages)))
    results = extract_main_text(
        generate_labelled_layouts(pages, 500, seed=1), model
    ).collect()
    block_sets = [
        (set(row.text.split("\n\n")), set(row.main_text.split("\n\n")))
        for row in results
    ]
    correct_chars = sum(
        len(block) for actual, expected in block_sets for block in actual & expected
    )
    assert correct_chars > 0.97 * sum(
        len(block) for actual, _ in block_sets for block in actual
    )
    assert correct_chars > 0.97 * sum(
        len(block) for _, expected in block_sets for block in expected
    )


def make_misleading_pages():
    """Return synthetic pages that wrap one article in boilerplate-like markup, and its text."""
    paragraphs = [generate_text(n, 40) + "." for n in range(12)]
    start, end = (
        "".join(f"<p>{p}</p>" for p in chunk)
        for chunk in (paragraphs[:9], paragraphs[9:])
    )
    title = "<h1>What it is about</h1>"
    body = f"{start}<h2>Its social impact</h2>{end}"
    section = (
        f'{start}<section id="social-impact"><h2>Its social impact</h2>{end}</section>'
    )
    comment_divs = (
        f'<div class="comment"><b>me</b><p>{generate_text(n, 45)}.</p></div>'
        for n in range(20, 30)
    )
    comments = f'<div id="comments"><h3>Comments</h3>{"".join(comment_divs)}</div>'
    sidebar = f'<aside class="sidebar"><h3>About us</h3><p>{generate_text(40, 50)}.</p></aside>'
    menu = '<nav><a href="/">Home</a></nav>'
    footer = "<footer><p>All rights kept.</p></footer>"
    layouts = [
        f'<div class="wrap"><article>{title}{body}</article>{sidebar}</div>',
        f'<div class="content-sidebar-wrap"><article>{title}{body}</article>{sidebar}</div>',
        f'<div class="sidebar-right"><div>{title}{body}</div>{sidebar}</div>',
        f'<article class="post comments-open">{title}{body}</article>{sidebar}',
        f"<article>{title}{section}</article>{sidebar}",
    ]
    pages = [menu + layout + comments + footer for layout in layouts]
    pages.append(f"<form>{pages[0].replace('h1', 'h2')}</form>")
    pages.append(pages[-1].replace("article", "div"))
    blocks = ["What it is about", *paragraphs[:9], "Its social impact", *paragraphs[9:]]
    return pages, "\n\n".join(blocks)


def test_keeps_article_and_drops_boilerplate_despite_misleading_markup(
    spark, sample_dir, tmp_path
):
    pages, article = make_misleading_pages()
    extra_rows = [
        {"page_id": -n, "url": None, "html": page} for n, page in enumerate(pages, 1)
    ]
    table = pa.Table.from_pylist(read_parquet_rows(sample_dir, "pages") + extra_rows)
    pq.write_table(table, tmp_path / "pages.parquet")
    results = queries.main_texts(spark, str(tmp_path)).filter("page_id < 0").collect()
    assert [row.text == article for row in results] == [True] * len(pages)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e<p>&lt;f&gt; &amp;amp; &#233;",
            ["a bc d e", "<f> &amp; é"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d</span></div></div>e", ["a", "b", "c", "d", "e"]),
        ("<p>a<span hidden><span>b</span>c</span>d<button>e</button></p>", ["ad"]),
        (
            "<b><p>a</b>b</p><table><tr><td>c<td>d<tr><td>e</table>",
            ["ab", "c", "d", "e"],
        ),
    ],
)
def test_parses_leaf_blocks(markup, expected):
    assert [block.text for block in parse_leaf_blocks(markup)] == expected


def test_boilerplate_classification_excludes_wrappers_and_article_header():
    page = """<form><header>a</header><div class="has-sidebar"><article><header><h1>b</h1></header>
        <p>c</p><ol id="readerComments"><li>d</ol></article></div>
        <span class="ad">e</span></form>"""
    assert classify_zones(parse_leaf_blocks(page)) == [
        "furniture",
        "article",
        "article",
        "furniture",
        "furniture",
    ]


def test_block_features_handle_malformed_html():
    fragments = "<p> </p> <li> <td> <div> </div> <h1> <a\thref=x> </a> <svg> </svg> <![x <!-- --> < & x"
    fragments = [
        *fragments.split(" "),
        '<i class="ad">',
        "</i>",
        "<p hidden>",
        "<header>",
        "&#xD800;",
    ]
    rng = random.Random(0)
    for _ in range(2000):
        blocks = parse_leaf_blocks("".join(rng.choices(fragments, k=20)))
        assert len(block_features(blocks)) == len(blocks)


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    model = crf.LinearChainCRF(dict(zip("abcd", range(4))), weights, transitions)
    sequences = [["ab", "c", "dx", "a", "bcd", ""], [], ["d"], ["c", "c", "ad"]]
    for sequence, labels in zip(sequences, crf.decode(model, sequences), strict=True):
        emissions = [
            weights[["abcd".index(feature) for feature in item.strip("x")]].sum(0)
            for item in sequence
        ]
        path_scores = {
            path: sum(scores[label] for scores, label in zip(emissions, path))
            + sum(transitions[pair] for pair in itertools.pairwise(path))
            for path in itertools.product(range(3), repeat=len(sequence))
        }
        assert tuple(labels) == max(path_scores, key=path_scores.get)


def test_crf_loss_and_gradient_match_brute_force(monkeypatch):
    sequences = [["ab", "c", "a"], ["bc"], ["c", "ac"]]
    labels = [[0, 1, 1], [2], [1, 0]]
    loss_fns = []
    monkeypatch.setattr(
        crf,
        "_minimize",
        lambda loss_fn, initial_params: loss_fns.append(loss_fn) or initial_params,
    )
    crf.fit(sequences, labels, 3, penalty=0.5)

    def reference_loss(flat_params):
        weights, transitions = np.split(flat_params.reshape(-1, 3), [3])

        def score(sequence, path):
            emissions = (
                weights["abc".index(feature), label]
                for item, label in zip(sequence, path)
                for feature in item
            )
            return sum(emissions) + sum(
                transitions[pair] for pair in itertools.pairwise(path)
            )

        def log_partition(sequence):
            paths = itertools.product(range(3), repeat=len(sequence))
            return np.logaddexp.reduce([score(sequence, path) for path in paths])

        return (
            sum(map(log_partition, sequences))
            - sum(map(score, sequences, labels))
            + flat_params @ flat_params / 4
        )

    params = np.random.default_rng(0).normal(size=18)
    loss, gradient = loss_fns[0](params)
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-5
        for step in np.eye(18) * 1e-5
    ]
    assert loss == pytest.approx(reference_loss(params)) and gradient == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_extracts_text_from_edge_case_pages(spark, model):
    page, text = make_non_semantic_page(1)
    paragraphs = [generate_text(seed, 30) + "." for seed in range(8000)]
    long_page = "<div><h1>A long page</h1><p>" + "<p>".join(paragraphs)
    rows = [
        (None, ""),
        ("", ""),
        ("<html><body> </body>", ""),
        (page, text),
        (page, text),
    ]
    rows += [
        (long_page, "\n\n".join(["A long page", *paragraphs])),
        ("<div>" * 50_000, ""),
    ]
    pages = create_df(
        spark, rows, LABELLED_PAGE_SCHEMA, clashing=True
    ).withColumnRenamed("kept", "text")
    results = extract_main_text(pages, model).collect()
    assert [row.text == row.main_text for row in results] == [True] * len(rows)


def test_model_trained_on_empty_input_keeps_all_blocks(spark):
    model = train_extractor(create_df(spark, [], LABELLED_PAGE_SCHEMA))
    pages = create_df(spark, [("<nav>a</nav><p>b</p>",)], LABELLED_PAGE_SCHEMA)
    assert extract_main_text(pages, model).first().text == "a\n\nb"
