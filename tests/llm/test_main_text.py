import html
import re
from collections import Counter

import numpy as np

from tests.llm import corpora
from tests.llm.corpora import generate_text
from vectorloom.llm import decision_tree, queries
from vectorloom.llm.html_blocks import block_features, extract_text_blocks
from vectorloom.llm.labelled_layouts import generate_labelled_pages
from vectorloom.llm.main_text import (
    default_classifier,
    extract_main_text,
    train_classifier,
)
from vectorloom.session import create_local_df

FIRST = generate_text("first", 50)
SECOND = generate_text("second", 35)
OTHER = generate_text("other", 45)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">All news</a></ul>'

# Synthetic pages, written independently of the classifier's training layouts.
PAGES = {
    f"""<html><head><title>Site</title><style>p {{}}</style><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><header><h1>The Site</h1>{MENU_HTML}</header><div id="cookieBanner">{OTHER}</div>
        <main><article><header><h1>Fish &amp; chips</h1></header><p>{FIRST}<div class="ad-slot">{OTHER}</div>
        <h2>Then</h2><p>It  is <b>caf&eacute;</b>s,<br>&#x41;&nbsp;\n &lt;b&gt;.<p>{SECOND}
        <section class="comments"><article><p>{OTHER}</p></article></section></article>
        <aside><p>{OTHER}</p></aside></main><form><p>{OTHER}</p></form><footer>{OTHER}</footer>""": (
        f"Fish & chips\n{FIRST}\nThen\nIt is cafés, A <b>.\n{SECOND}"
    ),
    f"""<table><tr><td>{MENU_HTML}<td><h1>Old style</h1><p>{FIRST}</p><!-- {OTHER} --><p>{SECOND}</p></table>
        {MENU_HTML}<div>&copy; 1999</div>""": f"Old style\n{FIRST}\n{SECOND}",
    f"""<div class="nav">{MENU_HTML}</div><div class="entry-content">{FIRST}<br><br>{SECOND}<p hidden>{OTHER}</p></div>
        <div class="box">{OTHER}</div>""": f"{FIRST}\n{SECOND}",
    f"""<form id="page"><div class="layout-sidebar">{MENU_HTML}<article><p>{FIRST}</p></article>
        <div class="sidebar"><p>{SECOND}</p></div></div></form>""": FIRST,
    f"""<div class="a1">{MENU_HTML}</div><div class="b2"><p>{generate_text("notice", 25)}</p></div><div class="c3"><h1>No hints</h1>
        <p>{FIRST}</p><ul><li>Short point</li></ul><p>{SECOND}</p></div>
        <div class="d4"><div><p>{OTHER}</p></div><div><p>{generate_text("reply", 30)}</p></div></div>""": (
        f"No hints\n{FIRST}\nShort point\n{SECOND}"
    ),
    f'<nav>{MENU_HTML}</nav><div class="ad">{OTHER}</div><article></article><footer>{OTHER}</footer>': "",
    f"<![odd]></b></div><article><p><b>{FIRST}<p>{SECOND}": f"{FIRST}\n{SECOND}",
    "<article>"
    + "<div>" * 3_000
    + f"<p>{FIRST}</p>" * 2_000: "\n".join([FIRST] * 2_000),
    MENU_HTML: "",
    " ": "",
    "": "",
    None: "",
}


def create_pages_df(spark, rows):
    return corpora.with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def test_extracts_main_text_across_layouts_and_edge_cases(spark):
    rows = [(page_id, f"page {page_id}", page) for page_id, page in enumerate(PAGES)]
    rows += [rows[0], (None, None, rows[1][2])]
    expected = [
        (page_id, url, PAGES[page], len(PAGES[page])) for page_id, url, page in rows
    ]
    assert Counter(
        map(tuple, extract_main_text(create_pages_df(spark, rows)).collect())
    ) == Counter(expected)


def test_block_features_include_adjacent_blocks():
    features = block_features(
        extract_text_blocks(
            '<p>one two three</p><p><a href="/">four</a> five</p><h2>six</h2>'
        )
    )
    assert features[1].tolist() == [2, 0.5, 3, 0, 1, 0, 0, 0, 0, 0, 1, 0, 0, 1, 0, 0]


def test_accuracy_on_held_out_layouts():
    is_correct = []
    for page, text in generate_labelled_pages(300, seed=1):
        blocks = extract_text_blocks(page)
        labels = [block.text in text.split("\n") for block in blocks]
        is_correct += list(
            decision_tree.predict(default_classifier(), block_features(blocks))
            == labels
        )
    assert np.mean(is_correct) > 0.98


def test_custom_classifier_learns_from_training_labels(spark):
    training_rows = [
        (
            f"<p>{generate_text(seed, 3)}</p><p>{generate_text(-seed, 40)}</p>",
            generate_text(seed, 3),
        )
        for seed in range(1, 20)
    ]
    classifier = train_classifier(
        create_local_df(
            spark, [*training_rows, (None, None)], "html string, text string"
        )
    )
    held_out_df = create_pages_df(spark, [(1, "", f"<p>a caption</p><p>{FIRST}</p>")])
    assert extract_main_text(held_out_df, classifier).first().text == "a caption"


def test_empty_table(spark):
    assert not extract_main_text(create_pages_df(spark, [])).collect()


def test_extracts_article_text_from_sample_data(spark, sample_dir):
    text_by_page_id = {
        row.page_id: row.text
        for row in queries.page_main_texts(spark, sample_dir).collect()
    }
    for page_id, page in corpora.read_rows(sample_dir, "pages", "page_id", "html"):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert text_by_page_id[page_id] == "\n".join(filter(None, texts))
