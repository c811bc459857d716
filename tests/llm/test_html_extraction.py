import html
import re
from collections import Counter

import pytest

from tallymill.llm import html_extraction
from tallymill.llm.html_blocks import text_blocks
from tallymill.llm.html_examples import generate_example_pages
from tallymill.llm.html_extraction import extract_main_text, fit_block_classifier
from tallymill.llm.queries import main_texts
from tests.llm import layouts
from tests.llm.support import (
    documents,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import Tables, assert_same_rows

FIRST = generate_prose(1, 70)
SECOND = generate_prose(2, 45)
ASIDE = generate_prose(3, 30)
BODY = f"<h1>The title</h1><p>{FIRST}</p><p>Short one.</p><p>{SECOND}</p>"
TEXT = f"The title {FIRST} Short one. {SECOND}"
SECTION = f"<section><h2>parts</h2><p>{FIRST}</section>"
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>All the news</a><li><a href=/c>About</a></ul>"

# Synthetic pages, some with deliberately malformed markup, paired with their expected main text.
PAGES = [
    (None, ""),
    ("", ""),
    (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", ""),
    (
        f"<header><h1>Site</h1></header><main><article>{BODY}</article><aside><p>{ASIDE}</p></aside></main>",
        TEXT,
    ),
    (
        f"<body class='has-sidebar'><div id=mainContent>{BODY}</div><div class='cookie-bar'>{ASIDE}</div>",
        TEXT,
    ),
    (
        f"<article>{BODY}<section id=comments><article><p>{ASIDE}</p></article></section></article>",
        TEXT,
    ),
    (
        f"<form><div class=post>{BODY}<form><label>Your name</label><button>Send</button></form></div></form>",
        TEXT,
    ),
    (
        f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>© Some site</div>",
        TEXT,
    ),
    (
        f"<div><p>{ASIDE}</p></div><div>{BODY.replace('p>', 'div>')}</div><div>{f'<p>{FIRST}</p>' * 3}</div>",
        TEXT,
    ),
    (
        f"<div>{ASIDE}</div><div><h1>Two</h1>{SECTION * 2}</div>",
        f"Two{f' parts {FIRST}' * 2}",
    ),
    (
        f"<div id=content><h1>Above</h1><div class=entry><p>{FIRST}</div><p>{ASIDE}</div>",
        f"Above {FIRST}",
    ),
    (
        f"{LINKS}<div><div><h1>Split</h1>up</div><div><p>{FIRST}<p>{SECOND}</div></div>",
        f"Split up {FIRST} {SECOND}",
    ),
    (f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>© Some site</table>", TEXT),
    ("<ARTICLE><header><h1>A &amp; B</h1></header><p>&#233;&lt;p&gt;", "A & B é<p>"),
    ("<article><p>un<b>bro</b>ken&nbsp;\n text<br>here", "unbroken text here"),
    (
        "<article><script>a='</p>'</script><!-- <p>no --><p title='a>b'>1 < 2<style>p{}</style><p hidden>no",
        "1 < 2",
    ),
    (f"<article><p>&#{'9' * 5000};<![if x]></i></div> cut <a href='", "\ufffd cut"),
    ("<article>" + "<div>" * 20_000 + f"<p>{FIRST}" * 2000, " ".join([FIRST] * 2000)),
    (
        f"<div class=content-sidebar-wrap><article>{BODY}</article><aside><p>{ASIDE}</aside></div>",
        TEXT,
    ),
    (f"<div class='page right-sidebar'><article>{BODY}</article></div>", TEXT),
    (
        f"<div class='page right-sidebar'><div>{BODY}</div><div class=sidebar><p>{ASIDE}</div></div>",
        TEXT,
    ),
    (f"<article id=social-media-history>{BODY}</article>", TEXT),
    (
        f"<main><div class=content>{BODY}</div></main><article><h2>Next</h2><p>{generate_prose(4, 15)}</article>",
        TEXT,
    ),
    (
        f"<main><div class=content>{BODY}</div><article><p>{generate_prose(4, 8)}</article></main>",
        TEXT,
    ),
    (
        f"<article>{BODY}<section id=discussion><h2>Debate</h2><p>{ASIDE}</section></article>",
        f"{TEXT} Debate {ASIDE}",
    ),
    (
        f"<article>{BODY}<p>Up <span class=ad>Buy now</span> to<span hidden>day</span> here.",
        f"{TEXT} Up to here.",
    ),
    (
        f"<article>{BODY}<div id=disqus_thread><p>{ASIDE}<p>{generate_prose(4, 90)}</div></article>",
        TEXT,
    ),
    (
        f"<article>{BODY}<pre>x = 1 <span class=comment># one</span></pre></article>",
        f"{TEXT} x = 1 # one",
    ),
    (
        f"<main>{BODY}<div id=comments>{f'<p>{generate_prose(4, 120)}' * 8}</div></main>",
        TEXT,
    ),
    (
        f"<article>{BODY}</article><section id=comments><h1>Your say</h1><p>{generate_prose(4, 90)}<p>{ASIDE}</section>",
        TEXT,
    ),
    (
        f"<div>{BODY}</div><footer><h1>About us</h1><p>{generate_prose(4, 50)}</footer>",
        TEXT,
    ),
    (
        f"<main><article>{BODY}</article><article>{BODY}</article></main>",
        f"{TEXT} {TEXT}",
    ),
    (
        f"<article class=ad-free>{BODY}<ol class=commentlist><li>{ASIDE}</ol><ins class=adsbygoogle>Buy</ins>",
        TEXT,
    ),
    (
        f"<article>{BODY}<video>No player.</video><p style='Visibility: hidden'>{ASIDE}</article>",
        TEXT,
    ),
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(generate_example_pages(spark))


def test_layouts_and_malformed_markup(scattered, classifier):
    rows = [(i % 5 or None, page, "replaced") for i, (page, _) in enumerate(PAGES * 2)]
    pages = with_conflicting_columns(
        documents(scattered, rows, "page_id bigint, html string, text string")
    )
    result = check_and_drop_conflicting_columns(extract_main_text(pages, classifier))
    assert result["text"].to_pylist() == [text for _, text in PAGES * 2]
    assert extract_main_text(pages.limit(0), classifier).count() == 0


def test_accuracy_on_held_out_examples(spark, classifier):
    pages = extract_main_text(
        generate_example_pages(spark, 150, seed=1), classifier
    ).collect()
    pairs = [
        (Counter(page.text.split()), Counter(" ".join(page.main_blocks).split()))
        for page in pages
    ]
    true_positives = sum((actual & expected).total() for actual, expected in pairs)
    assert true_positives >= 0.98 * max(
        sum(map(Counter.total, counters)) for counters in zip(*pairs)
    )


def extract_layout_words(
    spark, classifier, strip=str, page_layouts=layouts.LAYOUTS
) -> tuple[list[str], int]:
    """Return the words extracted from the hand-written layouts and the expected number of article words."""
    pages = [strip(layouts.filled(layout)) for layout in page_layouts.values()]
    extracted = extract_main_text(
        documents(spark, zip(pages), "html string"), classifier
    ).collect()
    return [word for page in extracted for word in page.text.split()], "".join(
        pages
    ).count("keep")


@pytest.mark.parametrize(
    "strip", [str, layouts.without_names, layouts.without_names_or_telling_tags]
)
def test_precision_and_recall_on_hand_written_layouts(spark, classifier, strip):
    words, n_expected = extract_layout_words(spark, classifier, strip)
    assert words.count("keep") >= 0.98 * max(len(words), n_expected)


@pytest.mark.parametrize(
    ("strip", "precision", "recall"),
    [(str, 0.98, 0.99), (layouts.without_names, 0.88, 0.97)],
)
def test_precision_and_recall_on_held_out_layouts(
    spark, classifier, strip, precision, recall
):
    words, n_expected = extract_layout_words(
        spark, classifier, strip, layouts.HELD_OUT_LAYOUTS
    )
    assert words.count("keep") >= max(precision * len(words), recall * n_expected)


def test_predictions_depend_on_word_count_and_link_density(
    spark, classifier, monkeypatch
):
    def ablated_text_blocks(page: str) -> list[tuple]:
        return [(text, (0, 0, *features[2:])) for text, features in text_blocks(page)]

    baseline = extract_layout_words(spark, classifier)
    monkeypatch.setattr(html_extraction, "text_blocks", ablated_text_blocks)
    assert extract_layout_words(spark, classifier) != baseline


def test_neighbors_disambiguate_blocks_with_identical_features(spark, classifier):
    page = f"<p><a href=/>Home</a><p>Members only<p><a href=/>Join</a><p>{FIRST}<p>Quite so.<p>{SECOND}"
    features = dict(text_blocks(page))
    assert features["Members only"] == features["Quite so."]
    result = extract_main_text(documents(spark, [(page,)], "html string"), classifier)
    assert result.first().text == f"{FIRST} Quite so. {SECOND}"


def test_fit_raises_on_empty_training_data(spark):
    with pytest.raises(ValueError, match="no labelled blocks"):
        fit_block_classifier(generate_example_pages(spark, 0))


def test_training_labels_determine_extracted_blocks(spark):
    page = f"<p>{FIRST}</p><p>Keep this</p><p>{SECOND}</p>"
    labeled_df = documents(
        spark,
        [(page, ["Keep this"]), (None, None)],
        "html string, main_blocks array<string>",
    )
    assert (
        extract_main_text(labeled_df, fit_block_classifier(labeled_df, min_gain=0.1))
        .first()
        .text
        == "Keep this"
    )


def test_blocks_have_word_counts_and_link_densities():
    blocks = text_blocks("<div>ab <a href=x>cd</a><p><a name=y>e</a></div>一二三四五六")
    expected = [("ab cd", 2, 0.5), ("e", 1, 0.0), ("一二三四五六", 4, 0.0)]
    assert [(text, *features[:2]) for text, features in blocks] == expected


def test_query_returns_each_article(spark, given_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page.page_id, page.url, extract_article_text(page.html))
        for page in Tables(given_dir).pages
    ]
    assert_same_rows(
        main_texts(spark, given_dir), [(*row, len(row[-1])) for row in expected]
    )
