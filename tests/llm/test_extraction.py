import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from fleetvitals.llm.extraction.dom import parse_pages
from fleetvitals.llm.extraction.layouts import (
    generate_labelled_page,
    generate_labelled_pages,
)
from fleetvitals.llm.extraction.main_text import (
    decode,
    extract_main_text,
    train_extractor,
)
from tests.llm.corpus import to_multiset, make_dataframe, prose, read

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Synthetic pages, written without the layout generator. Uppercase placeholders are article content.
CONTENT_BLOCKS = {
    "T": prose(1, 6),
    "A": prose(2, 70),
    "B": prose(3, 3),
    "C": prose(4, 45),
}
BOILERPLATE_BLOCKS = {
    "menu": '<a href="/">Home</a> <a href="/a">About</a>',
    "x": prose(5, 14),
    "y": prose(6, 60),
}
SITE_TEMPLATES = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><h1>{T}</h1><p>{A}<p>{B}"
    "<aside>{x}</aside><p>{C}</article><section id=comments><h2>Comments</h2><article><p>{y}</p>"
    "</article><article><p>{y}</p></article></section></main><footer><p>{x}</footer>",
    '<div id="top">{menu}</div><div class="cookieNotice">{x}<button>OK</button></div><div id=wrap>'
    '<div class="sidebar"><p>{y}</p></div><div class="post"><h2>{T}</h2><p>{A}</p>'
    '<div class="ad-slot">{x}</div><ul><li>{B}</ul><p>{C}</p></div><div class="comments"><p>{y}'
    '<p>{y}</div></div><div class="footer">{x}</div>',
    "<div><div>{menu}</div><div><h1>{T}</h1><div>{A}</div><div>{B}</div><div>{C}</div></div>"
    "<div>{menu} {x}</div></div>",
    "<table><tr><td>{menu}<td><h1>{T}</h1><p>{A}<p>{B}<p>{C}<tr><td colspan=2>{menu}</table>",
    '<body class="has-sidebar"><form><div role="navigation">{menu}</div><div role="main">'
    "<h1>{T}</h1><p>{A}</p><h3>{B}</h3><p hidden>{x}</p><blockquote>{C}</blockquote></div>"
    '<div role="contentinfo">{x}</div></form>',
    "<article><h1>{T}</h1><p>{A}</p><form><p>{x}</p><input></form><p>{B}</p>"
    "<script>'<p>{x}'</script><p>{C}</p><div class=share>{menu}</div><footer>{x}</footer>"
    "<div id=comments><p>{y}</div></article>",
]


@pytest.fixture(scope="module")
def trees(spark):
    return train_extractor(generate_labelled_pages(spark))


def extract_texts(spark, trees, pages):
    pages_df = make_dataframe(
        spark, [(n, None, page) for n, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [
        row.text
        for row in extract_main_text(pages_df, trees).orderBy("page_id").collect()
    ]


def test_extracts_main_text_from_handwritten_pages(spark, trees):
    pages = [
        template.format(**CONTENT_BLOCKS, **BOILERPLATE_BLOCKS)
        for template in SITE_TEMPLATES
    ]
    assert extract_texts(spark, trees, pages) == [
        "\n\n".join(CONTENT_BLOCKS.values())
    ] * len(SITE_TEMPLATES)


def test_generalizes_to_unseen_layouts(spark, trees):
    pages = [generate_labelled_page(seed) for seed in range(10**6, 10**6 + 300)]
    unlabelled = [re.sub(r' data-main="\d"', "", page) for page in pages]
    expected = [
        "\n\n".join(b.text for b in parse_pages([page]).blocks if b.is_main)
        for page in pages
    ]
    assert np.mean(np.array(extract_texts(spark, trees, unlabelled)) == expected) > 0.9


def test_decode_returns_highest_scoring_consistent_labelling():
    forest = parse_pages(["<div><p>a</p>b<ul><li>c</ul><p></div>"])
    nodes = range(len(forest.parents))
    leaves = {block.node for block in forest.blocks}

    def is_consistent(labels):
        content_parents = {forest.parents[node] for node in nodes[1:] if labels[node]}
        return all(
            labels[node] == (node in content_parents)
            for node in nodes
            if node not in leaves
        )

    candidates = list(filter(is_consistent, product([False, True], repeat=len(nodes))))
    for log_odds in np.random.default_rng(0).normal(size=(200, len(nodes))):
        assert tuple(decode(forest, log_odds)) == max(
            candidates, key=lambda labels: log_odds @ labels
        )


def test_handles_edge_case_rows(spark, trees):
    paragraphs = [prose(n, 12) for n in range(15_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<script>a</script><!-- b --><![if x]><![y]></p></div>", ""),
        (
            "<article><p>a &amp;lt; b&#233;<br>c\n\t<b>d</b>e &eacute;",
            "a &lt; bé c de é",
        ),
        (f"<article>{'<div><b>' * 5000}<p>{paragraphs[0]}", paragraphs[0]),
        (f"<article><p>{'<p>'.join(paragraphs)}", "\n\n".join(paragraphs)),
    ]
    pages = make_dataframe(
        spark, [(None, None, page) for page, _ in cases] * 2, PAGE_SCHEMA, clashing=True
    )
    expected = [(None, None, text) for _, text in cases] * 2
    assert to_multiset(extract_main_text(pages, trees).collect()) == to_multiset(
        expected
    )
    assert (
        extract_main_text(make_dataframe(spark, [], PAGE_SCHEMA), trees).collect() == []
    )
    with pytest.raises(ValueError, match="data-main"):
        train_extractor(make_dataframe(spark, [], PAGE_SCHEMA))
