import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from fleetvitals.llm import token_tree
from fleetvitals.llm.token_counts import EDITS_TYPE, count_tokens
from fleetvitals.llm.token_tree import TokenTree
from tests.llm.corpus import (
    to_multiset,
    document,
    make_dataframe,
    make_edge_case_documents,
    prose,
)

TEXT_FRAGMENTS = [
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "'ll",
    "é",
    "42",
    ".",
    ",",
    "-",
    "_",
    "字",
    "。",
    "\xa0",
    "\x1f",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def count():
    """Return a reference token counter that uses the same vocabulary with a different library."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None)
@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 80), st.integers(0, 30), TEXTS), max_size=8),
)
def test_incremental_count_matches_full_recount_after_edits(count, text, edits):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_tree, "LEAF_CHARS", 2)
        tree = TokenTree.of_text(text, count)
        assert tree.total == count(text)
        for start, n_removed, replacement in edits:
            start, end = min(start, len(text)), min(start + n_removed, len(text))
            tree = TokenTree.from_bytes(tree.to_bytes())
            tree.edit(text, start, end, replacement, count)
            text = text[:start] + replacement + text[end:]
            assert tree.total == count(text)


def test_persisted_tree_reencodes_only_edited_region(spark, count, tmp_path):
    text = prose(0, 5000)
    count_tokens(
        make_dataframe(spark, [document(1, text), document(2, text)])
    ).write.parquet(f"{tmp_path}/t")
    edited = spark.read.parquet(f"{tmp_path}/t").withColumns(
        {
            "edits": expr("array(struct(900, 920, '<|endoftext|>'))"),
            "text": expr("IF(doc_id = 1, text, upper(text))"),
        }
    )
    fresh, stale = count_tokens(edited, "edits", "tree").orderBy("doc_id").collect()
    assert (
        fresh.text == f"{text[:900]}<|endoftext|>{text[920:]}"
        and fresh.reencoded_chars < 450
    )
    assert (fresh.tree_reused, stale.tree_reused) == (True, False)
    assert (fresh.n_tokens, stale.n_tokens) == (count(fresh.text), count(stale.text))


def test_handles_null_and_out_of_range_edits(spark, count):
    edits = [None, (None, 1, "x"), (-5, 1, None), (99, None, "!"), (2, 0, " ")]
    docs = spark.createDataFrame(
        [(1, "hello", edits)], f"doc_id int, text string, e {EDITS_TYPE}"
    )
    (row,) = count_tokens(docs, "e").collect()
    assert (row.text, row.n_edits, row.n_tokens) == ("el lo!", 3, count("el lo!"))


def test_handles_edge_case_rows(spark, count):
    token_counts = count_tokens(
        make_dataframe(spark, make_edge_case_documents(), clashing=True)
    )
    expected = [(row[0], count(row[1]), 0) for row in make_edge_case_documents()]
    assert to_multiset(
        token_counts.select("doc_id", "n_tokens", "n_edits").collect()
    ) == to_multiset(expected)
    assert count_tokens(make_dataframe(spark, [])).collect() == []


def test_handles_millions_of_repeated_characters(spark):
    rows = [document(1, " " * 2_000_000 + "a"), document(2, "a" * 2_000_000)]
    token_counts = count_tokens(make_dataframe(spark, rows)).select(
        "doc_id", "n_tokens"
    )
    assert dict(token_counts.collect()) == {1: 2_000_000, 2: 500_000}
