import zlib
from random import Random

import pyarrow as pa
import pytest
from fleetvitals.llm.lexicon import Matcher, folded_words
from fleetvitals.llm.toxicity import (
    ENGLISH,
    drop_toxic,
    learn_lexicon,
    with_toxicity_score,
)
from tests.llm.corpus import (
    to_multiset,
    document,
    make_dataframe,
    make_edge_case_documents,
    prose,
    read,
    write,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


# All toxic text in this file is synthetic test data.
@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("You IDIOT!", ["idiot"]),
        ("1d10t, id!ot and 1oser", ["idiot", "idiot", "loser"]),
        ("іdіоt ｌｏｓｅｒ id​iot", ["idiot", "loser", "idiot"]),
        ("tr@$h idiot$$$", ["trash", "idiot"]),
        ("ΤRΑSΗ, GΟ ΑWΑΥ", ["trash", "go away"]),
        ("ID!OT LOSER!Go away", ["idiot", "loser", "go away"]),
        ("closer idiots", []),
        ("the trash\ncan is trash", ["trash"]),
        ("grumblers go away", ["grumbl*", "go away"]),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, found):
    terms = ["idiot", "loser", "trash", "grumbl*", "go away"]
    assert [
        terms[hit] for hit in Matcher(terms, ["trash can"]).hits(folded_words(text))
    ] == found


def make_labelled_corpus(n_docs):
    """Return documents and labels. Every eighth document has words with a synthetic toxic stem."""
    rng, rows = Random(0), []
    for doc_id in range(n_docs):
        words = prose(doc_id, rng.randint(10, 200)).split()
        if doc_id % 8 == 0:
            words += [
                f"zorg{prose(rng.random(), 1)}" for _ in range(2 + len(words) // 80)
            ]
        rng.shuffle(words)
        rows.append(document(doc_id, " ".join(words)))
    return rows, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(n_docs)]


def test_learned_stem_matches_unseen_words(spark):
    rows, labels = make_labelled_corpus(800)
    edge_case_labels = [(None, 1), (700, None), (-1, 1), labels[0]]
    docs = make_dataframe(spark, rows, clashing=True)
    lexicon = learn_lexicon(
        docs,
        make_dataframe(spark, labels[:400] + edge_case_labels, LABEL_SCHEMA),
        max_examples=300,
    )
    retained_ids = {row.doc_id for row in drop_toxic(docs, lexicon).collect()}
    assert retained_ids == {doc_id for doc_id, toxic in labels if not toxic}


def test_scoring_handles_edge_case_rows_and_accounts_for_length(spark):
    insult_rows = [
        document(1, "you stupid idiot"),
        document(2, f"{prose(0, 5000)} you stupid idiot"),
    ]
    insult_rows.append(document(3, prose(0, 100_000) + " moron" * 2000))
    docs = make_dataframe(
        spark, make_edge_case_documents() + insult_rows, clashing=True
    )
    scores = {row.doc_id: row.score for row in with_toxicity_score(docs).collect()}
    assert (
        0 < scores[9001] == scores[9002] < scores[2] < 0.5 < scores[1] < scores[3] <= 1
    )
    filtered_docs = drop_toxic(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert to_multiset(row[:5] for row in filtered_docs.collect()) == to_multiset(
        [*make_edge_case_documents(), insult_rows[1]]
    )


def test_handles_empty_input(spark):
    assert (
        learn_lexicon(
            make_dataframe(spark, []), make_dataframe(spark, [], LABEL_SCHEMA)
        )
        == ENGLISH
    )
    blank_docs = make_dataframe(spark, [document(1, None), document(2, "")])
    assert (
        learn_lexicon(
            blank_docs, make_dataframe(spark, [(1, 0), (2, 1)], LABEL_SCHEMA)
        ).weights
        == ENGLISH.weights
    )
    assert drop_toxic(make_dataframe(spark, [])).collect() == []
