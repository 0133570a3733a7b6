"""Tests for toxicity scoring: text normalization, term matching, allowlisting, length scaling and lexicon training."""

import math
import random

import pytest

from deskroute.llm.folding import standard_folding
from deskroute.llm.toxicity import (
    ALLOWED_PHRASES,
    Lexicon,
    TermMatcher,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from deskroute.sources.inputs import create_small_df
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_rows_and_columns_preserved,
    to_multiset,
    documents,
    generate_long_row,
    generate_text_rows,
)

# All insults and their obfuscated variants in this module are synthetic test data.
TERMS = ["idiot", "loser", "trash", "stupid*", "bête", "shut up"]
LEXICON = Lexicon(dict.fromkeys(TERMS, 5.0))


def find_matched_terms(text: str) -> set[str]:
    return {
        TERMS[index]
        for index in TermMatcher(TERMS, ALLOWED_PHRASES, standard_folding()).evidence(
            text
        )
    }


@pytest.mark.parametrize(
    "text, term",
    [
        ("You IDIOT!!", "idiot"),
        ("1d10t", "idiot"),
        ("id!ot$$$", "idiot"),
        ("@idiot", "idiot"),
        ("іdіοt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("𝐢𝐝𝐢𝐨𝐭", "idiot"),
        ("id​i­ot", "idiot"),
        ("ídíöt", "idiot"),
        ("105er", "loser"),
        ("tr@$h", "trash"),
        ("$tup1dity", "stupid*"),
        ("BÊTE", "bête"),
        ("shut,\n  up", "shut up"),
        ("the trash can, you trash", "trash"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert find_matched_terms(text) == {term}


@pytest.mark.parametrize(
    "text",
    [
        "closer",
        "idiotype",
        "trashed",
        "bete",
        "ldiot",
        "10537",
        "Trash can",
        "trash bags",
        "",
    ],
)
def test_harmless_text_does_not_match(text):
    assert find_matched_terms(text) == set()


def test_scores_match_per_word_reference(spark):
    rows = [*generate_text_rows(40), generate_long_row()]
    weights = {"karo": 2.0, "mitu*": 1.5, "mitupa": 0.5}

    def compute_expected_score(text: str) -> float:
        words = text.split()
        total = sum(
            2 * (word == "karo")
            + 1.5 * word.startswith("mitu")
            + 0.5 * (word == "mitupa")
            for word in words
        )
        return 1 / (1 + math.exp(3 - total / math.sqrt(1 + len(words) / 200)))

    scores = {
        row.doc_id: row.score
        for row in score_toxicity(
            documents(spark, rows), Lexicon(weights, -3)
        ).collect()
    }
    assert scores == pytest.approx(
        {doc_id: compute_expected_score(text) for doc_id, text in rows}
    )


def test_handles_edge_case_rows_and_terms_at_end_of_long_text(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, "idiot"), (2, generate_long_row()[1] + " loser" * 40)],
    )
    predictions_df = score_toxicity(docs_df, LEXICON).select("doc_id", "predicted")
    assert to_multiset(predictions_df) == to_multiset(
        [*((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS), (1, 1), (2, 1)]
    )
    assert_rows_and_columns_preserved(drop_toxic(docs_df, LEXICON), EDGE_CASE_ROWS)


def test_score_at_threshold_is_toxic(spark):
    assert tuple(
        score_toxicity(
            documents(spark, [(1, "")]), Lexicon({}, 0.0), threshold=0.5
        ).first()
    ) == (1, 0.5, 1)


def test_learned_stems_match_unseen_and_obfuscated_forms(spark):
    rng, rows = random.Random(4), generate_text_rows(400)
    toxic_ids = set(range(0, 400, 7))

    def generate_insult(doc_id: int) -> str:
        return f" {'zubr' if doc_id < 300 else 'ZU8R'}{''.join(rng.choices('aeioux', k=4))}"

    rows = [
        (
            doc_id,
            (
                text + generate_insult(doc_id) + generate_insult(doc_id)
                if doc_id in toxic_ids
                else text
            ),
        )
        for doc_id, text in rows
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(300)] + [
        (None, 1),
        (9004, None),
        (7, 1),
        (9001, 0),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    lexicon = fit_lexicon(
        docs_df, create_small_df(spark, labels, "doc_id long, toxic int")
    )
    assert {
        row.doc_id
        for row in score_toxicity(docs_df, lexicon).filter("predicted = 1").collect()
    } == toxic_ids


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 1), *((doc_id, 0) for doc_id in range(2, 9))]]
)
def test_insufficient_labels_flag_no_documents(spark, labels):
    docs_df = documents(spark, generate_text_rows(9))
    lexicon = fit_lexicon(
        docs_df, create_small_df(spark, labels, "doc_id long, toxic int")
    )
    assert (
        score_toxicity(documents(spark, EDGE_CASE_ROWS), lexicon)
        .filter("predicted = 1")
        .isEmpty()
    )
    assert score_toxicity(documents(spark, []), lexicon).collect() == []
