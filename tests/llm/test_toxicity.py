"""Test toxicity features against hand-computed values and the model on held-out labels. All insults are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, sort_rows
from tests.support import create_df, read_rows
from tickermood.llm import queries
from tickermood.llm.toxicity import ToxicityModel, fit_toxicity
from tickermood.llm.toxicity_features import FEATURES, Lexicon, extract_text_features

LABEL_SCHEMA = "doc_id long, toxic int"


def extract_features(*texts: str, **lexicon: float) -> list[dict[str, float]]:
    return [
        dict(zip(FEATURES, row))
        for row in extract_text_features(pa.array(texts), Lexicon({}, lexicon))
    ]


def test_features_match_hand_computed_values():
    text = "You UTTER 1d10t, zorblings!"
    assert extract_features(text, zorbl=0.5) == [
        pytest.approx(
            {
                "strongest_term": 1,
                "lexicon_density": 1.5 / 4,
                "insult_density": 1 / 4,
                "leading_density": 1 / 4,
                "lesser_density": 0.5 / 4,
                "distinct_terms": 2,
                "densest_passage": 2,
                "second_person_proximity": 1 / 2,
                "second_person_rate": 1 / 4,
                "shouted_rate": 1 / 4,
                "capital_rate": 6 / len(text),
                "exclamation_rate": 1 / len(text),
                "punctuation_rate": 2 / len(text),
                "obfuscated_rate": 1 / 4,
                "obfuscated_term_rate": 1 / 4,
            }
        )
    ]


def test_features_do_not_leak_between_texts_in_batch():
    texts = ["thank you", "", "idiot", " ", "moron", "you"]
    assert extract_features(*texts) == [extract_features(text)[0] for text in texts]
    assert not any(extract_features("")[0].values())


def test_falls_back_to_builtin_lexicon_without_labels(spark):
    model = fit_toxicity(
        documents(spark, []), create_df(spark, [], LABEL_SCHEMA), trees=3
    )
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (99, "what a stupid idiot")])
    clean_df = model.keep_clean(docs_df)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert model.score(documents(spark, [])).collect() == []


def test_learns_and_persists_new_insult_with_inflections(spark, tmp_path):
    rows = [
        (
            100 + n,
            generate_text(n, 40) + (f" zorbl{'aeiou'[n % 5]}x" if n % 4 == 0 else ""),
        )
        for n in range(200)
    ]
    # Near-duplicates of a toxic text must not cause its benign words to be learned as toxic.
    rows += [
        (400 + 4 * n, f"{generate_text(n, 3)} marigold zorblax") for n in range(30)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 0),
        (2, 0),
        (77, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, labels, LABEL_SCHEMA),
        trees=4,
    )
    assert list(model.lexicon.leading) == ["zorbl"]

    model.save(str(tmp_path / "model"))
    unseen_df = documents(
        spark,
        [
            (1, generate_text(900, 60) + " Zorblissimo!"),
            (2, generate_text(901, 60) + " marigold"),
            (3, None),
        ],
    )
    scores = dict(
        ToxicityModel.load(spark, str(tmp_path / "model")).score(unseen_df).collect()
    )
    assert scores[1] > 0.9 and scores[2] < 0.1 and scores[3] < 0.1


def test_held_out_accuracy_and_calibration(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    y_true, y_score = np.array(
        [(labels[r.doc_id], r.score) for r in rows if r.held_out and r.doc_id in labels]
    ).T
    # About 1 in 15 documents labelled toxic is junk text with no predictive terms left, which limits recall.
    assert (y_score[y_true == 1] >= 0.5).mean() >= 0.9
    assert (y_score[y_true == 0] >= 0.5).mean() <= 0.01
    assert ((y_score - y_true) ** 2).mean() <= 0.01
