"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from marketstrata.llm import deobfuscation, toxicity
from marketstrata.llm.corpus import read_labels
from marketstrata.operators.frames import create_literal_df
from tests.llm.support import make_documents_df, enumerate_texts, generate_text

INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "$TUP1D!": "stupid!",
    "l0$3r": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d.": "stupid.",
    "l-o-s-e-r": "loser",
    "stuuuuupiiid": "stupid",
    "id*ot": "idiot",
    "l 0 0 0 s 3 r": "loser",
    "idi\N{CYRILLIC SMALL LETTER O}t": "idiot",
    "stu\N{ZERO WIDTH SPACE}pid": "stupid",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed, 40)} good book {INSULTS[seed % 3] if seed % 4 == 0 else ''}"
        for seed in range(240)
    ]
    labels_df = create_literal_df(
        spark,
        [(seed, int(seed % 4 == 0)) for seed in range(240)],
        "doc_id long, toxic int",
    )
    return toxicity.fit_toxicity_model(
        make_documents_df(spark, enumerate_texts(texts)), labels_df
    )


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    plain_texts = [
        "good book",
        "kati 2018, 3.14 $5",
        "привет мир",
        "",
        generate_text(500, 50),
    ]
    documents_df = make_documents_df(
        spark,
        enumerate_texts(
            [*(f"kati {word}\nmoru" for word in OBFUSCATION_CASES), *plain_texts, None]
        ),
    )
    restored_rows = (
        deobfuscation.deobfuscate_texts(documents_df, model.character_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.restored_text for row in restored_rows] == [
        *(f"kati {word} moru" for word in OBFUSCATION_CASES.values()),
        *plain_texts,
        "",
    ]


@pytest.mark.parametrize("token", ["a1*b", "aaa$$1", "x-1_1.y", "b00b|"])
def test_viterbi_finds_minimum_cost_path(token):
    surprisal = np.random.default_rng(0).uniform(0, 8, 32**4)
    deobfuscator = deobfuscation.Deobfuscator(surprisal)
    candidates, costs = deobfuscator._readings(
        *deobfuscation._to_code_points(pa.array([token]))
    )

    def decode_path(path):
        return "".join(chr(code_point) for code_point, _ in path if code_point >= 0)

    def compute_path_cost(path):
        char_classes = [
            0,
            0,
            0,
            *map(deobfuscation._classify_character, decode_path(path)),
            0,
        ]
        ngram_ids = [
            np.ravel_multi_index(char_classes[i : i + 4], [32] * 4)
            for i in range(len(char_classes) - 3)
        ]
        return sum(cost for _, cost in path) + surprisal[ngram_ids].sum()

    options = [
        [option for option in zip(*row) if np.isfinite(option[1])]
        for row in zip(candidates, costs)
    ]
    assert deobfuscator(pa.array([token, "other w0rds"]))[0].as_py() == decode_path(
        min(product(*options), key=compute_path_cost)
    )


def test_character_model_probabilities_sum_to_one_per_context(model):
    assert np.exp(-model.character_model).reshape(-1, 32).sum(axis=1) == pytest.approx(
        1, abs=1e-5
    )


def test_obfuscated_and_plain_insults_score_equally_at_end_of_long_text(spark, model):
    non_toxic_texts = [None, "", generate_text(300, 20_000)]
    texts = [
        *non_toxic_texts,
        *(
            f"{non_toxic_texts[2]} {word}"
            for pair in OBFUSCATION_CASES.items()
            for word in pair
        ),
    ]
    scored_rows = (
        toxicity.score_toxicity(make_documents_df(spark, enumerate_texts(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [0] * 3 + [1] * 2 * len(
        OBFUSCATION_CASES
    )
    assert [row.score for row in scored_rows[3::2]] == [
        row.score for row in scored_rows[4::2]
    ]
    assert all(0 < row.score < 1 for row in scored_rows)


def test_model_learns_rare_insults_among_many_frequent_ones(spark):
    # 700 synthetic insults: the first 600 appear in five training examples each, the rest in three.
    insults = [
        "".join(letters) + "x"
        for letters in product("bdfgh", "aeiou", "jlvwzcq", "aeou")
    ]
    occurrences = [
        insult for i, insult in enumerate(insults) for _ in range(5 if i < 600 else 3)
    ]
    suffixes = occurrences + [""] * 5000
    train_df = make_documents_df(
        spark,
        [
            (seed, f"{generate_text(seed, 8)} {suffix}")
            for seed, suffix in enumerate_texts(suffixes)
        ],
    )
    labels_df = create_literal_df(
        spark,
        enumerate_texts(int(bool(suffix)) for suffix in suffixes),
        "doc_id long, toxic int",
    )
    held_out_rows = [
        (seed, f"{generate_text(10_000 + seed, 8)} {suffix}")
        for seed, suffix in enumerate_texts(insults + [""] * 300)
    ]
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, held_out_rows),
        toxicity.fit_toxicity_model(train_df, labels_df),
    )
    assert [row.predicted for row in scored_df.orderBy("doc_id").collect()] == [
        1
    ] * 700 + [0] * 300


def test_flags_nothing_without_toxic_training_examples(spark):
    documents_df = make_documents_df(spark, enumerate_texts(["idiot", "kati"]))
    labels_df = create_literal_df(
        spark, [(0, None), (1, 0), (7, 1), (None, 1)], "doc_id long, toxic int"
    )
    assert (
        toxicity.score_toxicity(
            documents_df, toxicity.fit_toxicity_model(documents_df, labels_df)
        )
        .where("predicted = 1")
        .isEmpty()
    )


def test_recall_and_false_positive_rate_on_held_out_sample(spark, large_sample_dir):
    scored_df = toxicity.toxicity_scores(spark, large_sample_dir).where("held_out")
    labelled_pdf = scored_df.join(
        read_labels(spark, large_sample_dir), "doc_id"
    ).toPandas()
    assert (
        labelled_pdf.predicted[labelled_pdf.toxic == 1].mean() >= 0.85
        and labelled_pdf.predicted[labelled_pdf.toxic == 0].mean() <= 0.01
    )
