from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scrubline.llm import context_mixing
from scrubline.llm.byte_model import train_byte_model
from scrubline.llm.context_mixing import (
    ContextConfig,
    MixerInputs,
    MixerLearner,
    Predictors,
    compute_code_lengths,
)
from scrubline.llm.queries import language_model_scores
from scrubline.llm.word_model import train_word_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    write_input_folder,
    create_df,
    lower_ascii,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

SMALL_CONTEXTS = ContextConfig(slot_bits=16)


def reference_unigram_scores(train_texts, texts):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokenize, texts):
        score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def bits(model, texts, parameters=None):
    predictors = Predictors(model.contexts, model.checks, model.odds)
    return compute_code_lengths(
        pa.array(texts), predictors, *(parameters or (model.weights, model.refinements))
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_byte_model(
        create_df(spark, [(seed, generate_prose(seed, 300)) for seed in range(200)]),
        SMALL_CONTEXTS,
    )


@pytest.mark.parametrize("max_common", [0, 50])
def test_word_scores_match_reference_regardless_of_broadcast_limit(spark, max_common):
    train_texts = [
        *EDGE_CASE_TEXTS[:7],
        *(generate_prose(seed, 200) for seed in range(20)),
        "w" * 99,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        train_texts[-1],
        train_texts[-2].upper(),
        generate_prose(99, 400_000),
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]),
        "row",
        "local",
        "word",
        "n_known",
    )
    scores_df = train_word_model(create_df(spark, enumerate(train_texts))).score(
        docs_df, max_common
    )
    columns = ("n_tokens", "n_known", "train_tokens", "log10_probability")
    assert_same_rows(
        collect_tuples(scores_df, *columns),
        list(reference_unigram_scores(train_texts, texts)),
    )


def test_held_out_documents_are_scored_but_excluded_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(100)]
    texts = [
        "Xq zzyx wub " * 9 if is_held_out else generate_prose(i, 99)
        for i, is_held_out in enumerate(held_out_mask)
    ] + [None]
    rows = zip([*range(100), None], texts)
    scores_by_id = by_id(
        language_model_scores(
            spark, write_input_folder(tmp_path, documents=table(rows))
        )
    )
    train_texts = [
        text
        for text, is_held_out in zip(texts, [*held_out_mask, False])
        if not is_held_out
    ]
    for doc_id, is_held_out, expected in zip(
        [*range(100), None],
        [*held_out_mask, False],
        reference_unigram_scores(train_texts, texts),
    ):
        assert scores_by_id[doc_id][1:6] == (
            is_held_out,
            *expected[:3],
            pytest.approx(expected[3]),
        )
    for i, is_held_out in enumerate(held_out_mask):
        row = scores_by_id[i]
        assert row.bits_per_byte > 6 if is_held_out else row.bits_per_byte < 2.5
        assert row.score == pytest.approx(
            -row.bits_per_byte * (len(texts[i].encode()) + 1) * math.log10(2)
        )


def test_code_length_is_near_entropy_for_unseen_prose_and_much_higher_when_shuffled(
    model,
):
    text = generate_prose(1000, 3000)
    entropy = 3000 * (2 + 2.5 * math.log2(12))
    prose_bits, shuffled_bits = bits(
        model, [text, "".join(random.Random(1).sample(text, len(text)))]
    )
    assert entropy < prose_bits < 1.2 * entropy and shuffled_bits > 3 * prose_bits


def test_mixer_training_and_online_adaptation_reduce_code_length(model, monkeypatch):
    untrained_params = MixerLearner(SMALL_CONTEXTS).parameters(
        MixerLearner(SMALL_CONTEXTS).summary()
    )
    assert bits(model, [generate_prose(1000, 3000)]) < bits(
        model, [generate_prose(1000, 3000)], untrained_params
    )
    out_of_domain_texts = [generate_prose(1000, 3000)[::-1]]
    adapted_bits = bits(model, out_of_domain_texts)
    monkeypatch.setattr(context_mixing, "READING_RATE", 0)
    assert adapted_bits < 0.9 * bits(model, out_of_domain_texts)


def test_next_byte_probabilities_sum_to_one(model):
    ngrams = np.uint64(int.from_bytes(b"kalomi \0", "big")) + np.arange(
        256, dtype=np.uint64
    )
    mixer_inputs = MixerInputs.unpack(
        Predictors(SMALL_CONTEXTS, model.checks, model.odds).look_up(ngrams)
    )
    probabilities, _, _ = mixer_inputs.predict(
        model.weights[mixer_inputs.gates].swapaxes(0, 1), model.refinements
    )
    assert probabilities.reshape(256, 8).prod(axis=1).sum() == pytest.approx(
        1, abs=1e-5
    )


def reference_bit_cost(model, text):
    """Compute the code length of ``text`` bit by bit from raw training counts and the model's mixer."""

    def iter_byte_contexts(text):
        padded = b"\xff" * max(SMALL_CONTEXTS.orders) + text.encode() + b"\xff"
        for pos in range(max(SMALL_CONTEXTS.orders), len(padded)):
            yield [
                padded[pos - order : pos] for order in SMALL_CONTEXTS.orders
            ], 256 + padded[pos]

    byte_counts = Counter(
        (context, byte)
        for seed in range(200)
        for contexts, byte in iter_byte_contexts(generate_prose(seed, 300))
        for context in contexts
    )
    prefix_counts = Counter()
    for (context, byte), count in byte_counts.items():
        prefix_counts.update({(context, byte >> shift): count for shift in range(9)})

    total_bits = 0.0
    for pos, (contexts, byte) in enumerate(iter_byte_contexts(text)):
        if pos % context_mixing.STRETCH == 0:
            weights = model.weights.copy()
        for bit in range(8):
            prefix, actual, nibble = byte >> (8 - bit), byte >> (7 - bit) & 1, bit // 4
            odds = [
                (prefix_counts[context, 2 * prefix + 1] + 0.25)
                / (prefix_counts[context, 2 * prefix] + 0.25)
                for context in contexts
            ]
            log_odds = np.log(odds).clip(-12, 12).round(1)
            gate = nibble * (len(contexts) + 1) + sum(
                prefix_counts[context, byte >> (8 - 4 * nibble)] > 0
                for context in contexts
            )
            mixed_logit = (weights[gate, :, bit % 4] @ log_odds).clip(-12, 12)
            prob_one = 1 / (
                1
                + math.exp(
                    -mixed_logit
                    - model.refinements[int(49 * prefix + 24.5 + 2 * mixed_logit)]
                )
            )
            total_bits -= math.log2(prob_one if actual else 1 - prob_one)
            weights[gate, :, bit % 4] += (
                context_mixing.READING_RATE * (actual - prob_one) * log_odds
            )
    return total_bits


def test_byte_scores_match_scalar_reference(model):
    text = generate_prose(1000, 200) + generate_prose(1001, 100)[::-1] + " Xq 😀"
    assert bits(model, [text])[0] == pytest.approx(
        reference_bit_cost(model, text), rel=1e-4
    )


def test_score_is_independent_of_other_texts_in_batch(spark, model):
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            generate_prose(1, 5000),
            generate_prose(2, 10),
            "y" * 1023,
            "y" * 1024,
        )
    ]
    scores_df = model.with_cost(create_df(spark, enumerate([None, *texts[1:]]))).select(
        "doc_id", "cost.bits"
    )
    individual_scores = [bits(model, [lower_ascii(text)])[0] for text in texts]
    assert [score for _, score in collect_tuples(scores_df)] == pytest.approx(
        individual_scores, rel=1e-5
    )


def test_slot_collisions_do_not_merge_context_counts(spark):
    texts = [generate_prose(seed, 40) for seed in range(20)]
    counts = {}
    for text in texts:
        padded = b"\xff" * 5 + text.encode() + b"\xff"
        for pos in range(5, len(padded)):
            high_nibble, low_nibble = divmod(padded[pos], 16)
            for context in (
                padded[pos - order : pos] for order in SMALL_CONTEXTS.orders
            ):
                counts.setdefault((context, None), [0] * 16)[high_nibble] += 1
                counts.setdefault((context, high_nibble), [0] * 16)[low_nibble] += 1
    small_table_model = train_byte_model(
        create_df(spark, enumerate(texts)), ContextConfig(slot_bits=8)
    )
    stored_log_odds = [
        *(log_odds.tobytes() for log_odds in small_table_model.odds),
        *(bytes(row.whole) for row in small_table_model.rare.collect()),
    ]
    assert 0 < len(small_table_model.checks) <= 2**8 < len(counts)
    assert sorted(stored_log_odds) == sorted(
        log_odds.tobytes()
        for log_odds in context_mixing.compute_node_log_odds(
            np.array([*counts.values()])
        )
    )


@pytest.mark.parametrize("slot_bits", [0, 9])
def test_byte_scores_are_independent_of_broadcast_table_size(
    spark, model, as_if_large, slot_bits
):
    train_df = create_df(
        spark, [(seed, generate_prose(seed, 300)) for seed in range(200)]
    )
    small_table_model = train_byte_model(train_df, ContextConfig(slot_bits=slot_bits))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 300).upper(),
        generate_prose(1000, 3000 if slot_bits == 0 else 400_000),
        "twice",
        "twice",
    ]
    expected = pytest.approx(
        bits(model, [lower_ascii(text) for text in texts]).tolist(), rel=1e-5
    )
    docs_df = with_conflicting_columns(
        create_df(spark, enumerate(texts)), "key", "entries", "cost"
    )
    scores_df = small_table_model.with_cost(docs_df)
    assert [
        score for _, score in collect_tuples(scores_df.select("doc_id", "cost.bits"))
    ] == expected
    assert scores_df.columns == docs_df.columns
    assert small_table_model.with_cost(create_df(spark, [])).collect() == []


def test_models_handle_empty_corpus(spark):
    empty_df = create_df(spark, [])
    docs_df = create_df(spark, [(1, "some words")])
    assert collect_tuples(
        train_byte_model(empty_df, SMALL_CONTEXTS).with_cost(docs_df),
        "cost.bits_per_byte",
    ) == [(8.0,)]
    assert collect_tuples(train_word_model(empty_df).score(docs_df)) == [
        (1, 3, 0, 0, 0.0)
    ]
    assert train_word_model(docs_df).score(empty_df).count() == 0
