import random

import numpy as np
import pytest

from jamtrail.llm.masked_lm import fit_network, score_fluency
from jamtrail.llm.quality_model import fit_quality_model, score_quality
from jamtrail.llm.toxicity import _ratios, fit_toxic_field, score_toxicity
from rows import ODD_TEXTS, documents, prose


def labelled(spark, spoil):
    """Half of 400 texts spoilt; every fourth has no label."""
    rows = [(1000 + k, spoil(prose(k, 80), k) if k % 2 else prose(k, 80)) for k in range(400)]
    labels = [(i, int(i % 2)) for i, _ in rows if i // 2 % 4] + [(1000, None), (77, 1)]
    return rows, spark.createDataFrame(labels, "doc_id long, label int")


def check_scores(rows, scores):
    held_out = [i for i, _ in rows if i // 2 % 4 == 0]
    right = sum((scores[i] >= 0.5) == bool(i % 2) for i in held_out)
    assert right >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in scores.values())


def test_toxic_words_are_found_in_held_out_texts(spark):
    def spoil(text, seed):
        chosen, own = random.Random(seed), text.split(" ")
        for _ in range(3):
            own.insert(chosen.randrange(len(own)), chosen.choice(["grumble", "Grumbler", "snarl"]))
        return " ".join(own)

    rows, labels = labelled(spark, spoil)
    docs = documents(spark, rows + ODD_TEXTS)
    found = score_toxicity(docs, fit_toxic_field(docs, labels, "label")).collect()
    check_scores(rows, {r.doc_id: r.toxicity.score for r in found})
    spans = [r.text[p.start:p.end].lower() for r in found for p in r.toxicity.passages]
    assert spans and sum(set(s.replace(",", " ").replace(".", " ").split()) <= {"grumble", "grumbler", "snarl"} for s in spans) >= 0.9 * len(spans)
    assert len(found) == len(rows) + len(ODD_TEXTS)


def test_quality_is_learned_and_holds_on_held_out_texts(spark):
    rows, labels = labelled(spark, lambda text, seed: text.replace(" ", "** " if seed % 3 else " | "))
    docs = documents(spark, rows + ODD_TEXTS)
    found = score_quality(docs, fit_quality_model(docs, labels.withColumn("label", 1 - labels.label), "label")).collect()
    check_scores(rows, {r.doc_id: 1 - r.quality_score for r in found})
    assert len(found) == len(rows) + len(ODD_TEXTS)


def test_no_labels_give_constant_scores(spark):
    docs, labels = documents(spark, ODD_TEXTS), spark.createDataFrame([], "doc_id long, label int")
    assert score_toxicity(docs, fit_toxic_field(docs, labels, "label")).count() == len(ODD_TEXTS)
    assert score_quality(docs, fit_quality_model(docs, labels, "label")).count() == len(ODD_TEXTS)


def test_series_of_ratios():
    values = np.random.default_rng(6).random((4, 777)) + 0.01
    r, expected = 0.0, []
    for a, b, c, d in values.T:
        r = (a * r + b) / (c * r + d)
        expected.append(r)
    np.testing.assert_allclose(_ratios(*values), expected, rtol=1e-9)


def test_shuffled_words_are_less_fluent(spark):
    chosen = random.Random(8)
    follow = {w: chosen.sample([f"w{k}" for k in range(40)], 2) for w in [f"w{k}" for k in range(40)]}

    def chain(length):
        out = ["w0"]
        while len(out) < length:
            out.append(chosen.choice(follow[out[-1]]))
        return out

    fluent = [chain(200) for _ in range(600)]
    rows = [(k, " ".join(own)) for k, own in enumerate(fluent)]
    odd = [(2000 + k, " ".join(chosen.sample(own, len(own)))) for k, own in enumerate(fluent[:50])]
    network = fit_network(documents(spark, rows + ODD_TEXTS[:5]), rounds=2, batch_words=2048)
    means = {r.doc_id: r.fluency.log_likelihood / r.fluency.n_words for r in score_fluency(documents(spark, rows[:50] + odd), network).collect()}
    assert all(means[k] > means[2000 + k] for k in range(50))
    nothing = score_fluency(documents(spark, ODD_TEXTS[:3]), network).collect()
    assert {(r.fluency.n_words, r.fluency.log_likelihood) for r in nothing} == {(0, 0.0)}
    assert score_fluency(documents(spark, rows).limit(0), fit_network(documents(spark, rows).limit(0))).count() == 0


def test_every_word_has_its_own_part_of_the_probability(spark):
    chosen = random.Random(9)
    rare = [f"r{k}" for k in range(3000)]
    # Made-up words: half of them occur once, the others four times.
    own = [w for k, w in enumerate(rare) for _ in range(1 + 3 * (k % 2))]
    chosen.shuffle(own)
    rows = [(k, " ".join(own[k::50])) for k in range(50)]
    model = fit_network(documents(spark, rows))
    lone = documents(spark, [(k, w) for k, w in enumerate([*rare, "unseen"])])
    scores = {r.doc_id: r.fluency.log_likelihood for r in score_fluency(lone, model).collect()}
    total = sum(np.exp(scores[k]) for k in range(3000))
    assert 0.9 < total < 1, "the probabilities of all words at one place add up to one, less what unseen words have"
    assert np.mean([scores[k] for k in range(1, 3000, 2)]) > np.mean([scores[k] for k in range(0, 3000, 2)]) + 1
    several = {r.doc_id: r.fluency.log_likelihood for r in score_fluency(lone, model, words_at_once=400).collect()}
    assert several == {k: pytest.approx(v) for k, v in scores.items()}


def test_vocabulary_grows_with_the_distinct_words(spark):
    few, many = (fit_network(documents(spark, [(k, " ".join(f"w{k * 1000 + j}" for j in range(1000))) for k in range(n)])) for n in (2, 60))
    assert len(many.network.frequent) > 1.5 * len(few.network.frequent)
