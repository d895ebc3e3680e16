"""Test the sharded Kneser-Ney model against a reference model, and perplexity-based filtering."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from funnelhouse.llm import kneser_ney
from funnelhouse.llm.corpus import read_table
from funnelhouse.llm.kneser_ney import score_texts, train_model
from funnelhouse.llm.perplexity import classify_quality, filter_by_perplexity
from funnelhouse.llm.trigrams import MAX_FREQUENT
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import documents, sentences, with_edge_case_rows

WORD_SHAPE_PREDICATES = (str.islower, str.istitle, str.isupper, str.isdigit, bool)


def shape_of(token):
    return next(shape for shape in WORD_SHAPE_PREDICATES if shape(token))


class ReferenceTrigramModel:
    def __init__(self, texts):
        self.words = {token for text in texts for token in self.tokens(text)}
        self.shapes = Counter([*map(shape_of, self.words), *WORD_SHAPE_PREDICATES])
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for context_len in (2, 1, 0):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[context_len] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def tokens(text):
        return re.findall(
            r"[A-Za-z\x80-\U0010FFFF]+|[0-9]+|[!-/:-@\[-`{-~]+|\n+", text or ""
        )

    def trigrams(self, text):
        mapped_tokens = (
            token if token in self.words else shape_of(token)
            for token in self.tokens(text)
        )
        padded = ["<s>", "<s>", *mapped_tokens, "</s>"]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, context, word):
        shape_weight = (
            self.shapes[word] / self.shapes.total()
            if word in WORD_SHAPE_PREDICATES
            else 1
        )
        uniform_prob = shape_weight / (len(self.words) + 2)
        lower_order_prob = (
            self.probability(context[1:], word) if context else uniform_prob
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        count = counts.get(word, 0)
        discount_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def costs(self, text):
        for *context, word in self.trigrams(text):
            yield -math.log(self.probability(tuple(context), word))


@pytest.mark.parametrize("frequent", [0, 30, MAX_FREQUENT])
def test_scores_match_reference_model_for_any_broadcast_size(
    spark, monkeypatch, frequent
):
    train_texts = [sentences(seed, 70) for seed in range(40)] + [
        "Title UPPER 12 ?! é\n",
        None,
    ]
    reference = ReferenceTrigramModel(train_texts)
    assert all(min(discounts[1:]) > 0 for discounts in reference.discounts.values())
    for context in [
        ("<s>", "<s>"),
        reference.trigrams(train_texts[0])[5][:2],
        ("never", "seen"),
    ]:
        vocabulary = [*reference.words, *WORD_SHAPE_PREDICATES, "</s>"]
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)

    rows = with_edge_case_rows(
        [train_texts[0], *(sentences(seed, 60) for seed in range(100, 110))]
    )
    rows = [(doc_id and doc_id * 5_000, text) for doc_id, text in rows]
    losses_by_doc = defaultdict(list)
    for doc_id, text in rows:
        losses_by_doc[doc_id] += reference.costs(text)
    model = train_model(documents(spark, train_texts), frequent_tokens=frequent)
    monkeypatch.setattr(kneser_ney, "_LOAD_SAMPLE", 1.0)
    for tokens_per_task in (1_000_000, 50):
        monkeypatch.setattr(kneser_ney, "_TOKENS_PER_TASK", tokens_per_task)
        scores = collect_tuples(score_texts(documents(spark, rows), model))
        assert {doc_id: (n, nats) for doc_id, n, nats in scores} == {
            doc_id: (len(losses), pytest.approx(sum(losses) / len(losses), abs=1e-4))
            for doc_id, losses in losses_by_doc.items()
        }


def test_learns_tokens_outside_broadcast_vocabulary(spark):
    def join_numbers(numbers):
        return " ".join(map(str, numbers))

    vocab_size = 2 * MAX_FREQUENT
    model = train_model(documents(spark, [join_numbers(range(vocab_size))] * 3))
    seen = range(99_000, 99_100)
    unseen = range(vocab_size, vocab_size + 100)
    docs_df = documents(
        spark, [join_numbers(seen), join_numbers(reversed(seen)), join_numbers(unseen)]
    )
    ordered_loss, reversed_loss, unseen_loss = (
        row[2] for row in sorted(collect_tuples(score_texts(docs_df, model)))
    )
    assert ordered_loss + 5 < reversed_loss < unseen_loss


def shuffle_words(text):
    return " ".join(random.Random(1).sample(text.split(), len(text.split())))


def test_rejects_noise_making_up_one_third_of_a_language(spark):
    # The noise is synthetic: prose with its words shuffled.
    noise_seeds = {
        "copies": [500] * 30,
        "varied": range(500, 530),
        "unlabelled": [500] * 30,
    }
    languages = [lang for lang in noise_seeds for _ in range(60)]
    clean_rows = [(n, sentences(n, 300), lang) for n, lang in enumerate(languages)]
    seed_lang_pairs = [
        (seed, lang) for lang, seeds in noise_seeds.items() for seed in [*seeds, 600]
    ]
    noisy_rows = [
        (n, shuffle_words(sentences(s, 300)), lang)
        for n, (s, lang) in enumerate(seed_lang_pairs, 1000)
    ]
    trusted_df = make_dataframe(spark, "doc_id bigint", zip(range(120)))
    result_df = filter_by_perplexity(
        documents(spark, clean_rows + noisy_rows), trusted_df
    ).select("doc_id")
    assert sorted(collect_tuples(result_df)) == [row[:1] for row in clean_rows]


def test_applies_per_language_thresholds_and_handles_edge_case_rows(spark):
    ordered_rows = [(n, sentences(n, 300), "en") for n in range(120)]
    shuffled_rows = [
        (n, shuffle_words(sentences(n, 300, "ijklmnop")), None) for n in range(120, 160)
    ]
    near_duplicates = [
        (n, f"{sentences(300, 300)} {sentences(n, 3)}", "en") for n in range(300, 370)
    ]
    clean_rows = [
        *ordered_rows,
        *shuffled_rows,
        *near_duplicates,
        ordered_rows[0],
        (None, sentences(0, 600_000), "en"),
    ]
    noisy_rows = [
        (200, shuffle_words(sentences(200, 300)), "en"),
        (201, None, "en"),
        (202, " \n", "xx"),
    ]
    trusted_df = make_dataframe(
        spark, "doc_id bigint", zip([*range(150), *range(300, 999), 0, None])
    )
    result_df = filter_by_perplexity(
        documents(spark, clean_rows + noisy_rows), trusted_df
    )
    assert_same_rows(
        collect_tuples(result_df), collect_tuples(documents(spark, clean_rows))
    )


def test_drops_only_blank_documents_when_trusted_set_is_empty(spark):
    empty_df = make_dataframe(spark, "doc_id bigint", [])
    classified_df = classify_quality(documents(spark, ["text", ""]), empty_df)
    classified_df = classified_df.select("doc_id", "perplexity", "kept")
    assert sorted(collect_tuples(classified_df)) == [(0, None, True), (1, None, False)]
    assert collect_tuples(filter_by_perplexity(documents(spark, []), empty_df)) == []


def test_classification_mostly_agrees_with_held_out_labels(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    trusted_df = labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    classified_df = classify_quality(
        read_table(spark, large_dir, "documents"), trusted_df
    )
    held_out_df = classified_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        collect_tuples(
            held_out_df.selectExpr("quality", "int(kept) k").groupBy("quality").avg("k")
        )
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.3
