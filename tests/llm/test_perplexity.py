"""Test the sharded Kneser-Ney models against a recursive reference implementation."""

import math
import pickle

import pytest

from tests.llm.brute_force import KneserNey
from tests.llm.support import (
    TextGenerator,
    collect_by_id,
    track_lookup_row_counts,
    documents,
)
from tests.support import make_df
from tillroll.llm import ngram_counts
from tillroll.llm.perplexity import (
    ModelSettings,
    NgramModels,
    held_out_perplexity,
    with_language_quantiles,
)
from tillroll.scratch import materialize

TEXTS_SCHEMA = "doc_id bigint, model bigint, text string"


@pytest.mark.parametrize("min_count", [1, 3])
def test_reference_probabilities_sum_to_one(min_count):
    generator = TextGenerator(1, vocabulary=60)
    model = KneserNey([generator.text(80) for _ in range(20)], 3, min_count)
    vocab = {*generator.vocabulary, " end"}
    top_word = generator.vocabulary[0]
    for context in [
        (" begin", " begin"),
        (top_word, top_word),
        ("unseen", top_word),
        ("un", "seen"),
    ]:
        vocab_mass = sum(model.probability((*context, word)) for word in vocab)
        oov_mass = (2**32 - len(vocab)) * model.probability((*context, "other"))
        assert vocab_mass + oov_mass == pytest.approx(1)


@pytest.mark.parametrize(
    "settings",
    [
        ModelSettings(2, 2, 1, 7),
        ModelSettings(3, 1, 1),
        ModelSettings(),
        ModelSettings(min_count=3),
        ModelSettings(4, 2, 2),
    ],
)
def test_perplexity_equals_the_definition(spark, settings):
    large_vocab_gen = TextGenerator(2, vocabulary=900)
    small_vocab_gen = TextGenerator(3, vocabulary=12)
    train_texts = {
        5: [large_vocab_gen.text(length % 90) for length in range(150)],
        -6: [small_vocab_gen.text(40) for _ in range(30)],
        0: ["just one text"],
    }
    eval_texts = [
        large_vocab_gen.text(70),
        small_vocab_gen.text(30).upper(),
        "",
        "never seen at all",
        train_texts[5][60],
    ]
    train_rows = [
        (None, model, text) for model, texts in train_texts.items() for text in texts
    ]
    models = NgramModels.train(
        make_df(spark, TEXTS_SCHEMA, train_rows).repartition(3), settings
    )
    eval_rows = list(
        enumerate((model, text) for model in [*train_texts, 99] for text in eval_texts)
    )
    scores = collect_by_id(
        models.score(make_df(spark, TEXTS_SCHEMA, [(n, *row) for n, row in eval_rows])),
        "perplexity",
    )
    for doc_id, (model, text) in eval_rows:
        if model in train_texts:
            reference = KneserNey(
                train_texts[model], settings.order, settings.min_count
            )
            assert scores[doc_id] == pytest.approx(reference.perplexity(text), rel=1e-5)
        else:
            assert doc_id not in scores


def test_unigram_perplexity_matches_reference(spark):
    generator = TextGenerator(2)
    train_texts = [generator.text(60) for _ in range(50)]
    eval_texts = [generator.text(70), "", "never seen"]
    train_df = make_df(spark, TEXTS_SCHEMA, [(None, 0, text) for text in train_texts])
    models = NgramModels.train(train_df, ModelSettings(passes=1))
    scores_df = models.score(
        make_df(
            spark, TEXTS_SCHEMA, [(n, 0, text) for n, text in enumerate(eval_texts)]
        )
    )
    reference = KneserNey(train_texts, 3, 1)
    expected = {}
    for doc_id, text in enumerate(eval_texts):
        log_probs = [
            math.log(reference.probability((word,))) for word in [*text.split(), " end"]
        ]
        expected[doc_id] = math.exp(-sum(log_probs) / len(log_probs))
    assert collect_by_id(scores_df, "unigram_perplexity") == pytest.approx(
        expected, rel=1e-5
    )


def test_default_model_retains_singleton_ngrams(spark):
    words = [f"word{n}" for n in range(40)]
    texts_df = make_df(
        spark,
        TEXTS_SCHEMA,
        [(0, 0, " ".join(words)), (1, 0, " ".join(reversed(words)))],
    )
    models = NgramModels.train(texts_df.filter("doc_id = 0"), ModelSettings(passes=1))
    scores = collect_by_id(models.score(texts_df), "perplexity")
    assert 10 * scores[0] < scores[1]


def test_incremental_shard_merge_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "_MERGE_ROWS", 300)
    test_perplexity_equals_the_definition(spark, ModelSettings(passes=1))


def test_model_is_not_collected_to_driver(spark, monkeypatch):
    generator, collected_sizes = TextGenerator(5), []
    texts_df = make_df(
        spark, TEXTS_SCHEMA, [(n, 0, generator.text(100)) for n in range(100)]
    )
    original_collect = type(texts_df).collect

    def collect_spy(df):
        rows = original_collect(df)
        collected_sizes.append(len(pickle.dumps(rows)))
        return rows

    monkeypatch.setattr(type(texts_df), "collect", collect_spy)
    assert (
        NgramModels.train(texts_df, ModelSettings(passes=1)).score(texts_df).count()
        == 100
    )
    assert sum(collected_sizes) < 1000


def test_shard_lookups_are_batched_per_slice(spark, monkeypatch):
    generator = TextGenerator(6)
    lookup_row_counts = track_lookup_row_counts(monkeypatch)
    scores = []
    texts_df = make_df(
        spark, TEXTS_SCHEMA, [(n, 0, generator.text(100)) for n in range(200)]
    ).coalesce(1)
    for num_shards in (4, 20):
        monkeypatch.setattr(ngram_counts, "_MIN_SHARDS", num_shards)
        models = NgramModels.train(texts_df, ModelSettings(passes=1))
        scores.append(
            collect_by_id(models.score(texts_df), "perplexity", "unigram_perplexity")
        )
    assert lookup_row_counts == [4, 20]
    assert len(scores[0]) == 200
    assert scores[0] == scores[1]


def test_counts_use_one_row_per_shard_without_frequent_word_skew(spark):
    texts_df = make_df(
        spark, TEXTS_SCHEMA, [(0, 0, " ".join(f"the word{n}" for n in range(2000)))]
    )
    with_layout_df = texts_df.join(
        materialize(ngram_counts.compute_shard_layout(texts_df)), "model"
    )
    shards = ngram_counts.count_ngrams(with_layout_df, 3).collect()
    trigram_counts = [
        ngram_counts.decode_ngram_levels(bytes(row.block))[-1].seen.sum()
        for row in shards
    ]
    assert sum(trigram_counts) == 4001
    assert trigram_counts == pytest.approx([1000] * 4, rel=0.15)


def test_trusted_documents_and_duplicates_score_like_unseen_documents(spark):
    generator = TextGenerator(4)
    texts = [generator.text(200) for _ in range(200)]
    texts = texts[:100] * 3 + texts[100:]
    trusted_df = spark.range(300).toDF("doc_id")
    scores_df = held_out_perplexity(
        documents(spark, texts), trusted_df, ModelSettings(passes=1)
    )
    log_perplexities = [
        math.log(value)
        for _, value in sorted(collect_by_id(scores_df, "perplexity").items())
    ]
    assert sum(log_perplexities[:100]) / 100 == pytest.approx(
        sum(log_perplexities[300:]) / 100, abs=0.15
    )
    assert log_perplexities[:100] == log_perplexities[100:200]


def test_quantiles_are_per_language_and_ignore_duplicates(spark):
    rows = (
        [("en", n) for n in range(1, 101)]
        + [("en", 1)] * 500
        + [(None, 7), ("xx", None)]
    )
    scores_df = make_df(spark, "lang string, perplexity bigint", rows)
    quantiles_df = with_language_quantiles(
        scores_df.select("lang").distinct(), scores_df, {"q": 0.9}
    )
    quantiles = collect_by_id(quantiles_df, "q")
    assert quantiles.pop("xx") is None
    assert quantiles == pytest.approx({"en": 90, None: 7}, rel=0.0021)
