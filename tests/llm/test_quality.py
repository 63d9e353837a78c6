"""Test the quality classifier and rules. Low-quality texts are intentionally corrupted."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    TextGenerator,
    collect_by_id,
    documents,
    edge_case_documents,
    edge_case_texts,
    read_sample_rows,
    read_sample_texts,
    fraction_true,
)
from tillroll.llm import queries
from tillroll.llm.documents import read_corpus_table, trusted_ids
from tillroll.llm.perplexity import ModelSettings, NgramModels
from tillroll.llm.quality_classifier import classify_quality
from tillroll.llm.quality_rules import apply_quality_rules, text_measures
from tillroll.storage import Folder

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ONE_PASS = ModelSettings(passes=1)


def fails_base_rules(text: str) -> bool:
    n_words, *_, n_repeat_words = brute_force.compute_text_metrics(text)
    return n_words < 50 or 2 * n_repeat_words > n_words


@settings(max_examples=5)
@given(st.lists(st.text("aA#é😀     \n\r", max_size=60), min_size=40))
def test_text_metrics_match_brute_force(spark, texts):
    expected = {
        n: brute_force.compute_text_metrics(text) for n, text in enumerate(texts)
    }
    assert (
        collect_by_id(
            text_measures(documents(spark, texts).coalesce(1)), *METRIC_COLUMNS
        )
        == expected
    )


def test_model_files_are_deleted_before_training_next_fold(spark, monkeypatch):
    original_train = NgramModels.train
    model_files = []
    leftover_counts = []

    def count_existing_files() -> int:
        return sum(Folder(spark, path).exists() for path in model_files)

    def train_spy(*args) -> NgramModels:
        leftover_counts.append(count_existing_files())
        models = original_train(*args)
        model_files.extend(models.shards.inputFiles())
        assert count_existing_files()
        return models

    monkeypatch.setattr(NgramModels, "train", train_spy)
    generator = TextGenerator(5)
    docs_df = documents(spark, [generator.text(60) for _ in range(20)])
    result_df = classify_quality(docs_df, docs_df, settings=ONE_PASS)
    assert [*leftover_counts, count_existing_files()] == [0, 0, 0]
    assert result_df.filter("perplexity > 1").count() == 20


def test_perplexity_bounds_are_per_language(spark):
    en_generator = TextGenerator(1)
    xx_generator = TextGenerator(2, "zyxwvqpkj", vocabulary=3000)
    common_words = en_generator.vocabulary[:5]
    clean_rows = [(en_generator.text(300), "en") for _ in range(300)]
    clean_rows += [(xx_generator.text(300), "xx") for _ in range(300)]
    low_perplexity_text = " ".join(common_words[n % 5] for n in _de_bruijn_sequence(5))
    low_quality_rows = [
        (low_perplexity_text, "en"),
        (" ".join(f"{word}###" for word in en_generator.words(200)), "en"),
        (xx_generator.text(200), "en"),
        (en_generator.text(200), "xx"),
    ]
    docs_df = documents(spark, clean_rows + low_quality_rows)
    trusted_df = spark.range(0, 600, 2).toDF("doc_id")
    rows = (
        apply_quality_rules(docs_df, trusted_df, settings=ONE_PASS)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept for row in rows[:600])
    assert not any(row.kept or row.base_failed for row in rows[600:])
    assert rows[600].perplexity < rows[600].lower_band
    assert rows[600].unigram_perplexity < rows[600].lower_band
    assert all(row.perplexity > row.upper_band for row in rows[601:])
    assert rows[0].upper_band < rows[300].upper_band


@pytest.mark.parametrize(("copies", "garbled"), [(150, 5), (0, 150)])
def test_rejects_garbled_text_when_a_third_of_rows_are_near_duplicates_or_garbled(
    spark, copies, garbled
):
    generator = TextGenerator(1)
    clean_texts = [generator.text(300) for _ in range(300)]
    clean_texts += [generator.edited(clean_texts[0], 1) for _ in range(copies)]
    # Synthetic data: normal text with the last third intentionally garbled.
    low_quality_texts = [
        f"{generator.text(100)} {'### '.join(generator.words(50))}"
        for _ in range(garbled)
    ]
    docs_df = documents(spark, clean_texts + low_quality_texts)
    trusted_df = spark.range(0, len(clean_texts), 2).toDF("doc_id")
    rows = (
        apply_quality_rules(docs_df, trusted_df, settings=ONE_PASS)
        .orderBy("doc_id")
        .collect()
    )
    assert sum(row.kept or row.base_failed for row in rows[len(clean_texts) :]) == 0
    assert all(row.kept for row in rows[: len(clean_texts)])


@pytest.mark.parametrize("strings", [1, 60])
def test_rejects_common_word_spam_and_keeps_clean_near_duplicates(spark, strings):
    generator = TextGenerator(1)
    clean_texts = [generator.text(300) for _ in range(300)]
    clean_texts += [generator.edited(clean_texts[0], 1) for _ in range(150)]
    # Synthetic data: the five most frequent words, with no repeated trigram.
    common_words = [generator.vocabulary[n] for n in _de_bruijn_sequence(5)]
    low_quality_texts = [" ".join(common_words[n:]) for n in range(strings)]
    docs_df = documents(spark, clean_texts + low_quality_texts)
    trusted_df = spark.range(0, len(clean_texts), 2).toDF("doc_id")
    rows = (
        apply_quality_rules(docs_df, trusted_df, settings=ONE_PASS)
        .orderBy("doc_id")
        .collect()
    )
    assert sum(row.kept or row.base_failed for row in rows[len(clean_texts) :]) == 0
    assert all(row.kept for row in rows[: len(clean_texts)])
    assert all(
        row.unigram_perplexity < row.lower_band for row in rows[len(clean_texts) :]
    )


def _de_bruijn_sequence(alphabet_size: int) -> list[int]:
    sequence, seen = [0, 0], set()
    while candidates := [
        n for n in range(alphabet_size) if (*sequence[-2:], n) not in seen
    ]:
        seen.add((*sequence[-2:], candidates[-1]))
        sequence.append(candidates[-1])
    return sequence


@pytest.mark.parametrize("tables", [["documents", "labels"], ["documents"]])
def test_rules_keep_clean_samples_and_reject_low_quality_samples(
    spark, sample_dir, tmp_path, tables
):
    for name in tables:
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    rows = collect_by_id(
        queries.quality_rules(spark, str(tmp_path)),
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
    )
    texts = read_sample_texts(sample_dir)
    expected = {
        n: (*brute_force.compute_text_metrics(t), fails_base_rules(t))
        for n, t in texts.items()
    }
    assert {doc_id: row[:-1] for doc_id, row in rows.items()} == expected
    assert not any(failed and kept for *_, failed, kept in rows.values())
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if not rows[row["doc_id"]][-2]
    ]
    assert (
        fraction_true(rows[row["doc_id"]][-1] for row in labels if row["quality"])
        >= 0.99
    )
    assert (
        fraction_true(rows[row["doc_id"]][-1] for row in labels if not row["quality"])
        <= 0.1
    )


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    train_labels_df = read_corpus_table(spark, sample_dir, "labels").filter(
        "doc_id % 3 != 0"
    )
    result_df = classify_quality(
        read_corpus_table(spark, sample_dir), trusted_ids(train_labels_df)
    )
    rows = collect_by_id(result_df, "kept", "bucket")
    held_out = [
        row for row in read_sample_rows(sample_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    assert (
        fraction_true(rows[row["doc_id"]][0] for row in held_out if row["quality"])
        >= 0.95
    )
    assert (
        fraction_true(rows[row["doc_id"]][0] for row in held_out if not row["quality"])
        <= 0.4
    )
    for name in ("head", "middle", "tail"):
        assert (
            0.28 < fraction_true(bucket == name for _, bucket in rows.values()) < 0.38
        )


def test_edge_case_rows_are_scored_or_kept_unscored(spark):
    docs_df = edge_case_documents(spark)
    trusted_df = docs_df.filter("lang = 'en' OR doc_id IS NULL").select("doc_id")
    result_df = classify_quality(docs_df, trusted_df, settings=ONE_PASS)
    classified = collect_by_id(result_df, "perplexity", "bucket", "kept")
    assert classified.keys() == edge_case_texts().keys()
    assert classified[2] == classified[5] == (None, None, True)
    assert classified[4] == classified[2**63 - 1]
    assert all(classified[doc_id][0] >= 1 for doc_id in (1, 3, 4, 6, 7, 8, 9))

    rule_results = collect_by_id(
        apply_quality_rules(docs_df, trusted_df, settings=ONE_PASS),
        *METRIC_COLUMNS,
        "kept",
    )
    assert rule_results == {
        doc_id: (*brute_force.compute_text_metrics(text), not fails_base_rules(text))
        for doc_id, text in edge_case_texts().items()
    }


@pytest.mark.parametrize("operator", [classify_quality, apply_quality_rules])
def test_empty_tables(spark, operator):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [TextGenerator(1).text(60)])
    assert operator(empty_df, single_doc_df, settings=ONE_PASS).count() == 0
    unscored_df = operator(single_doc_df, empty_df, settings=ONE_PASS)
    assert collect_by_id(unscored_df, "perplexity", "kept") == {0: (None, True)}
