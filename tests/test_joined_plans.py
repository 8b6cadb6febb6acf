"""Lookup, word-count and regression jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from sheaf.plans import export, lookup, models, words
from tests.conftest import assert_same, duck

CASES = [
    (lookup.staff_with_department, lookup.LOOKUP_JOIN_SQL, 9),
    (lookup.unmatched_departments, lookup.UNMATCHED_DEPT_ROWS_SQL, 9),
    (lookup.repeated_departments, lookup.DUPLICATE_LOOKUP_KEYS_SQL, 9),
    (lookup.location_payroll, lookup.LOCATION_PAYROLL_SQL, 9),
    (lookup.manager_headcount, lookup.MANAGER_HEADCOUNT_SQL, 9),
    (lambda s, d: export.flatten_records(lookup.enriched_staff(s, d)), lookup.ENRICHED_FLAT_SQL, 12),
    (lambda s, d: export.flatten_records(export.high_earners_to_json(s, d)),
     export.HIGH_EARNERS_FLAT_SQL, 12),
    (export.staff_to_json, export.STAFF_ROWS_SQL, 9),
    (export.staff_json_replaced, export.HIGH_EARNER_ROWS_SQL, 9),
    (export.staff_json_readback, export.STAFF_ROWS_SQL, 9),
    (words.saved_count_lines, words.COUNT_LINES_SQL, 9),
    (words.corpus_tokens, words.TOKENIZE_SQL, 9),
    (words.tokens_with_position, words.TOKENIZE_LINES_SQL, 9),
    (words.corpus_word_count, words.WORD_COUNT_SQL, 9),
    (words.corpus_vocabulary_size, words.VOCABULARY_SIZE_SQL, 9),
    (words.frequent_corpus_words, words.FREQUENT_WORDS_SQL, 9),
    (words.top_corpus_words, words.TOP_K_SQL, 9),
    (words.word_count_by_source, words.WORD_COUNT_BY_SOURCE_SQL, 9),
    (words.source_profile, words.SOURCE_TEXT_PROFILE_SQL, 9),
    (words.word_source_frequency, words.WORD_SOURCE_FREQUENCY_SQL, 9),
    (words.word_count_distinct_lines, words.WORD_COUNT_DISTINCT_LINES_SQL, 9),
    (words.merged_word_counts, words.WORD_COUNT_SQL, 9),
    (models.features_unpacked, models.ASSEMBLE_FEATURES_SQL, 9),
    (models.split_membership, models.TRAIN_TEST_SPLIT_SQL, 9),
    (models.fitted_coefficients, models.LINREG_FIT_SQL, 6),
    (models.holdout_predictions, models.SCORED_SQL, 6),
    (models.holdout_errors, models.LINREG_METRICS_SQL, 6),
    (models.salary_regression, models.SALARY_REGRESSION_SQL, 6),
    (models.salary_scores, models.SALARY_SCORING_ALL_SQL, 6),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[str(i) for i in range(len(CASES))])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, digits, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same(job(spark, tables), duck(tables), sql, digits)
