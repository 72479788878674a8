import pytest
from oracle import assert_same_rows

from quarry.plans import personnel as p

CASES = [
    (p.employees_describe, p.EMPLOYEES_DESCRIBE_SQL),
    (p.senior_engineer_status_counts, p.SENIOR_ENGINEER_STATUS_COUNTS_SQL),
    (p.name_range_by_gender, p.NAME_RANGE_BY_GENDER_SQL),
    (p.name_prefix_match_ci, p.NAME_PREFIX_MATCH_CI_SQL),
    (p.title_predicates, p.TITLE_PREDICATES_SQL),
    (p.employee_current_title, p.EMPLOYEE_CURRENT_TITLE_SQL),
    (p.name_pair_salaries, p.NAME_PAIR_SALARIES_SQL),
    (p.salary_rows_per_employee, p.SALARY_ROWS_PER_EMPLOYEE_SQL),
    (p.engineer_title_counts, p.ENGINEER_TITLE_COUNTS_SQL),
    (p.title_counts_with_zeros, p.TITLE_COUNTS_WITH_ZEROS_SQL),
    (p.top_paid_per_title, p.TOP_PAID_PER_TITLE_SQL),
    (p.longest_salary_history, p.LONGEST_SALARY_HISTORY_SQL),
    (p.mean_titles_per_employee, p.MEAN_TITLES_PER_EMPLOYEE_SQL),
    (p.frequent_salary_changes, p.FREQUENT_SALARY_CHANGES_SQL),
    (p.salary_duplicate_keys, p.SALARY_DUPLICATE_KEYS_SQL),
    (p.orphan_salary_rows, p.ORPHAN_SALARY_ROWS_SQL),
    (p.employee_domain_violations, p.EMPLOYEE_DOMAIN_VIOLATIONS_SQL),
    (p.normalize_title_text, p.NORMALIZE_TITLE_TEXT_SQL),
    (p.delete_ended_titles, p.DELETE_ENDED_TITLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
