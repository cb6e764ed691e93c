import pytest
from sql import rows_of_job, rows_of_sql

from recordflow import jobs
from recordflow.plans.covid import REDELIVERED_MESSAGES_SQL
from recordflow.plans.quality import RECORD_KINDS_SQL
from recordflow.plans.reviews import REPEATED_LINES_SQL, duplicate_review_lines


@pytest.mark.parametrize("job, sql", [
    (jobs.resolve_record_kind, RECORD_KINDS_SQL),
    (jobs.covid_redelivered_messages, REDELIVERED_MESSAGES_SQL),
    (jobs.duplicate_review_lines, REPEATED_LINES_SQL),
])
def test_jobs_agree_with_sql(spark, sf001, job, sql):
    expected = rows_of_sql(sql, sf001)
    assert expected and rows_of_job(job(spark, sf001)) == expected


def test_a_line_listed_twice_at_one_place_is_reported_once(spark):
    rows = [("2022-01-02", "b", 1, "x"), ("2022-01-01", "a", 7, "x"), ("2022-01-01", "a", 7, "x"), ("2022-01-01", "a", 8, "y"),
            ("2022-01-01", "c", 1, ""), ("2022-01-01", "c", 2, "")]
    lines = spark.createDataFrame(rows, "file_ts string, path string, line_no bigint, value string")
    assert rows_of_job(duplicate_review_lines(lines)) == {("x", 3, 2, "a", 7): 1, ("", 2, 1, "c", 1): 1}
