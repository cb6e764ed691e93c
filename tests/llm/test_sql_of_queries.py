import os

from sql import rows_of_job, rows_of_sql

from recordflow.llm import queries
from recordflow.llm.exact import EQUAL_TEXTS_SQL


def test_equal_texts_agree_with_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    assert rows_of_job(queries.exact_dedup(spark, folder)) == rows_of_sql(EQUAL_TEXTS_SQL, folder)
