import os

import pytest


@pytest.fixture(scope="session")
def docs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty and long texts, repeated rows, and a column that shares a name with results."""
    long = " ".join(f"w{i % 977} x{i}." for i in range(20000))
    rows = [(1, None, "en", 1), (2, "", "en", 2), (3, "?!  \n\n .. 12", None, 3), (4, long, "en", None),
            (5, long.upper(), "en", 5), (6, "One line", "en", 6), (6, "One line", "en", 6), (None, "One line", "fr", 7),
            (None, None, None, None), (7, "é▁ ½ 🎉\x00 end  ", "fr", 8)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, id int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
