import os

import pytest
from pyspark.sql import DataFrame, SparkSession

#: Invented rows: null and empty texts, ties, repeated rows and ids, odd bytes, and a column whose name operators use themselves.
TEXTS = [
    (1, "the cat sat on the mat and the dog sat on the log while the cat sat on the mat again today", "en"),
    (2, "The cat  sat on the mat and the dog sat on the log while the cat sat on the mat again today", "en"),
    (2, "The cat  sat on the mat and the dog sat on the log while the cat sat on the mat again today", "en"),
    (3, None, None), (4, "", "en"), (5, " \t\n", "fr"), (6, "123 456 !!!", None), (7, "ok", "en"),
    (8, "le chat est sur le tapis et le chien est sur la table avec la souris ▁ dans le jardin \u0000 été", "fr"),
    (None, "a text without an id", "en"), (9, "x" * 5000, "en"), (10, "aline\nbline\naline\n\nbline\r\naline", "en"),
    (11, "long " * 3000 + "end", "en"),
]


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> DataFrame:
    rows = [(i, t, lang, "s0", None if t is None else len(t), 7) for i, t, lang in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id int").repartition(3)


@pytest.fixture(scope="session")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()
