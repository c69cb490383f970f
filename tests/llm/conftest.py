import re
import string

import pytest

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture
def words_of():
    """Words of a text as the operators read them."""
    return lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture
def odd_documents(spark, odd_dir):
    """Documents with nulls and repeated texts, with extra columns whose names the operators use themselves."""
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").dropDuplicates(["doc_id"])
    return docs.withColumns({c: F.lit(1) for c in ("score", "chunk", "size", "key", "component", "n", "kind")})
