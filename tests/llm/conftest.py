import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from nextread.llm.bpe import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR, load_tokenizer
from tests.awkward_tables import read_table_rows


@pytest.fixture(autouse=True)
def few_partitions(with_settings):
    with_settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        }
    )


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="session")
def true_ids():
    """Return a function that encodes text to reference token IDs using the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def small_texts(small_root) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(small_root, "documents")
    }
