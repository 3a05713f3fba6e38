import numpy as np
import pytest
from pyspark.sql.functions import length

from docketflow.llm.texts import combine_indices, apply_text_udf, split_words
from tests.helpers import configured
from tests.llm.corpora import EDGE_CASE_TEXTS, frame


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_vectorized_udf_receives_complete_texts_in_bounded_batches(spark, large_types):
    def get_batch_stats(texts):
        return [(len(text), len(texts), sum(map(len, texts[1:]))) for text in texts]

    texts = [None] * 2000 + ["x" * 1000] * 1000 + ["y" * 500_000, ""]
    docs_df = frame(spark, enumerate(texts)).coalesce(1)
    stats = apply_text_udf(
        get_batch_stats, "own long, together long, others long", vectorized=True
    )
    with configured(spark, {"spark.sql.execution.arrow.useLargeVarTypes": large_types}):
        rows = docs_df.select(
            length("text").alias("size"), stats.alias("seen")
        ).collect()
    assert len(rows) == len(texts) and all(
        row.seen.own == (row.size or 0) for row in rows
    )
    assert 100 < max(row.seen.together for row in rows) < 1000
    assert max(row.seen.others for row in rows) < 200_000


@pytest.mark.parametrize("texts", [[], [""], [" a "], EDGE_CASE_TEXTS])
def test_split_words_matches_per_text_split(texts):
    encoded = [(text or "").encode() for text in texts]
    words, text_indices = split_words(encoded)
    expected = [(n, word) for n, text in enumerate(encoded) for word in text.split()]
    assert list(zip(text_indices, words.to_pylist())) == expected


def test_combine_indices_avoids_overflow_collisions():
    small_indices = np.array([0, 1, 2, 1])
    large_indices = np.full(4, (1 << 32) - 1)
    keys = combine_indices(small_indices, large_indices, large_indices)
    assert len(set(keys)) == 3 and keys[1] == keys[3]
