import pyarrow as pa
import pyarrow.compute as pc
import pytest

from parcelyard.llm.corpus import per_text
from parcelyard.llm.tasks import slices
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import values

TEXTS = [*EDGE_CASE_TEXTS, "long " * 1000, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("limit", [1, 40, 10_000])
def test_slices_cover_each_text_once_within_byte_limit(limit):
    texts = [text or "" for text in TEXTS]
    batches = [texts[row_slice] for row_slice in slices(pa.array(texts), limit)]
    assert [text for batch in batches for text in batch] == texts
    assert all(len("".join(batch[1:]).encode()) <= limit for batch in batches)


@pytest.mark.parametrize("slice_bytes", [1, 40, 10_000])
def test_per_text_preserves_texts_for_any_slice_size(spark, slice_bytes):
    copied_col = per_text(
        lambda texts: pc.cast(texts, pa.string()), "string", slice_bytes=slice_bytes
    )
    result_df = documents(spark, TEXTS).withColumn("copied", copied_col)
    assert values(result_df, "copied", by="doc_id") == [text or "" for text in TEXTS]
