import pytest

from cabcast.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("document_fingerprints", "documents", "doc_id"),
        ("formatted_conversations", "conversations", "conv_id"),
        ("mixing_schedule", "documents", "doc_id"),
        ("embedding_groups", "embeddings", "vec_id"),
        ("redacted_documents", "documents", "doc_id"),
        ("deduplicated_lines", "documents", "doc_id"),
    ],
)
def test_job_writes_one_row_per_input_key(spark, small_dir, tmp_path, job, table, key):
    main([job, small_dir, f"{tmp_path}/result"])
    input_keys_df = (
        spark.read.parquet(f"{small_dir}/{table}.parquet").select(key).distinct()
    )
    assert sorted(
        spark.read.parquet(f"{tmp_path}/result").select(key).collect()
    ) == sorted(input_keys_df.collect())
