import random
from collections import Counter

import corpus_pipeline
from cabcast.llm.mixing import (
    BLOCK_DOCUMENTS,
    sort_by_stream_position,
    mix_sources,
    compute_tempered_weights,
)
from cabcast.sources.workspace import materialize
from tests.comparing import table, values
from tests.llm.corpora import (
    TOXIC_WORDS,
    conflicting_columns_preserved,
    make_line,
    make_text,
    with_conflicting_columns,
    insert_toxic_word,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(21)
    texts = {doc_id: make_text(rng) for doc_id in range(160)}
    toxic_ids = set(range(0, 160, 4))
    texts |= {
        doc_id: insert_toxic_word(rng, texts[doc_id], TOXIC_WORDS[doc_id % 3])
        for doc_id in toxic_ids
    }
    long_line = make_line(rng, 100_000)
    extra_line = make_line(rng)
    texts |= {
        201: f"{texts[1]}\n{extra_line}",
        202: long_line,
        203: f"{long_line} more",
        204: None,
        205: "",
        206: texts[2],
    }
    rows = [
        (n, text, None, "web" if n < 140 else "books", text and len(text) or 0)
        for n, text in texts.items()
    ]
    rows += [rows[145], (None, make_text(rng), "en", None, None)]
    table(
        spark, LABELS_SCHEMA, [(n, 1, int(n in toxic_ids)) for n in range(160)]
    ).write.parquet(f"{tmp_path}/labels.parquet")

    docs_df = input_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "score", "removed_chars", "position"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results.append(docs_df.collect())
    *stage_outputs, sequences = results
    filtered, trimmed, deduplicated, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )

    assert (
        filtered
        == trimmed
        == Counter(row[0] for row in rows if row[0] not in toxic_ids)
    )
    edited = {
        row.doc_id: (row.text, row.n_chars)
        for row in stage_outputs[1]
        if row.text != texts.get(row.doc_id, row.text)
    }
    assert edited == {201: (extra_line, len(extra_line)), 206: ("", 0)}
    assert trimmed - deduplicated == {203: 1, 205: 1, 206: 1}
    assert mixed < deduplicated and all(
        conflicting_columns_preserved(rows) for rows in stage_outputs
    )
    assert (
        Counter(
            piece.doc_id
            for row in sequences
            for piece in row.pieces
            if piece.start == 0
        )
        == mixed
    )


def test_packing_preserves_stream_order_across_files(spark):
    rng = random.Random(27)
    # Each word is a single token, so every document plus its end-of-text token fills exactly one sequence.
    texts = [
        "".join(rng.choices([" a", " the", " house"][: rng.randint(1, 3)], k=2047))
        for _ in range(200)
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", "abccc"[n % 5], len(text)) for n, text in enumerate(texts)],
    )
    ordered_df = sort_by_stream_position(
        mix_sources(
            docs_df, compute_tempered_weights(docs_df, block_documents=BLOCK_DOCUMENTS)
        )
    )
    mixed_df = materialize(corpus_pipeline.mix(spark, docs_df, ""))
    assert len(mixed_df.inputFiles()) > 4 and values(mixed_df, "doc_id") != values(
        ordered_df, "doc_id"
    )
    sequences_df = corpus_pipeline.pack(spark, mixed_df, "").orderBy("sequence_id")
    assert [piece.doc_id for (piece,) in values(sequences_df, "pieces")] == values(
        ordered_df, "doc_id"
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_packs_most_documents_with_little_padding(spark, small_dir):
    sequences_df = corpus_pipeline.run(spark, small_dir)
    assert (
        len(
            {
                piece.doc_id
                for pieces in values(sequences_df, "pieces")
                for piece in pieces
            }
        )
        > 120
    )
    assert sum(values(sequences_df, "padding")) < 0.03 * sum(
        values(sequences_df, "n_tokens")
    )
