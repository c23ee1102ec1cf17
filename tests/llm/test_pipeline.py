"""End-to-end corpus pipeline tests on synthetic data with injected low-quality documents and duplicates."""

from collections import Counter

import corpus_pipeline
from loadbay.llm.common.staging import write_table
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_byte_bpe import library
from tests.llm.test_quality import TEXT_CORRUPTORS

CLEAN_DOCS = [
    (n, generate_text(n, 100 + n, vocabulary=5000), ("a", "b", None)[n % 3])
    for n in range(90)
]
CLEAN_DOCS += [
    (None, generate_text(90, 100, vocabulary=5000), "a"),
    (90, generate_text(91, 30_000, vocabulary=5000), "a"),
]
LOW_QUALITY_DOCS = [
    *[
        (100 + n, TEXT_CORRUPTORS[n % 4](generate_text(100 + n, 90)), "a")
        for n in range(20)
    ],
    (120, None, "a"),
    (121, "", "a"),
]
EXACT_DUPLICATES = [
    *[(200 + n, text.replace(" ", "\n "), "b") for n, text, _ in CLEAN_DOCS[:9]],
    CLEAN_DOCS[20],
]
NEAR_DUPLICATES = [
    (300 + n, replace_random_words(CLEAN_DOCS[n % 3][1], 1, n), "b") for n in range(30)
]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    docs_df = with_conflicting_columns(
        documents(
            spark, LOW_QUALITY_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES + CLEAN_DOCS
        )
    )
    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            write_table(stage(spark, outputs[-1], str(tmp_path)), str(tmp_path / name))
        )

    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    _, filtered, exact_deduped, near_deduped, mixed = (
        Counter(row[:3] for row in output.collect()) for output in outputs[:-1]
    )
    assert filtered == Counter(CLEAN_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES)
    assert exact_deduped == Counter(CLEAN_DOCS + NEAR_DUPLICATES)
    assert near_deduped == Counter(CLEAN_DOCS)
    assert mixed <= Counter(CLEAN_DOCS * 2) and 2 in mixed.values()
    decoded = [
        (row.doc_id, library().decode(row.token_ids), row.source)
        for row in outputs[-1].collect()
    ]
    assert Counter(decoded) == mixed


def test_pipeline_completes_when_first_stage_removes_all_documents(spark, tmp_path):
    documents(spark, [None, " "]).write.parquet(str(tmp_path / "documents.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path))

    assert (
        result_df.columns == ["doc_id", "source", "n_tokens", "token_ids"]
        and result_df.count() == 0
    )
