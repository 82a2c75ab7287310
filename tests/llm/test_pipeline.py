from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from scrubline.llm import queries
from scrubline.llm.token_files import read_tokens, get_tokenizer_path
from scrubline.sources.storage import stage
from tests.llm.support import (
    write_input_folder,
    create_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples

COLUMNS = ("doc_id", "text", "source")
BENCHMARK = table([(1, generate_prose(900, 25))], ("item_id", "text"))
CLEAN_DOCS = [
    (doc_id, generate_prose(doc_id, 120), ("a", "b", None)[doc_id % 3])
    for doc_id in range(90)
]
DEFECTIVE_DOCS = [
    (100, "Home | News | Contact us\n" + generate_prose(100, 120), "a"),
    (101, " | ".join(generate_prose(101, 120).split()), "a"),
    (102, None, None),
    (103, CLEAN_DOCS[0][1], "b"),
    (104, CLEAN_DOCS[1][1] + " One more.", "a"),
    CLEAN_DOCS[2],
    (
        105,
        f"{generate_prose(105, 200)} {generate_prose(900, 12).replace('o', 'O')} {generate_prose(106, 50)}",
        "a",
    ),
    (None, generate_prose(107, 100_000), "c"),
]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    input_dir = write_input_folder(tmp_path, benchmark=BENCHMARK)
    input_df = create_df(spark, CLEAN_DOCS + DEFECTIVE_DOCS, COLUMNS).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df = input_df = with_conflicting_columns(
        input_df, "kept", "size", "n_hit", "component_id"
    )
    ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, input_dir), "documents")
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("n_chars <> length(text) OR kept <> 'theirs'").isEmpty()
        )
        ids_by_stage.append([doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")])
    assert ids_by_stage[0] == [None, 0, 1, 2, *range(2, 90), 100, 103, 104, 105]
    assert ids_by_stage[1] == [None, *range(90), 100, 105]
    assert ids_by_stage[2] == [None, *range(90), 100]
    assert [doc_id for doc_id in ids_by_stage[3] if doc_id is not None] == sorted(
        [*range(90), 100] * 2
    )
    assert [
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.encode(spark, docs_df, input_dir), "doc_id"
        )
    ] == ids_by_stage[3]


def test_token_files_decode_to_cleaned_texts(spark, tmp_path):
    input_dir = write_input_folder(
        tmp_path,
        documents=table(CLEAN_DOCS + DEFECTIVE_DOCS[:-1], COLUMNS),
        benchmark=BENCHMARK,
    )
    index = collect_tuples(
        corpus_pipeline.run(spark, input_dir, f"{input_dir}/tokens"),
        "start",
        "n_tokens",
    )
    assert [start for start, _ in index] == [
        0,
        *accumulate(count for _, count in index),
    ][:-1]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER)))
    rows = read_tokens(spark, f"{input_dir}/tokens").collect()
    assert len(rows) == pytest.approx(1.5 * 91, abs=4)
    assert all(
        tokenizer.decode(row.ids[:-1]) == generate_prose(row.doc_id, 120)
        for row in rows
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    input_dir = write_input_folder(
        tmp_path, documents=table([], COLUMNS), benchmark=BENCHMARK
    )
    assert corpus_pipeline.run(spark, input_dir).count() == 0
