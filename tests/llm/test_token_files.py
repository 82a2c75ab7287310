from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from scrubline.llm import tokenizing
from scrubline.llm.range_coder import CorruptBlockError, decode_block, encode_block
from scrubline.llm.token_files import read_tokens, get_tokenizer_path, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_random_strings,
    generate_prose,
    with_conflicting_columns,
)

RNG = np.random.default_rng(1)
SEQUENCES = {
    "empty": [],
    "one": [7],
    "constant": [3] * 100_000,
    "uniform": RNG.integers(200_000, size=300_001),
    "skewed": RNG.zipf(1.3, 1_200_000) % 50_000,
    "surprises": np.arange(400_000) % 7
    + (RNG.random(400_000) < 0.001) * RNG.integers(60_000, size=400_000),
    **{f"short {size}": RNG.integers(5, size=size) for size in (2, 255, 256, 513)},
}


@pytest.mark.parametrize("name", SEQUENCES)
def test_block_encoding_round_trips(name):
    assert np.array_equal(
        decode_block(encode_block(np.array(SEQUENCES[name], np.uint32))),
        SEQUENCES[name],
    )


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(np.array(ids))) / len(ids)

    # Full-period linear-feedback shift register: every pair of IDs occurs and determines the next ID.
    second_order_ids = [1, 2]
    for _ in range(200_000):
        second_order_ids.append((-second_order_ids[-1] - 2 * second_order_ids[-2]) % 61)
    assert (
        bits_per_id(RNG.choice(4, 200_000, p=[0.5, 0.25, 0.125, 0.125]) * 9999)
        < 1.75 * 1.15
    )
    assert bits_per_id(np.tile(RNG.permutation(1009), 200)) < 0.7
    assert (
        bits_per_id(second_order_ids)
        < 0.7
        < 5.8
        < bits_per_id(RNG.permutation(second_order_ids))
    )


def test_block_format_is_backward_compatible():
    block = bytes.fromhex(
        "535243312c010000000000000100000019000000647130f5789ce366808017cc0c0c17d82134082fe06760000036150453c2"
        "3f1ee560aa09e9c3fc3f1c2a0295987827cc93b23ce4a7d005ead0b738b4cb1f2e73ee92"
    )
    assert np.array_equal(decode_block(block), np.arange(300) ** 2 % 11 * 1000)


def test_decode_detects_block_corruption():
    # Simulate corruption with bit flips and truncation.
    block = encode_block(np.arange(40))
    bit_flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupt_block in (*bit_flipped_blocks, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_MEMORY_BYTES", 200_000)
    fragments = [
        *" \n\t\r.,'s1\x1c\x85\u00a0\u1680\u2003\u2028\u3000à…語😀",
        "  ",
        " the",
        "ll",
        "word",
        "<|endoftext|>",
    ]
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.Encoder(tokenizer_json)
    for texts in (
        [""],
        ["", "a", ""],
        ["a"],
        *(generate_random_strings(seed, fragments, 1000, 25) for seed in range(6)),
    ):
        ids, counts = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_writes_all_rows_in_doc_id_order(spark, as_if_large, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, seed) for seed in range(120)),
        generate_prose(1, 100_000),
    ]
    rows = [
        *enumerate(texts, start=-5),
        (200, "twice"),
        (200, "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows[::-1]), "text_hash", "shard", "block"
    )
    write_tokens(
        docs_df,
        str(tmp_path / "ids"),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
        block_ids=2000,
    )

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    start_offsets = accumulate(map(len, expected_ids), initial=0)
    assert sorted(
        read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda row: row.start
    ) == [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        for (doc_id, _), start, token_ids in zip(rows, start_offsets, expected_ids)
    ]


def test_empty_table_writes_no_blocks_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        create_df(spark, []),
        str(tmp_path / "ids"),
        get_tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    write_tokens(*args)
    assert read_tokens(spark, str(tmp_path / "ids")).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(*args)


def test_read_fails_on_corrupt_block(spark, tmp_path):
    # Simulate corruption by truncating the block.
    write_tokens(
        create_df(spark, [(1, "text")]),
        str(tmp_path / "ids"),
        get_tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    blocks = pq.read_table(tmp_path / "ids")
    pq.write_table(
        blocks.set_column(5, "block", pa.array([blocks["block"][0].as_py()[:-1]])),
        tmp_path / "cut",
    )
    with pytest.raises(PythonException, match="CorruptBlockError"):
        read_tokens(spark, str(tmp_path / "cut")).collect()
