import json
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courseloom.llm.batches import WordCache
from courseloom.llm.packing import Piece, best_fit, pack_documents, explode_pieces
from courseloom.llm.token_shards import ShardReader, ShardWriter
from courseloom.llm.token_store import read_tokens, write_tokens
from courseloom.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    get_plan_string,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import collect_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　.,'sSa1é«…Σ́🙂",
    "'ll",
    "<|endoftext|>",
    "word",
]


def vocabulary(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def encoders(name: str) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_str(vocabulary(name)), Encoder(vocabulary(name))


def encode_reference_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids + [end_id]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoders(name)[1].encode(pa.array(texts), 7)
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encode_reference_ids(name, text, 7) for text in texts
    ]


def test_encodes_full_text_when_word_splitting_is_unsupported():
    tokenizer_config = json.loads(vocabulary(BYTE_BPE))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(tokenizer_config)).encode(
        pa.array([EDGE_CASE_TEXTS[-1]]), 0
    )
    assert (
        ids[:-1].tolist()
        == Tokenizer.from_str(json.dumps(tokenizer_config))
        .encode(EDGE_CASE_TEXTS[-1])
        .ids
    )


def test_word_cache_returns_correct_values_at_capacity():
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    word_cache = WordCache(compute_lengths, capacity=4000)
    for seed in range(30):
        words = ["always", *sorted(set(generate_text(seed, 40).split()))]
        assert word_cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses.count("always") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def get_packed_lengths(
    lengths: list[int], capacity: int, open_bins: int
) -> list[list[int]]:
    bins = best_fit(
        (Piece(0, 0, 0, length, b"") for length in lengths), capacity, open_bins
    )
    return [[piece.length for piece in pieces] for pieces in bins]


def test_best_fit_selects_tightest_bin_and_closes_fullest():
    assert get_packed_lengths([6, 7, 3, 2], capacity=10, open_bins=2) == [
        [7, 3],
        [6, 2],
    ]
    assert get_packed_lengths([6, 8, 7, 2], capacity=10, open_bins=2) == [
        [8],
        [7, 2],
        [6],
    ]


def test_best_fit_bin_count_is_near_optimal():
    rng = random.Random(0)
    lengths = [rng.randint(1, 700) for _ in range(20_000)]
    assert len(get_packed_lengths(lengths, 1024, 1024)) < 1.005 * sum(lengths) / 1024


def test_packed_sequences_contain_each_piece_once_without_gaps(spark):
    rows = make_edge_case_rows() + make_document_rows(
        [
            " a" * 255,
            " a" * 256,
            " a" * 511,
            *(generate_text(seed, seed) for seed in range(200)),
        ]
    )
    sequences_df = pack_documents(
        create_documents_df(spark, rows),
        tokenizer_file(BYTE_BPE),
        end_id=2,
        capacity=256,
        open_bins=64,
    )
    pieces = collect_rows(explode_pieces(sequences_df))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = encode_reference_ids(BYTE_BPE, text, 2)
        starts = [0, *range((len(ids) - 1) % 256 + 1, len(ids), 256)]
        for piece_index, (start, stop) in enumerate(
            zip(starts, [*starts[1:], len(ids)])
        ):
            expected[
                doc_id, piece_index, start, stop - start, ids_to_bytes(ids[start:stop])
            ] += 1
    actual = (
        tuple(piece[name] for name in ("doc_id", "piece", "start", "length", "ids"))
        for piece in pieces
    )
    assert Counter(actual) == expected

    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        max(sequence_lengths.values()) <= 256
        and len(sequence_lengths) <= sequence_lengths.total() / 256 + 12
    )


def test_packing_does_not_shuffle(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert "Exchange" not in get_plan_string(
        explode_pieces(pack_documents(docs, tokenizer_file(BYTE_BPE), 2))
    )


def serialize_shard(ids: np.ndarray, block_ids: int) -> bytes:
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, block_ids, level=3)
    for chunk in np.array_split(ids, 3):
        writer.append(pa.array([1]), chunk, np.array([len(chunk)]))
    writer.finish()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("largest", [1, 256, 50_000, 2**32])
def test_shard_supports_range_reads(largest):
    ids = np.random.default_rng(0).integers(largest, size=1000, dtype=np.uint32)
    reader = ShardReader(pa.BufferReader(serialize_shard(ids, 64)))
    for start, stop in [(0, 1000), (0, 1), (63, 65), (64, 128), (999, 1000)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_rejects_corrupt_shard():
    # Deliberately corrupt the shard in two ways: truncate it and flip a bit.
    shard = bytearray(serialize_shard(np.arange(1000, dtype=np.uint32), 64))
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(shard[:-1]))
    shard[30] ^= 1
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(shard)).ids(0, 10)


def test_token_files_round_trip_in_id_order(spark, tmp_path, as_if_large):
    rows = make_edge_case_rows() + make_document_rows(
        generate_text(seed, seed) for seed in range(200)
    )
    output_dir = str(tmp_path / "my tokens")
    write_tokens(
        create_documents_df(spark, rows),
        output_dir,
        tokenizer_file(WORD_BPE),
        end_id=1,
        block_ids=4096,
        shard_ids=1000,
    )
    shards = list(Path(output_dir).glob("*.tokens"))
    Path(output_dir, "left-by-a-lost-task.tokens").write_bytes(shards[0].read_bytes())

    stored = sorted(
        collect_rows(read_tokens(spark, output_dir)), key=lambda row: row["start"]
    )
    expected = [
        (doc_id, ids_to_bytes(encode_reference_ids(WORD_BPE, text, 1)))
        for doc_id, text, *_ in rows
    ]
    assert Counter((row["doc_id"], row["ids"]) for row in stored) == Counter(expected)
    assert [row["doc_id"] for row in stored] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    *starts, total_tokens = accumulate(
        (len(row["ids"]) // 4 for row in stored), initial=0
    )
    assert [row["start"] for row in stored] == starts
    assert (
        len(shards) > 4
        and sum(shard.stat().st_size for shard in shards) < 2 * total_tokens
    )

    range_df = read_tokens(
        spark, output_dir, stored[50]["start"] + 1, stored[90]["start"]
    )
    assert collect_sorted_tuples(range_df, "doc_id", "ids") == sort_rows(
        (row["doc_id"], row["ids"]) for row in stored[50:90]
    )
    with pytest.raises(FileExistsError):
        write_tokens(
            create_documents_df(spark, []),
            output_dir,
            tokenizer_file(WORD_BPE),
            end_id=1,
        )


def test_empty_input_produces_no_sequences_and_empty_store(spark, tmp_path):
    assert (
        pack_documents(
            create_documents_df(spark, []), tokenizer_file(BYTE_BPE), 2
        ).collect()
        == []
    )
    write_tokens(
        create_documents_df(spark, []),
        f"{tmp_path}/tokens",
        tokenizer_file(WORD_BPE),
        end_id=1,
    )
    assert read_tokens(spark, f"{tmp_path}/tokens").collect() == []
