import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from gleanery.llm import tokens
from gleanery.llm.queries import TOKENIZER, stored_tokens
from gleanery.llm.token_store import read_token_store, write_token_store
from gleanery.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, ids_to_bytes, random_text
from tests.support import assert_rows_equal, stored

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0　\x00",
    "'s",
    "'",
    "a",
    "Word",
    "12",
    "é",
    "́",
    "ΟΣ",
    "İ",
    "🙂",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|", "?!", ".", "~", "Éß", "×"]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, resolve_tokenizer_path(TOKENIZER), end_id=2)


def compute_expected_token_rows(rows, plain_ids, end_id=2):
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        ids = [*plain_ids(text), end_id]
        yield doc_id, start, len(ids), ids_to_bytes(ids)
        start += len(ids)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_regardless_of_cache_state(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 40)
    encoder = Encoder(spark, resolve_tokenizer_path(name), end_id=2)
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert encoder.by_words == (name == TOKENIZER)

    @settings(max_examples=600, database=None, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_matches_reference()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_documents_round_trip_in_id_order(
    spark, corpus, plain_ids, tmp_path, as_if_large, end_id
):
    rows = [
        (5 - index, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, random_text(50_000, 0)])
    ]
    rows += [rows[3], (rows[3][0], "another"), (2**62, "last")]
    store_dir = str(tmp_path / "a store%20")
    write_token_store(
        corpus([*rows, (None, "no id")]),
        store_dir,
        Encoder(spark, resolve_tokenizer_path(TOKENIZER), end_id),
    )
    expected = list(compute_expected_token_rows(rows, plain_ids, end_id))
    assert len(list(Path(store_dir).glob("*.tokens"))) > 1
    assert_rows_equal(read_token_store(spark, store_dir), expected)
    assert_rows_equal(
        read_token_store(spark, store_dir, [2, -3, 99]),
        [row for row in expected if row[0] in (2, -3)],
    )
    assert read_token_store(spark, store_dir, []).isEmpty()


def test_shard_count_scales_beyond_session_partitions_for_large_corpus(
    spark, corpus, encoder, plain_ids, tmp_path
):
    rows = [(doc_id, random_text(5, doc_id)) for doc_id in range(240)]
    manifest_df = write_token_store(
        corpus(rows), str(tmp_path), encoder, shard_documents=20
    )
    assert [row.documents for row in manifest_df.collect()] == [20] * 12
    assert_rows_equal(
        read_token_store(spark, str(tmp_path)),
        compute_expected_token_rows(rows, plain_ids),
    )


def test_dictionary_improves_compression_of_short_documents(
    spark, corpus, encoder, tmp_path
):
    docs_df = corpus([f"{random_text(30, seed % 5)} {seed}" for seed in range(600)])
    trained_size_df, untrained_size_df = (
        write_token_store(
            docs_df,
            str(tmp_path / str(sample_size)),
            encoder,
            sample_slices=sample_size,
        )
        .groupBy()
        .sum("bytes")
        for sample_size in (600, 1)
    )
    assert trained_size_df.first()[0] < 0.5 * untrained_size_df.first()[0]


@pytest.mark.parametrize(
    "documents, words, ids", [(500, 1000, 500), (2, 100_000, 2), (9000, 20, 1)]
)
def test_trains_dictionary_regardless_of_document_lengths_and_ids(
    corpus, encoder, tmp_path, documents, words, ids
):
    docs_df = corpus(
        [
            (seed % ids, random_text(words, seed, vocabulary=300))
            for seed in range(documents)
        ]
    )
    write_token_store(docs_df, str(tmp_path), encoder, sample_slices=500)
    assert (tmp_path / "dictionary").stat().st_size > 1000


def test_corruption_fails_only_reads_of_corrupted_data(
    spark, corpus, encoder, tmp_path
):
    write_token_store(corpus(["first text", "second text"]), str(tmp_path), encoder)
    (shard_path,) = tmp_path.glob("*.tokens")
    original_bytes = shard_path.read_bytes()
    # Deliberately corrupt the store: flip a bit in the first frame, truncate the shard, then replace the dictionary.
    shard_path.write_bytes(
        original_bytes[:52] + bytes([original_bytes[52] ^ 1]) + original_bytes[53:]
    )
    assert read_token_store(spark, str(tmp_path), [1]).count() == 1
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(tmp_path)).collect()
    shard_path.write_bytes(original_bytes[:-1])
    with pytest.raises(PythonException, match="not a complete shard"):
        read_token_store(spark, str(tmp_path)).collect()
    shard_path.write_bytes(original_bytes)
    (tmp_path / "dictionary").write_bytes(b"another")
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_store(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_store(corpus([]), str(tmp_path), encoder)


def test_stored_tokens_match_reference_on_full_table(spark, data_dir, plain_ids):
    rows = compute_expected_token_rows(
        [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")],
        plain_ids,
    )
    assert_rows_equal(
        stored_tokens(spark, data_dir), [(*row[:3], zlib.crc32(row[3])) for row in rows]
    )
