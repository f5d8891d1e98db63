import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featureloom.llm.grammar import compress
from featureloom.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from featureloom.llm.tokenizing import WordEncoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table
from tests.support import assert_same_rows

WORD_BPE, BYTE_BPE = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TOKENIZER = Tokenizer.from_file(WORD_BPE)
SMALL_CACHE_ENCODER = WordEncoder(TOKENIZER, slot_bits=4)
TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\x00\x01'sAΣé\u0301.9😀",
    "<|endoftext|>",
    "fifteen-letters",
]


@given(
    st.lists(st.lists(st.integers(0, 3), max_size=9), max_size=9),
    st.integers(1, 30),
    st.data(),
)
@settings(deadline=None)
def test_grammar_decodes_arbitrary_ranges(phrases, repeats, data):
    ids = [70_000 * n for phrase in phrases for n in phrase * repeats]
    grammar = compress(np.array(ids, np.uint32))
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("n_ids", [1, 300, 100_000])
def test_compresses_repeats_into_rules_with_correct_lengths(n_ids):
    ids = np.resize(np.random.default_rng(0).permutation(n_ids), 1_000_000)
    grammar = compress(ids)
    symbol_lengths = np.concatenate([np.ones(n_ids), grammar.lengths])
    assert (
        grammar.lengths == symbol_lengths[grammar.left] + symbol_lengths[grammar.right]
    ).all()
    assert len(grammar.sequence) + 2 * len(grammar.left) < 1000 + 3 * n_ids
    assert (grammar.decode() == ids).all()


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(texts):
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = SMALL_CACHE_ENCODER([text.encode() for text in texts])
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize(("file", "by_word"), [(WORD_BPE, True), (BYTE_BPE, False)])
def test_token_files_round_trip_ids_in_order(
    spark, tmp_path, without_broadcasts, file, by_word
):
    rows = [(n * 37 % 200, prose(n, n), "a") for n in range(200)] + EDGE_CASE_DOCUMENTS
    rows.append((500, prose(0, 60_000), "a"))
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(file)
    write_token_files(
        table(spark, rows), output_dir, file, 1, by_word, shard_tokens=2000
    )

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    assert_same_rows(
        decoded,
        [(row[0], [*encoding.ids, 1]) for row, encoding in zip(rows, encodings)],
    )
    assert [row.doc_id for row in actual[2:]] == sorted(
        n for n, _, _ in rows if n is not None
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]

    token_stream = [n for _, ids in decoded for n in ids]
    for start, stop in [
        (1234, 9876),
        (len(token_stream) - 3, len(token_stream) + 9),
        (7, 7),
    ]:
        chunks = sorted(read_token_range(spark, output_dir, start, stop).collect())
        assert [n for chunk in chunks for n in chunk.ids] == token_stream[start:stop]
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), output_dir, file, 1)


def test_empty_table_has_no_tokens(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path / "tokens"), WORD_BPE, 1)
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
