"""Tests for token files: parity with the reference tokenizer, Parquet layout and partial reads."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm.encoding import Encoder
from hustings.llm.token_files import TokenFileLayout, write_token_files
from tests import support
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    load_reference_tokenizer,
    prose,
)
from tests.support import get_physical_plan

TOKENIZER = load_reference_tokenizer()
ENCODER = Encoder(TOKENIZER.to_str(), 2, special_tokens_as_text=False)
FRAGMENTS = [
    *" \n\t\r.,'1aZéßжω×中🙂\x00\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'s",
    "<|endoftext|>",
]


def _ids(text: str | None, tokenizer=TOKENIZER) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=2)
)
def test_piecewise_encoding_matches_reference_tokenizer(texts):
    batch = pa.array([text.encode() for text in texts], pa.binary())
    assert ENCODER.encode(batch[1:]).to_pylist() == list(map(_ids, texts[1:]))


def test_supports_other_tokenizers_and_special_tokens_as_text():
    text = "The  End. <|endoftext|> Más, más"
    other_tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    encoder = Encoder(other_tokenizer.to_str(), 2, special_tokens_as_text=True)
    other_tokenizer.encode_special_tokens = True
    assert encoder.encode(pa.array([text.encode()])).to_pylist() == [
        _ids(text, other_tokenizer)
    ]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_and_layout(spark, tmp_path, encoding, stored_as):
    rows = [
        (n * 37 % 300, prose(n, 80), "web") for n in range(300)
    ] + make_edge_case_rows()
    layout = TokenFileLayout(encoding, row_group_bytes=60_000, page_rows=16)
    files = write_token_files(
        documents(spark, rows), str(tmp_path), metadata=["source", "row"], layout=layout
    )
    stored_rows = files.documents().orderBy("start").collect()
    assert sort_rows(
        (r.doc_id, r.token_ids, r.source, r.row) for r in stored_rows
    ) == sort_rows(
        (doc_id, _ids(text), source, "theirs") for doc_id, text, source in rows
    )
    doc_ids = sorted(doc_id for doc_id, *_ in rows if doc_id is not None)
    assert [r.doc_id for r in stored_rows] == [*doc_ids, None, None]
    assert [r.start for r in stored_rows[1:]] == list(
        accumulate(r.n_tokens for r in stored_rows[:-1])
    )
    assert sort_rows(files.checksums().collect()) == sort_rows(
        (
            r.doc_id,
            r.start,
            r.n_tokens,
            zlib.crc32(struct.pack(f"<{r.n_tokens}I", *r.token_ids)),
        )
        for r in stored_rows
    )

    footers = [pq.read_metadata(path) for path in tmp_path.glob("documents/*.parquet")]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    column_chunks = [group.column(group.num_columns - 1) for group in row_groups]
    assert len(row_groups) > len(footers)
    assert all(
        chunk.has_offset_index and chunk.has_column_index for chunk in column_chunks
    )
    assert all(stored_as in "".join(chunk.encodings) for chunk in column_chunks)


@pytest.mark.parametrize("doc_id", [40, None])
def test_skewed_duplicate_rows_are_spread_across_partitions(spark, tmp_path, doc_id):
    rows = [(n, f"text {n}", "web") for n in range(100)]
    rows += [(doc_id, "again", "web")] * 9_000 + [
        (doc_id, "again", None),
        (doc_id, None, "a"),
    ] * 7
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files = write_token_files(
            documents(spark, rows), str(tmp_path), metadata=["source"]
        )
    stored_rows = files.documents().orderBy("start").collect()
    assert Counter(
        (r.doc_id, tuple(r.token_ids), r.source) for r in stored_rows
    ) == Counter((n, tuple(_ids(text)), source) for n, text, source in rows)
    doc_ids = [r.doc_id for r in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda n: (n is None, n))
    assert [r.start for r in stored_rows[1:]] == list(
        accumulate(r.n_tokens for r in stored_rows[:-1])
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("documents/*.parquet")
    ]
    assert max(rows_per_file) < len(rows) / 3


def test_supports_span_reads_column_pruning_and_predicate_pushdown(spark, tmp_path):
    texts = [prose(n, 20) for n in range(50)]
    docs = documents(spark, [(n, text, "web") for n, text in enumerate(texts)])
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files = write_token_files(docs, str(tmp_path))
    all_tokens = [token for text in texts for token in _ids(text)]
    for start, end in [
        (0, 1),
        (700, 2_500),
        (len(all_tokens) - 3, 10**12),
        (9, 9),
        (10**9, 10**10),
    ]:
        span_rows = files.span(start, end).orderBy("start").collect()
        assert [token for row in span_rows for token in row.token_ids] == all_tokens[
            start:end
        ]
    assert "token_ids" not in get_physical_plan(
        files.documents().select("doc_id", "start")
    )
    assert "EqualTo(doc_id,7)" in get_physical_plan(
        files.documents().filter("doc_id = 7")
    )
