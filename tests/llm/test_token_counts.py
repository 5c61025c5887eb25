import random

import numpy as np
import pytest

from aeromart.llm.token_counts import TokenFormat, document_lengths
from tests.llm.corpus import sort_rows, collect_tuples

EOS_TOKEN_ID = 0x0101


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 7), (">u4", 1000)])
def test_lengths_match_sequential_scan_regardless_of_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    # When adjacent, 0x0100 and 0x0001 can form the EOS byte pattern at an offset that is not token-aligned.
    files = {
        "mixed.bin": random.Random(0).choices(
            [EOS_TOKEN_ID, 0x0100, 0x0001], [1, 4, 4], k=3000
        ),
        "deep/one long 100%.bin": [5] * 2500 + [EOS_TOKEN_ID],
        "edges.bin": [EOS_TOKEN_ID] * 8 + [5] * 5 + [EOS_TOKEN_ID] + [5] * 7,
        "no separator.bin": [5] * 20,
        "empty.bin": [],
    }
    expected = []
    for name, ids in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        np.array(ids, dtype).tofile(tmp_path / name)
        ends = [i for i, token in enumerate(ids) if token == EOS_TOKEN_ID] + [
            len(ids)
        ] * (ids[-1:] not in ([], [EOS_TOKEN_ID]))
        for ordinal, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
            expected.append(
                (
                    f"file:{tmp_path / name}",
                    ordinal,
                    prev_end + 1,
                    end - prev_end - 1,
                    end < len(ids),
                )
            )
    (tmp_path / "notes.txt").write_text("not tokens")
    assert collect_tuples(
        document_lengths(
            spark, str(tmp_path), TokenFormat(EOS_TOKEN_ID, dtype, block_tokens)
        )
    ) == sort_rows(expected)


def test_empty_folder_has_no_documents_and_truncated_file_raises(spark, tmp_path):
    assert (
        collect_tuples(
            document_lengths(spark, str(tmp_path), TokenFormat(EOS_TOKEN_ID))
        )
        == []
    )
    (tmp_path / "torn.bin").write_bytes(b"\x01\x01\x01")
    with pytest.raises(Exception, match="torn.bin ends in the middle of a token"):
        document_lengths(spark, str(tmp_path), TokenFormat(EOS_TOKEN_ID))


def test_rejects_eos_token_id_outside_dtype_range():
    with pytest.raises(ValueError):
        TokenFormat(70_000)
