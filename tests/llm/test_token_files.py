"""Token files hold the ids of whole texts in order of keys, and can be searched by key."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow.orc
from tokenizers import Tokenizer

from saaspulse.llm.part_codes import AT_ONCE
from saaspulse.llm.token_files import default_tokenizer, read_tokens, token_checksums, write_tokens
from tests.llm.rows import ODD_TEXTS, documents

TEXTS = ["It's 3 o'clock\tin THE  morning", "a b c \x1c d", "é ́ ΟΔΟΣ ΟΔΟΣ.", "漢字かな交じり文" * 40, "<|endoftext|> x!<|endoftext|>y, <|endoftext", "don't " * 3]


def expected(rows):
    """The contents by encoding every text at once."""
    tokenizer, out, start = Tokenizer.from_file(default_tokenizer()), [], 0
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        out.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_files_hold_every_text_in_order(spark, tmp_path):
    rows = [*ODD_TEXTS, *enumerate(TEXTS, 10), (7, "long " * (AT_ONCE + 5)), *((i, f"text {i} of many") for i in range(100, 400))]
    write_tokens(documents(spark, rows), str(tmp_path / "tokens"))
    got = token_checksums(read_tokens(spark, str(tmp_path / "tokens"))).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected(rows)


def test_empty_table(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path / "tokens"))
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == 0


def test_files_have_indexes_and_filters_on_the_keys(spark, tmp_path):
    write_tokens(documents(spark, [(i, f"text {i}") for i in range(0, 9000, 2)]), str(tmp_path / "tokens"))
    found = read_tokens(spark, str(tmp_path / "tokens")).where("doc_id = 4242")
    assert "EqualTo(doc_id,4242)" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 1
    file = max(Path(tmp_path / "tokens").glob("*.orc"), key=os.path.getsize)
    info = pyarrow.orc.ORCFile(str(file))
    assert info.row_index_stride == 2000 and info.compression == "ZSTD"
    # A stripe's streams are a little larger with filters than without.
    spark.read.orc(str(file)).write.option("compression", "zstd").orc(str(tmp_path / "plain"))
    assert info.stripe_statistics_length > 0 and os.path.getsize(file) > max(os.path.getsize(f) for f in Path(tmp_path / "plain").glob("*.orc"))
