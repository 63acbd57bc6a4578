"""Token counts of flat files, whatever the block size."""

from __future__ import annotations

import random

import numpy as np

from ledgerflow.llm.token_counts import count_tokens


def test_blocks_and_files(spark, tmp_path):
    rng = random.Random(9)
    want = set()
    files = {"a.bin": [rng.randrange(40) for _ in range(60)], "b.bin": [0, 0, 500, 0], "c.bin": [3], "open.bin": [5, 2]}
    for name, sizes in files.items():
        tokens = [t for n in sizes for t in [*(rng.randrange(9) for _ in range(n)), 9]]
        np.array(tokens[:-1] if name == "open.bin" else tokens, "<u2").tofile(tmp_path / name)
        want |= {(name, k, n) for k, n in enumerate(sizes)}
    (tmp_path / "empty.bin").touch()
    for block in (2, 14, 100, 1 << 20):
        got = count_tokens(spark, str(tmp_path), 9, block_bytes=block).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
