"""Check that task code is serialized with each task, so operators run on workers that cannot import the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import galewatch

APPLICATION_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor

sys.path.insert(0, sys.argv[1])
from galewatch.llm import queries
from galewatch.session import build_session

settings = {"spark.checkpoint.dir": "shared", "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"}
spark = build_session(master="local[4]", settings=settings)
with_task_code = [
    queries.quality_scores, queries.embedding_duplicates, queries.token_stream, queries.packed_pieces,
    queries.text_duplicates, queries.unigram_counts, queries.suffix_dedup, queries.piece_round_trip,
    queries.tokenizer_alignment,
    lambda spark, folder: queries.chat_digests(queries.table(spark, folder, "conversations")),
]
with ThreadPoolExecutor(5) as pool:
    assert all(pool.map(lambda query: query(spark, sys.argv[2]).collect(), with_task_code))
"""


def test_queries_run_without_package_installed_on_workers(sample_dir, tmp_path):
    args = (
        Path(galewatch.__file__).parents[1],
        Path(sample_dir).with_name("sf0.001").absolute(),
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", APPLICATION_SCRIPT, *args],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 0, result.stderr[-3000:]
