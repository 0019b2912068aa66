"""Test that task code is serialized by value, since executors may not have the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import airgauge

PROGRAM = """
import sys
from functools import partial

sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F

from airgauge.concurrency import run_together
from airgauge.llm import bpe, queries, token_ledger, whitening
from airgauge.llm.tables import read_table
from airgauge.session import build_session

spark, tables = build_session("local[*]", {"spark.sql.shuffle.partitions": "2"}), sys.argv[2]
table = partial(read_table, spark, tables)
is_absent = F.udf(lambda: not __import__("importlib.util").util.find_spec("airgauge"), "boolean")
assert spark.range(1).select(is_absent()).first()[0]

counters = {"v1": token_ledger.bpe_counter(bpe.read_vocabulary())}
jobs = [
    lambda: token_ledger.token_counts(table("documents"), counters),
    lambda: queries.shared_prefixes(table("conversations")),
    lambda: whitening.fit(table("embeddings")).transform(table("embeddings")),
    *[partial(getattr(queries, name), spark, tables) for name in sys.argv[3:]],
]
assert all(run_together(spark, *[lambda job=job: job().collect() for job in jobs]))
"""
JOBS_WITH_PYTHON_TASKS = """
    toxicity_scores token_round_trip repeated_passages embedding_neighbours near_copy_groups
    exact_copy_groups quality_scores
""".split()


def test_operators_run_without_package_installed_on_workers(tiny_dir, tmp_path):
    repo_root = Path(airgauge.__file__).parents[1]
    command = [
        sys.executable,
        "-c",
        PROGRAM,
        repo_root,
        tiny_dir,
        *JOBS_WITH_PYTHON_TASKS,
    ]
    environment = os.environ | {"PYTHONPATH": ""}
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, timeout=900
    )
    assert result.returncode == 0, result.stderr.decode()[-3000:]
