"""Test the helpers that connect DataFrames to compute kernels."""

import subprocess
import sys

import numpy as np
import pytest

from tests.llm.corpus import get_vocabulary_path
from tests.support import rows
from ticklab.llm import bpe, ragged
from ticklab.llm.frames import bounded_sample, materialize, broadcast_model


def test_broadcast_model_works_without_package_installed(spark, tmp_path):
    broadcast = broadcast_model(
        spark, bpe.Codec(get_vocabulary_path("word_bpe_49k.json"))
    )
    script = (
        "import pickle, sys, pyarrow; sys.modules['ticklab'] = None;"
        "codec = pickle.load(open(sys.argv[1], 'rb'));"
        "print(codec.decode(codec.encode(pyarrow.array(['Hello'])))[0])"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script, broadcast._path], cwd=tmp_path
    )
    assert stdout.strip() == b"hello</w>"


@pytest.mark.parametrize(
    "lengths", [[], [0], [0, 0, 0], [3] * 50, [1, 99, 0, 1], [99], [9, 9, 0]]
)
def test_chunks_cover_each_sequence_exactly_once(lengths):
    indices = range(len(lengths))
    chunks = [
        indices[row_slice]
        for row_slice in ragged.chunk_slices(np.array(lengths, int), 10)
    ]
    assert all(chunks) and [index for chunk in chunks for index in chunk] == list(
        indices
    )
    assert all(sum(lengths[index] for index in chunk[:-1]) <= 15 for chunk in chunks)


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        materialize(spark.range(5000, numPartitions=count)) for count in (1, 7)
    )
    sample = rows(bounded_sample(single_partition_df, 100, "id"))
    assert len(sample) == 100 and sample == rows(
        bounded_sample(multi_partition_df, 100, "id")
    )
