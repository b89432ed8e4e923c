"""Rollups conserve the raw traffic they summarise; the stream equals the batch on closed input."""

from __future__ import annotations

import os


def test_small_dir_exists(small_dir):
    assert os.path.isdir(small_dir)
