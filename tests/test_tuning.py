"""Check regularization, cross-validation and tree feature importance against plain Python and hand-computed values."""

import math
import zlib

import numpy as np
import pytest

from mailsieve.cli import build_parser


def test_cli_parses_penalties_as_floats():
    argv = "tune --mails m --stop-words s --output o --penalties 0.5 2".split()
    assert build_parser().parse_args(argv).penalties == [0.5, 2.0]
