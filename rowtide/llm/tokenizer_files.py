"""Locate and load public tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from tokenizers import Tokenizer


def tokenizer_path(name: str, folder: str | Path | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer from the contents of a `.json` file, with truncation and padding disabled.

    Parallelism is off by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
