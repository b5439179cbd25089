"""Where vocabulary files of public tokenizers lie."""

from __future__ import annotations

import os


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    """A vocabulary file's text, read once where the job starts and sent to the tasks from there."""
    with open(path, encoding="utf-8") as file:
        return file.read()
