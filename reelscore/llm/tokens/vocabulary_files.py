"""Read pretrained tokenizer files. The contents are serialized with the tasks, so executors need no local copy."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes. Relative paths are resolved against TOKENIZER_DIR if it is set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
