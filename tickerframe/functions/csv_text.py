"""CSV texts that users supply."""

from __future__ import annotations

import csv
import io
import sys


def csv_rows(content: bytes | str | None) -> list[list[str]]:
    """The rows with any text, of a CSV in UTF-8 or Latin-1. A field may be as long as the file."""
    if isinstance(content, (bytes, bytearray)):
        try:
            content = bytes(content).decode("utf-8-sig")
        except UnicodeDecodeError:
            content = bytes(content).decode("latin-1")
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO((content or "").removeprefix("﻿"), newline=""))
    return [[x.strip() for x in row] for row in reader if any(x.strip() for x in row)]
