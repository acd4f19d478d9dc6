"""Split raw text into records, whether messages are newline-delimited or concatenated."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.names import RECORD_MARKER


def pieces(text: Column, marker: str = RECORD_MARKER) -> Column:
    """Split text into records on CR, on LF and before each marker, dropping blank records."""
    delimited = F.regexp_replace(text, re.escape(marker), "\n$0")
    lines = F.flatten(
        F.transform(F.split(delimited, "\r"), lambda part: F.split(part, "\n"))
    )
    return F.filter(lines, lambda line: line.rlike(r"[^ \t]"))
