"""Words in scripts that write no blanks between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.  Ranges are several times as fast as names of scripts.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
#: Any character from the first of these scripts on; most texts have none and are left alone after this test.
BEYOND = r"[^\u0000-\u0DFF]"


def spaced(text: Column) -> Column:
    """``text`` with blanks around every character of such a script, so that each is a word; other texts stay as they are."""
    some = (F.octet_length(text) > F.char_length(text)) & text.rlike(BEYOND)
    return F.when(some, F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
