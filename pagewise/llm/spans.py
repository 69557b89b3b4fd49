"""Replacing spans of a text by their offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its ``fill``.

    ``spans`` is an array of ``struct<start,end,fill>`` sorted by start without
    overlaps; offsets count code points and the end is exclusive.  A null array
    leaves the text as it is.
    """
    n = F.size(spans)
    end_before = lambda i: F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])
    parts = F.transform(
        F.sequence(F.lit(0), n),
        lambda i: F.concat(
            F.when(i == 0, "").otherwise(F.get(spans, i - 1)["fill"]),
            F.substring(text, (end_before(i) + 1).cast("int"), (F.when(i == n, F.char_length(text)).otherwise(F.get(spans, i)["start"]) - end_before(i)).cast("int")),
        ),
    )
    return F.when(spans.isNull(), text).otherwise(F.array_join(parts, ""))
