"""Quality rules whose limits follow each language and source.

``text_measures`` counts words, symbols, repeats and shouting per text.  Fixed
base rules reject texts that are too short or repeat themselves.  All other
limits come from the data: quantile sketches of each measure, gathered per
language and source and merged across tasks, give the usual range, and only
values far outside of it are rejected.  A large source where all is well loses
nothing, however unusual its texts are elsewhere.  A small one says little about
what is usual, so rows of its language, or of all texts, count along with its own.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.saved import free_name, saved

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

#: Each measure with the least distance from the usual range that can be a fault.
MEASURES = {
    "symbols_per_word": ("n_symbols / nullif(n_words, 0)", 0.05),
    "capitals_per_char": ("n_capitals / nullif(word_chars, 0)", 0.05),
    "chars_per_word": ("word_chars / nullif(n_words, 0)", 3.0),
    "repeat_share": ("n_repeat_words / nullif(n_words, 0)", 0.3),
    "dup_lines_per_word": ("n_dup_lines / nullif(n_words, 0)", 0.1),
}

#: How many widths of the middle half a value may lie outside of it.
REACH = 6.0

#: How many rows of the language, or of all texts, count along with those of a source.
LENT_ROWS = 30

_POINTS = 20


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three that occurs twice or more."""
    windows = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    inside = bytearray(len(words))
    for i, w in enumerate(windows):
        j = first.setdefault(w, i)
        if i != j:
            inside[i : i + 3] = inside[j : j + 3] = b"\1\1\1"
    return sum(inside)


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    seen: set[bytes] = set()
    repeats = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line and not line.isspace():
            seen.add(line)
    return (
        len(words),
        len(text.translate(None, WHITE).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeats,
        repeated_words(words),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def text_measures(text: Column) -> Column:
    """A struct of ``COUNTS`` for a text column; all are zero for a null text.

    Words end at ASCII white space; ``n_dup_lines`` counts lines with a word
    that equal an earlier line.
    """

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def of(texts):
        import pandas as pd

        return pd.DataFrame([count_text(t) for t in texts], columns=list(COUNTS), dtype="int64")

    # Spark repeats a deterministic function below each filter that reads its result.
    return of.asNondeterministic()(text.cast("binary"))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than 50 words, or over half of the words inside repeated windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def usual_ranges(counted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``lang, source`` and ``low_*``/``high_*`` limits of each measure.

    ``counted`` has ``lang``, ``source`` and ``COUNTS``; texts without words do
    not count.  The quantile sketches merge before the shuffle, so a source
    with most of the rows costs no more than any other.  Each sketch gives a few
    evenly spaced values; those of a source are weighted by its rows and mixed
    with ``LENT_ROWS`` of its language, filled up from all texts.
    """
    shares = F.array(*[F.lit((i + 0.5) / _POINTS) for i in range(_POINTS)])
    sketches = counted.filter("n_words > 0").rollup("lang", "source").agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(F.expr(m), shares, accuracy).alias(name) for name, (m, _) in MEASURES.items()],
    )
    sketches = saved(sketches.withColumn("points", F.arrays_zip(*MEASURES)).select("lang", "source", "level", "n", "points"), "quality-sketches")
    own = sketches.filter("level = 0").select("lang", "source", "n", "points")
    language = sketches.filter("level = 1").select(F.col("lang").alias("of_lang"), F.least("n", F.lit(LENT_ROWS)).alias("lent"), F.col("points").alias("lang_points"))
    everything = sketches.filter("level = 3").select(F.col("points").alias("all_points"))
    levels = own.join(language, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(everything)
    weighted = lambda n, points: F.struct(n.cast("long").alias("n"), F.col(points).alias("points"))
    parts = F.array(weighted(F.col("n"), "points"), weighted(F.col("lent"), "lang_points"), weighted(LENT_ROWS - F.col("lent"), "all_points"))
    mixed = levels.select("lang", "source", F.explode(parts).alias("part")).select("lang", "source", "part.n", F.explode("part.points").alias("point"))
    sketches = mixed.groupBy("lang", "source").agg(
        *[F.percentile(F.col("point")[name], [0.25, 0.75], F.col("n")).alias(name) for name in MEASURES]
    )
    limits = []
    for name, (_, floor) in MEASURES.items():
        low, high = F.col(name)[0], F.col(name)[1]
        reach = F.greatest(REACH * (high - low), F.lit(floor))
        limits += [(low - reach).alias(f"low_{name}"), (high + reach).alias(f"high_{name}")]
    return sketches.select("lang", "source", *limits)


def judge(counted: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``, by ``ranges`` or by its own usual ranges.

    ``counted`` has ``lang``, ``source`` and ``COUNTS``; null languages and
    sources are groups of their own.
    """
    ranges = saved(usual_ranges(counted) if ranges is None else ranges, "quality-ranges")
    ranges = ranges.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *ranges.columns[2:])
    joined = counted.join(ranges, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    usual = F.lit(True)
    for name, (m, _) in MEASURES.items():
        usual = usual & F.coalesce(F.expr(m).between(F.col(f"low_{name}"), F.col(f"high_{name}")), F.lit(False))
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & usual).drop(*ranges.columns)


def count_documents(docs: DataFrame, text_column: str, lang_column: str, source_column: str, *keep: str) -> DataFrame:
    """``lang``, ``source``, ``COUNTS`` and the columns to ``keep``, written once so that texts are read once."""
    counted = docs.select(
        *[docs[c] for c in keep], docs[lang_column].alias("lang"), docs[source_column].alias("source"), text_measures(docs[text_column]).alias("m")
    )
    return saved(counted.select(*keep, "lang", "source", "m.*"), "quality-counts")


def keep_good(docs: DataFrame, text_column: str, lang_column: str, source_column: str) -> DataFrame:
    """The rows of ``docs`` that pass, with the same columns; repeated rows are judged one by one.

    Texts are measured once for the ranges and once for the verdicts, which
    takes less than a second copy of them all.
    """
    own = free_name(docs, "the_row")
    measured = docs.select(docs[lang_column].alias("lang"), docs[source_column].alias("source"), text_measures(docs[text_column]).alias("m"), F.struct(*[docs[c] for c in docs.columns]).alias(own))
    measured = measured.select("lang", "source", "m.*", own)
    return judge(measured, usual_ranges(measured.drop(own))).filter("kept").select(f"{own}.*")
