"""A trained extractor of each page's main person, so that pages need no paid model call.

Candidates are runs of capitalised words.  What a page's mentions of one name
have around them (the words before and after, a comma, capitals, being first)
and how often the name occurs are the features of a logistic regression, which
learns from pages that the language model has answered.  The candidate with the
highest probability is the page's person.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.text import is_blank, search_key
from pagewise.session import cut_lineage

# A capitalised word, with a particle before it if there is one.
_WORD = r"(?:(?:van|von|de|der|den|ten|la|le|di)[ \t]+|al-|d['’])?\p{Lu}[\p{L}\p{M}\p{N}'’\-]*"
# The word before a name, two to four words of the name, the word after it.
MENTION = rf"((?:\S{{1,24}}+\s+)?[(\"]?)(?<![\p{{L}}\p{{N}}])({_WORD}(?:,?[ \t]+{_WORD}){{1,3}})(?=\W{{0,3}}(\w{{0,24}}))"
PAGE = ["path", "page_number"]
FEATURES = 1 << 14


def name_words(name: Column) -> Column:
    """The words of a name without case, accents and order, as one string."""
    return F.array_join(F.array_sort(F.split(search_key(name), " ")), " ")


def candidates(pages: DataFrame) -> DataFrame:
    """``path, page_number, words, name, tokens, mentions, share``: each name on a page with what surrounds it.

    ``name`` is its most frequent spelling there.  Words cut at the end of a
    line are joined first.  Pages without a name give no row.
    """
    text = F.regexp_replace(F.regexp_replace("content", r"\r", ""), r"(?<=\p{L})-\n(?=\p{Ll})", "")
    found = pages.filter(F.col("content").isNotNull()).select(*PAGE, text.alias("text"))
    part = lambda i: F.regexp_extract_all("text", F.lit(MENTION), F.lit(i))
    found = found.select(*PAGE, F.posexplode(F.arrays_zip(part(1).alias("before"), part(2).alias("name"), part(3).alias("after"))).alias("at", "m"))
    plain = lambda c: F.regexp_replace(F.lower(F.trim(c)), r"\p{N}+", "0")
    marks = F.array_compact(
        F.array(
            F.concat(F.lit("before "), plain(F.col("m.before"))),
            F.concat(F.lit("after "), plain(F.col("m.after"))),
            F.when(F.col("at") == 0, "first"),
            F.when(F.col("m.name").contains(","), "comma"),
            F.when(F.upper("m.name") == F.col("m.name"), "capitals"),
            F.concat(F.lit("length "), F.size(F.split("m.name", r"\s+")).cast("string")),
        )
    )
    mentions = found.select(*PAGE, "at", F.col("m.name").alias("name"), marks.alias("marks")).withColumn("words", F.regexp_replace(name_words("name"), ",", ""))
    # Numbers of spellings first, so that only one row per spelling meets the others.
    spelt = mentions.groupBy(*PAGE, "words", "name").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("at"), F.array_distinct(F.flatten(F.collect_set("marks"))).alias("marks"))
    names = spelt.groupBy(*PAGE, "words").agg(
        F.max_by("name", F.struct("n", -F.col("at"), "name")).alias("name"), F.array_distinct(F.flatten(F.collect_list("marks"))).alias("tokens"), F.sum("n").alias("n")
    )
    on_page = F.sum("n").over(Window.partitionBy(*PAGE))
    return names.select(*PAGE, "words", "name", "tokens", F.log1p("n").alias("mentions"), (F.col("n") / on_page).alias("share"))


def held_out(path: Column) -> Column:
    """A quarter of all files, by the digest of their path."""
    return F.substring(F.sha2(path.cast("binary"), 256), 1, 1).isin("0", "1", "2", "3")


def labelled(pages: DataFrame) -> DataFrame:
    """``path, page_number, truth`` of pages with text for which the language model named a person."""
    first, last = F.col("extract.firstname"), F.col("extract.lastname")
    known = pages.filter(~is_blank(F.col("content")) & ~is_blank(first) & ~is_blank(last))
    return known.select(*PAGE, name_words(F.concat_ws(" ", first, last)).alias("truth"))


def train(named: DataFrame, truth: DataFrame) -> PipelineModel | None:
    """Fit the ranking of ``candidates`` to pages with a ``truth``; None without right and wrong ones."""
    rows = named.join(truth, PAGE).withColumn("label", (F.col("words") == F.col("truth")).cast("double"))
    if rows.select("label").distinct().count() < 2:
        return None
    stages = [
        HashingTF(inputCol="tokens", outputCol="context", numFeatures=FEATURES, binary=True),
        VectorAssembler(inputCols=["context", "mentions", "share"], outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(rows.select("tokens", "mentions", "share", "label"))


def predict(pages: DataFrame, named: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``path, page_number, firstname, lastname, p`` for every page; null names and 0 where no name is found.

    A comma means that the last name comes first.  Without a model, a name's
    share of the names on its page decides.
    """
    p = F.col("share") if model is None else vector_to_array("probability")[1]
    scored = (named if model is None else model.transform(named)).select(*PAGE, "name", "words", p.alias("p"))
    best = scored.groupBy(*PAGE).agg(F.max(F.struct("p", "words", "name")).alias("b"))
    split = r"^(\S+)\s+(.*)$"
    # After a comma the first name is what follows it, before one it is the first word.
    first = F.when(F.col("b.name").contains(","), F.trim(F.regexp_extract("b.name", r",\s*(.*)$", 1))).otherwise(F.regexp_extract("b.name", split, 1))
    last = F.when(F.col("b.name").contains(","), F.trim(F.substring_index("b.name", ",", 1))).otherwise(F.regexp_extract("b.name", split, 2))
    told = best.select(*PAGE, first.alias("firstname"), last.alias("lastname"), F.col("b.p").alias("p"))
    return pages.select(*PAGE).join(told, PAGE, "left").withColumn("p", F.coalesce("p", F.lit(0.0)))


def report(told: DataFrame, truth: DataFrame) -> DataFrame:
    """``pages, right_share``: how many pages with a ``truth`` there are, and for which part it was found."""
    right = name_words(F.regexp_replace(F.concat_ws(" ", "firstname", "lastname"), ",", "")) == F.col("truth")
    joined = truth.join(told, PAGE)
    return joined.agg(F.count(F.lit(1)).alias("pages"), F.avg(F.coalesce(right, F.lit(False)).cast("double")).alias("right_share"))
