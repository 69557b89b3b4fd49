"""Finding names and words in pages, ignoring case, accents and line breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.functions.text import TERM, _search_key, mention_starts, mentions, search_key
from pagewise.operators.pages import PAGE_KEY
from pagewise.session import cut_lineage


def search_pages(current: DataFrame, query: str) -> DataFrame:
    """``path, page_number, occurrences``: non-overlapping matches of the folded query in folded text.

    The query is folded once on the driver (it is one short string); page
    texts are folded on the executors.  Occurrences are counted by removing
    the needle and dividing the length lost by its length, which counts
    non-overlapping matches from the left.
    """
    needle = _search_key(query) or ""
    if needle == "":
        return current.filter(F.lit(False)).select("path", "page_number", F.lit(0).cast("long").alias("occurrences"))
    hay = search_key(F.col("content"))
    lost = F.char_length("hay") - F.char_length(F.replace(F.col("hay"), F.lit(needle), F.lit("")))
    return (
        current.filter(F.col("content").isNotNull())
        .select("path", "page_number", hay.alias("hay"))
        .filter(F.instr(F.col("hay"), needle) > 0)
        .select("path", "page_number", (lost / F.lit(len(needle))).cast("long").alias("occurrences"))
    )


def ground_extracts(pages: DataFrame) -> DataFrame:
    """``path, page_number, firstname_found, lastname_found`` of each page with a name from the model.

    A part is found if the page's text has it as whole words; null if the model
    gave no such part.
    """
    text = search_key(F.coalesce("content", F.lit("")))
    first, last = search_key(F.col("extract.firstname")), search_key(F.col("extract.lastname"))
    named = pages.filter(F.col("extract").isNotNull()).select(*PAGE_KEY, text.alias("text"), first.alias("first"), last.alias("last"))
    return named.filter((F.coalesce("first", F.lit("")) != "") | (F.coalesce("last", F.lit("")) != "")).select(
        *PAGE_KEY, mentions("text", "first").alias("firstname_found"), mentions("text", "last").alias("lastname_found")
    )


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM), F.lit(0))


def term_index(current: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """``term, path, page_number, occurrences, weight``: the BM25 weight of each term in each page.

    The sum of a page's weights over the terms of a query is its rank.
    """
    pages = cut_lineage(current.select(*PAGE_KEY, _terms(search_key(F.coalesce("content", F.lit("")))).alias("terms")))
    total, mean = pages.agg(F.count(F.lit(1)), F.avg(F.size("terms"))).first()
    counted = (
        pages.select(*PAGE_KEY, F.size("terms").alias("len"), F.explode("terms").alias("term"))
        .groupBy(*PAGE_KEY, "len", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    counted = cut_lineage(counted)
    spread = counted.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    idf = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    tf = F.col("occurrences")
    weight = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * F.col("len") / F.lit(mean)))
    return counted.join(spread, "term").select("term", *PAGE_KEY, "occurrences", weight.alias("weight"))


def _phrase_key(phrase: Column) -> Column:
    """What every text with ``phrase`` as whole words has among its ``_text_keys``.

    The runs of letters and digits in a phrase are whole runs of such a text
    too: the first two make the key, or the only one, or the first character if
    there is none.
    """
    terms = _terms(phrase)
    return F.when(F.size(terms) > 0, F.concat_ws(" ", F.slice(terms, 1, 2))).otherwise(F.left(phrase, F.lit(1)))


def _text_keys(text: Column) -> Column:
    terms = _terms(text)
    pairs = F.zip_with(terms, F.slice(terms, F.lit(2), F.greatest(F.size(terms), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    others = F.regexp_extract_all(text, F.lit(r"[^\p{L}\p{Nd}\s]"), F.lit(0))
    return F.array_distinct(F.array_compact(F.concat(terms, pairs, others)))


def person_phrases(people: DataFrame) -> DataFrame:
    """``person_id, phrase``: 'first last', 'last, first' and the aliases of each person, in search form."""
    parts = people.select("person_id", search_key("first_name").alias("f"), search_key("last_name").alias("l")).filter("f <> '' AND l <> ''")
    both = F.array(F.concat_ws(" ", "f", "l"), F.concat_ws(", ", "l", "f"))
    aliases = people.select("person_id", F.explode("aliases").alias("alias")).select("person_id", search_key("alias").alias("phrase"))
    return parts.select("person_id", F.explode(both).alias("phrase")).unionByName(aliases).filter("phrase <> ''").distinct()


def person_mentions(current: DataFrame, people: DataFrame) -> DataFrame:
    """``person_id, path, page_number, mentions``: at how many places each page names each person.

    Names meet texts on the words they start with, so only pages with these
    words are searched, each once for all of its names.
    """
    phrases = cut_lineage(person_phrases(people))
    texts = cut_lineage(current.filter(F.col("content").isNotNull()).select(*PAGE_KEY, search_key("content").alias("text")))
    keyed = phrases.select("phrase").distinct().withColumn("key", _phrase_key(F.col("phrase")))
    near = texts.select(*PAGE_KEY, F.explode(_text_keys(F.col("text"))).alias("key")).join(keyed, "key")
    per_page = near.groupBy(*PAGE_KEY).agg(F.collect_set("phrase").alias("phrases"))
    places = texts.join(per_page, PAGE_KEY).select(*PAGE_KEY, "phrases", mention_starts("text", "phrases").alias("starts"))
    found = places.select(*PAGE_KEY, F.explode(F.arrays_zip("phrases", "starts")).alias("m")).select(
        *PAGE_KEY, F.col("m.phrases").alias("phrase"), F.explode("m.starts").alias("start")
    )
    return found.join(phrases, "phrase").groupBy("person_id", *PAGE_KEY).agg(F.count_distinct("start").alias("mentions"))
