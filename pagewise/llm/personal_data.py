"""Personal data in texts, found by fixed patterns and by weak supervision.

Mail and network addresses, card numbers and phone numbers that fit their
pattern always count.  Looser patterns propose more spans (secrets, national
numbers, names), and three labelers vote on every span: one looks at its
format, one at word lists, one at the words before it.  Expectation
maximisation over the counts of vote patterns estimates how often each labeler
is right, and the resulting probabilities are the training labels of a naive
Bayes classifier over span features, which decides on the proposed spans.

All of it is DataFrame and SQL work; the driver sees a few fitted numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.llm.saved import free_name, saved, with_row_ids
from pagewise.llm.spans import replace_spans

#: Kinds that the fixed patterns find, in the order in which equal starts are listed.
BASE = ("email", "ip", "card", "phone")
ADDED = ("secret", "number", "name")

#: Frequent given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "Anna Anne Antonio Barbara Carlos Carmen Charles Christine Claude Daniel David Elizabeth Emma Francisco Hans Heinrich Isabelle Jacques James "
    "Javier Jean Jennifer Jessica John José Joseph Juan Julia Karl Klaus Laura Linda Lucia Luis Manuel Maria Marie Martin Mary Michael Michel "
    "Miguel Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()

#: Words before a span that speak for personal data, and words that speak against it.
FOR = r"(?i)\b(e-?mail|mail|contact|write to|phone|tel|call|fax|mobile|card|visa|account|address|host|token|secret|password|key|ssn|name|mr|mrs|ms|dr|herr|frau|madame|monsieur|señora?)\b"
AGAINST = r"(?i)\b(version|order|page|isbn|issn|doi|commit|sha|build|total|price|figure|table|chapter|section)\b"

# Possessive parts and a start that no match could have passed keep the search linear in long runs of one character.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole run of digits with single separators, if it has 14 to 19 of them.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{20,}+",
    "number": r"(?<![A-Za-z0-9+.(-])\(?[0-9]{3}\)?[\x20.-][0-9]{2,3}[\x20.-][0-9]{4}(?![A-Za-z0-9.-])",
    "name": rf"\b(?=[A-Z])(?:{'|'.join(GIVEN_NAMES)})\x20\p{{Lu}}\p{{Ll}}++",
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(F.filter(each, lambda x: x.isNotNull()), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    """What a match must fulfil besides its pattern."""
    n = F.char_length(_digits(match))
    parts = F.forall(F.split(match, r"\."), lambda x: F.try_to_number(F.lpad(F.regexp_replace(x, "^0+(?=.)", ""), 4, "0"), F.lit("9999")) <= 255)
    short = F.forall(F.split(match, r"\."), lambda x: F.char_length(F.regexp_replace(x, "^0+(?=.)", "")) <= 3)
    return (
        F.when(kind == "ip", short & parts)
        .when(kind == "card", luhn(_digits(match)))
        .when(kind == "phone", n.between(10, 15))
        .otherwise(F.lit(True))
    )


def _matches(text: Column, kind: str) -> Column:
    """Matches of a pattern with the length and the end of the text before each; null if there are none."""
    pattern = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(F.char_length(g).alias("gap"), F.right(g, F.lit(40)).alias("before")))
    zipped = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), gaps, lambda m, g: F.struct(F.lit(kind).alias("kind"), m.alias("match"), g["gap"].alias("gap"), g["before"].alias("before"))
    )
    return F.when(text.rlike(pattern), F.filter(zipped, lambda x: x["match"].isNotNull()))


def candidate_spans(rows: DataFrame) -> DataFrame:
    """``row, kind, start, end, match, before`` of every valid match in ``rows`` (``row, found``)."""
    flat = rows.select("row", F.posexplode("found").alias("i", "m")).select("row", "i", "m.*")
    size = F.char_length("match")
    upto = Window.partitionBy("row", "kind").orderBy("i")
    placed = flat.withColumn("end", F.sum(F.col("gap").cast("long") + size).over(upto)).withColumn("start", F.col("end") - size)
    return placed.filter(_valid(F.col("kind"), F.col("match"))).select("row", "kind", "start", "end", "match", "before")


def with_votes(spans: DataFrame) -> DataFrame:
    """``spans`` with ``votes``: 1 for, -1 against, 0 for no opinion, of the format, list and context labelers."""
    kind, match = F.col("kind"), F.col("match")
    letters = F.size(F.array_distinct(F.split(match, "")))
    form = F.when(letters <= 4, -1).when(
        kind.isin(*BASE) | match.rlike(r"^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[A-Z0-9]{20})$|^(sk|pk|ghp|xox[a-z])_") | match.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), 1
    ).when(kind == "secret", -1).otherwise(0)
    listed = (
        F.when((kind == "name") | match.rlike(r"(?i)\.(com|org|net|edu|gov|de|fr|es|uk|eu|io)$"), 1)
        .when((kind == "card") & match.rlike("^[3-6]"), 1)
        .when((kind == "ip") & match.rlike(r"^(0|127|255)\."), -1)
        .otherwise(0)
    )
    context = F.when(F.col("before").rlike(AGAINST), -1).when(F.col("before").rlike(FOR), 1).otherwise(0)
    return spans.withColumn("votes", F.array(form, listed, context))


#: Twenty rounds over the vote patterns: how likely each is to be right, then how often each labeler was.
RELIABILITY_SQL = """
aggregate(sequence(1, 20), named_struct('prior', 0.5D, 'right', array(0.8D, 0.8D, 0.8D)), (s, round) ->
  transform(array(transform(patterns, p -> named_struct('n', p.n, 'votes', p.votes, 'p',
    transform(array(named_struct(
      'yes', aggregate(zip_with(p.votes, s.right, (v, r) -> CASE v WHEN 1 THEN r WHEN -1 THEN 1 - r ELSE 1D END), s.prior, (a, x) -> a * x),
      'no', aggregate(zip_with(p.votes, s.right, (v, r) -> CASE v WHEN 1 THEN 1 - r WHEN -1 THEN r ELSE 1D END), 1 - s.prior, (a, x) -> a * x)
    )), b -> b.yes / (b.yes + b.no))[0]))), q -> named_struct(
      'prior', least(0.95D, greatest(0.05D, aggregate(q, 0D, (a, x) -> a + x.n * x.p) / aggregate(q, 0D, (a, x) -> a + x.n))),
      'right', transform(sequence(0, 2), l -> least(0.95D, greatest(0.55D,
        aggregate(q, 8D, (a, x) -> a + x.n * CASE x.votes[l] WHEN 1 THEN x.p WHEN -1 THEN 1 - x.p ELSE 0D END)
        / aggregate(q, 10D, (a, x) -> a + x.n * abs(x.votes[l])))))))[0])
"""


def _features(kind: Column, match: Column, votes: Column) -> Column:
    """Names of a span's features, from a closed set of under a hundred."""
    digits = F.char_length(_digits(match)) * 4 / F.char_length(match)
    return F.array(
        F.concat(F.lit("kind "), kind),
        F.concat(F.lit("length "), F.least(F.floor(F.log2(F.char_length(match))), F.lit(8)).cast("string")),
        F.concat(F.lit("digits "), F.floor(digits).cast("string")),
        *[F.concat(F.lit(f"{name} "), votes[i].cast("string")) for i, name in enumerate(("format", "list", "context"))],
    )


def accepted_spans(rows: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of all base spans, and of the added ones that the classifier takes.

    Added spans that overlap a base span, or an added one before them, are left out.
    """
    spans = saved(with_votes(candidate_spans(rows)), "personal-spans")
    patterns = spans.groupBy("votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
    fitted = patterns.agg(F.array_sort(F.collect_list(F.struct("votes", "n"))).alias("patterns")).filter(F.size("patterns") > 0)
    fitted = fitted.select(F.expr(RELIABILITY_SQL).alias("s")).first()
    prior, right = (fitted["s"]["prior"], fitted["s"]["right"]) if fitted else (0.5, [0.8] * 3)
    odds = F.log(F.lit(prior / (1 - prior)))
    for i, r in enumerate(right):
        odds = odds + F.col("votes")[i] * F.log(F.lit(r / (1 - r)))
    chance = 1 / (1 + F.exp(-odds))
    named = spans.select(F.explode(_features(F.col("kind"), F.col("match"), F.col("votes"))).alias("feature"), chance.alias("p"))
    seen = named.groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    # Every span has each group of features once, so the sums over one group are those over all spans.
    yes, no = (sum(r[c] for r in seen if r["feature"].startswith("kind ")) for c in ("yes", "no"))
    score = F.log(F.lit((yes + 1) / (no + 1)))
    if seen:
        weights = F.create_map(*[x for r in seen for x in (F.lit(r["feature"]), F.log(F.lit((r["yes"] + 1) / (yes + 2) * (no + 2) / (r["no"] + 1))))])
        score = F.aggregate(_features(F.col("kind"), F.col("match"), F.col("votes")), score, lambda a, f: a + F.coalesce(weights[f], F.lit(0.0)))
    base = F.col("kind").isin(*BASE)
    taken = spans.filter(base | (score > 0)).select("row", "kind", "start", "end")
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind").rowsBetween(1, Window.unboundedFollowing)
    free = (F.coalesce(F.max("end").over(before), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(base, F.col("start"))).over(after), F.col("end")) >= F.col("end")
    )
    return taken.withColumn("free", free).filter(base | F.col("free")).select("row", "kind", "start", "end")


def _found(text: Column) -> Column:
    """All matches of a text; most texts have no digit or no @ and are not searched for what needs one."""
    text = F.coalesce(text, F.lit(""))
    some = lambda *kinds: F.flatten(F.array_compact(F.array(*[_matches(text, k) for k in kinds])))
    parts = [F.when(text.contains("@"), some("email")), F.when(text.rlike("[0-9]"), some("ip", "card", "phone", "secret", "number")), some("name")]
    return F.flatten(F.array_compact(F.array(*parts)))


def find_personal_data(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id, spans`` for each row: an array of ``struct<start,place,kind,end>``, sorted.

    Offsets count code points and the end is exclusive; ``place`` is the kind's
    place in its list.  The array is empty for texts without personal data,
    null and empty ones included.
    """
    rows = with_row_ids(docs.select(docs[id_column].alias("doc_id"), _found(docs[text_column]).alias("found")), "row", "personal-matches")
    place = F.array_position(F.array(*map(F.lit, BASE + ADDED)), F.col("kind"))
    per_row = accepted_spans(rows).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", place.alias("place"), "kind", "end"))).alias("spans"))
    return rows.select("doc_id", "row").join(per_row, "row", "left").select("doc_id", F.coalesce("spans", F.expr("array()")).alias("spans"))


def mask_personal_data(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with each span in the text replaced by its kind in angle brackets; all rows and columns stay.

    Overlapping spans become one, named for the first.
    """
    row, found, cuts = free_name(docs, "row_number_in_table"), free_name(docs, "matches_in_text"), free_name(docs, "spans_to_mask")
    kept = with_row_ids(docs.withColumn(found, _found(docs[text_column])), row, "personal-documents")
    spans = accepted_spans(kept.select(F.col(row).alias("row"), F.col(found).alias("found")))
    order = Window.partitionBy("row").orderBy("start", "end")
    past = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = spans.withColumn("new", (F.coalesce(past, F.lit(-1)) <= F.col("start")).cast("int")).withColumn("island", F.sum("new").over(order))
    merged = islands.groupBy("row", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "start").alias("kind"))
    fill = F.concat(F.lit("<"), F.col("kind"), F.lit(">"))
    per_row = saved(merged.groupBy(F.col("row").alias(row)).agg(F.array_sort(F.collect_list(F.struct("start", "end", fill.alias("fill")))).alias(cuts)), "personal-cuts")
    joined = kept.join(per_row, row, "left")
    return joined.select(*[replace_spans(joined[c], F.col(cuts)).alias(c) if c == text_column else joined[c] for c in docs.columns])
