"""Parse model replies into typed structs with Spark's JSON reader.

A reply is meant to be one JSON object.  ``from_json`` in permissive mode is
exactly the reading the page table needs: leading white space and single
quotes are accepted, text after a complete object is ignored, non-string
values come back as compact JSON text, and anything that is not an object
from its first non-blank character sets the corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.schemas import ENTITY

CORRUPT_FIELD = "_corrupt_record"

# The fixed request text put before each page's text; it asks for the page's
# main person as a JSON object with the keys firstname and lastname.
INSTRUCTION = (
    "Who is the main person this page is about? Answer with only a JSON object "
    'of the form {"firstname": "...", "lastname": "..."}, using null for a part '
    "that the page does not give.\n\nPage text:\n"
)


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def parse_json_object(reply: Column, schema: T.StructType) -> Column:
    """``struct<fields: struct<schema>, corrupt: boolean>`` for a reply column.

    ``fields`` is null for a null, empty or blank reply (with ``corrupt``
    false); a reply that is not an object gives all-null fields and
    ``corrupt`` true.  A value that cannot take its field's type makes that
    field null and sets ``corrupt``.
    """
    options = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(reply, _with_corrupt(schema), options)
    fields = F.when(parsed.isNull(), F.lit(None).cast(schema)).otherwise(
        F.struct(*[parsed[f.name].alias(f.name) for f in schema.fields])
    )
    corrupt = F.coalesce(parsed[CORRUPT_FIELD].isNotNull(), F.lit(False))
    return F.struct(fields.alias("fields"), corrupt.alias("corrupt"))


def parse_reply(reply: Column) -> Column:
    """``struct<extract: ENTITY, corrupt: boolean>`` for a model reply."""
    p = parse_json_object(reply, ENTITY)
    return F.struct(p["fields"].alias("extract"), p["corrupt"].alias("corrupt"))


def braced_span(reply: Column) -> Column:
    """The text from the first '{' through the last '}', when a '{' precedes a '}'.

    Otherwise the reply itself.  Used for lenient parsing of fenced or
    prose-wrapped replies.
    """
    first_open = F.instr(reply, "{")
    last_close = F.length(reply) - F.instr(F.reverse(reply), "}") + F.lit(1)
    has_span = (first_open > 0) & (F.instr(reply, "}") > 0) & (last_close > first_open)
    return F.when(has_span, F.substring(reply, first_open, last_close - first_open + F.lit(1))).otherwise(reply)


def parse_reply_lenient(reply: Column) -> Column:
    """As :func:`parse_reply`, after cutting the reply to its braced span."""
    return parse_reply(braced_span(reply))


def build_prompt(content: Column, instruction: str = INSTRUCTION) -> Column:
    """The request text: the instruction followed directly by the page text.

    ``concat`` keeps a null page text null, so no request is made for it.
    """
    return F.concat(F.lit(instruction), content)
