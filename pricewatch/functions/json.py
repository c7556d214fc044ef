"""JSON column expressions over Spark's Variant type.

Answers are parsed once with ``try_parse_json`` (bad JSON gives null, so no
row can fail a job) and fields are read with typed, defaulting getters:

* :func:`string_or` - the value only if it is a JSON string, else a default;
* :func:`whole_number_or` - a JSON number with no fraction (``100``,
  ``100.0``, ``1e2``) or a string holding one (blanks around it allowed),
  within a signed range; anything else (fractions, overflow, booleans, null,
  objects, missing) gives the default.

Duplicate keys resolve to the last value; :func:`pricewatch.session.configure`
sets ``spark.sql.variant.allowDuplicateKeys`` for that.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from pricewatch.functions import json_text

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)
# Wide enough for every 64-bit integer, with room to see a fraction.
_WIDE_DECIMAL = T.DecimalType(38, 18)


def parse(text: Column) -> Column:
    return F.try_parse_json(text)


_JSON_BLANKS = " \t\n\r"
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Beyond the digits of the decimal type.  With a negative exponent this is decided by the
# number of places; only texts in quotes come with one (see ``with_exact_numbers``).
_LONG_FRACTION = r"\.[0-9]{18}[0-9]*[1-9]|\.[0-9]{10,}[eE]-|[eE]-0*[1-9][0-9]"
_EXPONENT_IN_DOCUMENT = r"[:\[,][ \t\n\r]*-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]"


# Closes the array that a document is parsed in; no document holds this text.
_END = "end of document 7f1c0b9e52d84a63"


def parse_document(text: Column) -> Column:
    """Parse a whole document; anything but exactly one JSON value gives null.

    Spark's parser stops after the first complete value.  The text is therefore
    parsed as the first of two elements of an array, and the second must be the
    end mark.  The lambda binds the parsed array, so each text is parsed once.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.transform(F.array(pair), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant")))[0]


def _plain_numbers_batch(texts: pd.Series) -> pd.Series:
    return texts.map(json_text.plain_numbers)


def with_exact_numbers(df: DataFrame, column: str = "body") -> DataFrame:
    """``df`` with numbers written out where a document has some with an exponent.

    Variant reads those as floating point, which can turn a fraction into a whole number.
    Only documents that hold such a number pass through Python.
    """
    found = F.coalesce(F.col(column).rlike(_EXPONENT_IN_DOCUMENT), F.lit(False))
    exact = F.pandas_udf(_plain_numbers_batch, T.StringType())
    return df.where(~found).unionByName(df.where(found).withColumn(column, exact(column)))


def get(v: Column, path: str) -> Column:
    """The Variant at ``path``, SQL null when missing or not reachable."""
    return F.try_variant_get(v, path, "variant")


def string_or(v: Column, default: str = "") -> Column:
    """The text of a JSON string value, else ``default``."""
    return (F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.lit(default)))


def whole_number_or(v: Column, bounds=INT32, out_type: str = "int", default: int = 0) -> Column:
    """A whole number (number or numeric string) within ``bounds``, else ``default``."""
    kind = F.schema_of_variant(v)
    numeric_or_text = (kind.isin("STRING", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                       | kind.startswith("DECIMAL"))
    d = wide_decimal(F.try_variant_get(v, "$", "string"))
    ok = numeric_or_text & d.isNotNull() & (d == F.floor(d)) & d.between(bounds[0], bounds[1])
    return F.when(ok, d.cast(out_type)).otherwise(F.lit(default).cast(out_type))


# Staged forms of the two readers, for projections that first compute a
# value's kind (``schema_of_variant``), text and decimal once, then decide.

def kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def wide_decimal(text_col: Column) -> Column:
    """The value of a text that is a JSON number, blanks around it allowed; else null.

    Numbers whose fraction may have more digits than the type holds give null, too.
    """
    number = F.btrim(text_col, F.lit(_JSON_BLANKS))
    return F.when(number.rlike(_JSON_NUMBER) & ~number.rlike(_LONG_FRACTION), number.try_cast(_WIDE_DECIMAL))


def string_from(kind_col: Column, text_col: Column, default: str = "") -> Column:
    return F.when(kind_col == "STRING", text_col).otherwise(F.lit(default))


def whole_from(kind_col: Column, dec: Column, bounds=INT32, out_type: str = "int", default=0) -> Column:
    numeric_or_text = (kind_col.isin("STRING", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                       | kind_col.startswith("DECIMAL"))
    ok = numeric_or_text & dec.isNotNull() & (dec == F.floor(dec)) & dec.between(bounds[0], bounds[1])
    return F.when(ok, dec.cast(out_type)).otherwise(F.lit(default).cast(out_type))


def array_at(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; null if missing or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


# -- canonical request text ------------------------------------------------

# Texts whose canonical form Spark's Variant cannot give exactly: numbers with
# a fraction, exponent, sign of zero or more digits than a decimal holds, escaped
# characters (Spark writes \u001F where \u001f is wanted), and characters above
# U+FFFF (Variant sorts keys by UTF-16 unit).
_NEEDS_EXACT = r"[0-9][.eE]|-0|[0-9]{19,}|\\[bfu]|[\x{10000}-\x{10FFFF}]"


def _canonical_exact_batch(texts: pd.Series) -> pd.Series:
    return texts.map(json_text.canonical_request, na_action="ignore")


# Marked nondeterministic only so the optimizer evaluates it once per row
# instead of copying it into every expression that reads its result.
_canonical_exact = F.pandas_udf(_canonical_exact_batch, T.StringType()).asNondeterministic()


def needs_exact(text: Column) -> Column:
    """True for requests whose canonical form needs the exact Python helper."""
    opens = F.btrim(text, F.lit(_JSON_BLANKS)).rlike(r"^[\[{]")
    return F.coalesce(opens & text.rlike(_NEEDS_EXACT), F.lit(False))


def canonical_plain(text: Column) -> Column:
    """Canonical form of requests that do not need the exact helper (Variant keeps keys sorted)."""
    opens = F.btrim(text, F.lit(_JSON_BLANKS)).rlike(r"^[\[{]")
    return F.when(opens, F.coalesce(F.to_json(parse_document(text)), text)).otherwise(text)


def canonical_request(text: Column) -> Column:
    """Compact JSON with sorted keys for object/array requests; other text unchanged.

    Every row passes the Python step, most with a null.  For rows with wide columns
    use :func:`with_canonical_request`.
    """
    return F.coalesce(_canonical_exact(F.when(needs_exact(text), text)), canonical_plain(text))


def with_canonical_request(df: DataFrame, column: str = "request") -> DataFrame:
    """``df`` with canonical requests; only rows that need the exact helper pass through Python."""
    text = F.col(column)
    plain = df.where(~needs_exact(text)).withColumn(column, canonical_plain(text))
    return plain.unionByName(df.where(needs_exact(text)).withColumn(column, _canonical_exact(text)))


# -- saved-search files ----------------------------------------------------

REQUEST_FILE_FACTS = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("is_object", T.BooleanType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("chat_json", T.StringType()),
    T.StructField("chat_at_top", T.BooleanType()),
    T.StructField("chat_id", T.StringType()),
    T.StructField("has_body", T.BooleanType()),
    T.StructField("request", T.StringType()),
])


def _request_file_facts_batch(texts: pd.Series) -> pd.DataFrame:
    rows = [json_text.describe_request_file(t) for t in texts]
    return pd.DataFrame(rows, columns=[f.name for f in REQUEST_FILE_FACTS.fields])


# Strict-JSON facts of each saved-search file (see ``describe_request_file``).
# Saved searches are few (one small file per subscription), and their rules
# need a strict parser and document-order key search, so they are read by the
# Python helper in Arrow batches; evaluated once per file (see above).
request_file_facts = F.pandas_udf(_request_file_facts_batch, REQUEST_FILE_FACTS).asNondeterministic()


FOUND_KEY = T.StructType([T.StructField("value_json", T.StringType()),
                          T.StructField("at_top", T.BooleanType())])


def find_json_key(text: Column, name: str) -> Column:
    """The value of key ``name`` in a JSON text, wherever it sits.

    A top-level key wins (the last, if repeated); else the first key met in
    document order at any depth.  Returns (value_json, at_top), the value in
    canonical JSON form; null when the text is not one JSON value or has no
    such key.  Document order is lost in Spark's Variant (object keys are kept
    sorted), so this runs the strict Python helper in Arrow batches.
    """
    def batch(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            found = None
            if t is not None:
                try:
                    value, at_top = json_text.find_key(json_text.loads(t), name)
                    if value is not json_text._MISSING:
                        found = (json_text.canonical(value), at_top)
                except (ValueError, RecursionError):
                    pass
            out.append(found or (None, None))
        return pd.DataFrame(out, columns=["value_json", "at_top"])

    return F.pandas_udf(batch, FOUND_KEY).asNondeterministic()(text)
