"""Parse captured search answers into hits (one row per listed good).

Each market declares its answer layout in the ``markets`` table:

* ``items``    - goods under ``$.items``: ``goods.goodsId``, ``goods.title``,
  ``goods.webUrl`` and ``priceFrom``;
* ``products`` - goods under ``$.data.products``: numeric ``id``, ``brand`` and
  ``name`` (title ``brand + " " + name``), ``salePriceU`` in minor units
  (divided by 100 toward zero) and a link built from the market's
  ``product_url_template``.

The body is parsed once per answer into a Variant, the layout's list is
picked with ``when`` and exploded once, so all markets go through a single
narrow projection with no shuffle.  Bad JSON, a missing list or a non-array
list give no rows; bad fields give typed defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pricewatch.functions import json as J
from pricewatch.functions.goods import major_units, product_title, product_url

LAYOUT_LISTS = {"items": "$.items", "products": "$.data.products"}


class Layout:
    """A custom answer layout: where the list of goods is, and how to read one.

    ``list_path`` is the JSON path of the array of goods; ``to_good`` maps the
    element (a Variant column) and the market's URL template to a dict of
    ``good_id``, ``title``, ``price_from`` and ``url`` columns, typically built
    with :mod:`pricewatch.functions.json` and :mod:`pricewatch.functions.goods`.
    """

    def __init__(self, list_path: str, to_good):
        self.list_path = list_path
        self.to_good = to_good


def with_layout(responses: DataFrame, markets: DataFrame, extra_layouts=()) -> DataFrame:
    """Attach each answer's layout and URL template (market names ignore case).

    The markets table has one row per marketplace, so it is broadcast.  An
    answer of a market without a known layout fails the job with a message
    naming the market.
    """
    m = markets.select(F.lower("market").alias("_market_key"), "layout", "product_url_template")
    joined = (responses.withColumn("_market_key", F.lower("market"))
              .join(F.broadcast(m), "_market_key", "left").drop("_market_key"))
    known = F.col("layout").isin(*LAYOUT_LISTS, *extra_layouts)
    # the check lives in the layout column itself, so no later filter on the
    # layout can skip it
    layout = F.when(known, F.col("layout")).otherwise(F.raise_error(
        F.concat(F.lit("no known answer layout for market "), F.col("market"))).cast("string"))
    return joined.withColumn("layout", layout)


def successful_responses(responses: DataFrame) -> DataFrame:
    """Answers with a 2xx status; error answers yield no goods."""
    return responses.filter(F.col("status").between(200, 299))


def layout_list(v: Column, layout: Column) -> Column:
    """The layout's list of goods in parsed document ``v`` (null if missing or not an array)."""
    out = None
    for name, path in LAYOUT_LISTS.items():
        out = (F.when(layout == name, J.array_at(v, path)) if out is None
               else out.when(layout == name, J.array_at(v, path)))
    return out


# Variant fields of each layout: (id, title part 1, title part 2, price, url).
ITEM_PATHS = ("$.goods.goodsId", "$.goods.title", None, "$.priceFrom", "$.goods.webUrl")
PRODUCT_PATHS = ("$.id", "$.brand", "$.name", "$.salePriceU", None)
_FIELDS = ("id", "t1", "t2", "p", "u")


def explode_goods(answers: DataFrame, keep=("market", "run_id", "request")) -> DataFrame:
    """One row per listed good of each answer (needs ``layout`` and ``product_url_template``).

    The fields are read in stages - the element's Variant fields, then each
    field's kind and text, then numbers as decimals - so every value is
    computed once per element however often the final rules refer to it.
    """
    keep = list(keep)
    carry = keep + ["layout", "product_url_template"]
    e, items = F.col("_e"), F.col("layout") == "items"
    # parse each document once, in a projection, before the generator
    docs = J.with_exact_numbers(answers.select(*carry, "body")).select(*carry, J.parse_document(F.col("body")).alias("_doc"))
    exploded = docs.select(*carry, F.explode(layout_list(F.col("_doc"), F.col("layout"))).alias("_e"))

    def pick(i):
        a, b = ITEM_PATHS[i], PRODUCT_PATHS[i]
        av = J.get(e, a) if a else F.lit(None).cast("variant")
        bv = J.get(e, b) if b else F.lit(None).cast("variant")
        return F.when(items, av).otherwise(bv).alias(f"_{_FIELDS[i]}")

    raw = exploded.select(*carry, *[pick(i) for i in range(len(_FIELDS))])
    typed = raw.select(*carry, *[x for f in _FIELDS for x in (
        J.kind(F.col(f"_{f}")).alias(f"_{f}_k"), J.text(F.col(f"_{f}")).alias(f"_{f}_s"))])
    numbers = typed.select("*", J.wide_decimal(F.col("_id_s")).alias("_id_d"),
                           J.wide_decimal(F.col("_p_s")).alias("_p_d"))

    def string(f):
        return J.string_from(F.col(f"_{f}_k"), F.col(f"_{f}_s"))

    product_id = F.coalesce(J.whole_from(F.col("_id_k"), F.col("_id_d"), J.INT64, "bigint",
                                         default=None).cast("string"), F.lit(""))
    staged = numbers.select(
        *carry,
        F.when(items, string("id")).otherwise(product_id).alias("good_id"),
        F.when(items, string("t1")).otherwise(product_title(string("t1"), string("t2"))).alias("title"),
        J.whole_from(F.col("_p_k"), F.col("_p_d")).alias("_price"),
        string("u").alias("_url"))
    return staged.select(
        *keep, "good_id", "title",
        # exploding keeps a later filter on the price from repeating all the stages
        F.explode(F.array(F.when(items, F.col("_price")).otherwise(major_units(F.col("_price"))))).alias("price_from"),
        F.when(items, F.col("_url")).otherwise(
            product_url(F.col("product_url_template"), F.col("good_id"))).alias("url"))


def explode_custom(answers: DataFrame, name: str, layout: Layout,
                   keep=("market", "run_id", "request")) -> DataFrame:
    """Hits of answers in a custom layout ``name``."""
    keep = list(keep)
    own = answers.filter(F.col("layout") == name).select(*keep, "product_url_template", "body")
    docs = J.with_exact_numbers(own).select(*keep, "product_url_template", J.parse_document(F.col("body")).alias("_doc"))
    rows = docs.select(*keep, "product_url_template",
                       F.explode(J.array_at(F.col("_doc"), layout.list_path)).alias("_e"))
    fields = layout.to_good(F.col("_e"), F.col("product_url_template"))
    return rows.select(*keep, *[fields[c].alias(c) for c in ("good_id", "title", "price_from", "url")])


def extract_goods(responses: DataFrame, markets: DataFrame, layouts=None, custom=None) -> DataFrame:
    """Hits of every successful answer, each parsed with its market's layout.

    ``layouts`` limits the built-in layouts used (``items``, ``products``);
    ``custom`` maps further layout names of the markets table to
    :class:`Layout` readers.
    """
    custom = dict(custom or {})
    answers = successful_responses(with_layout(responses, markets, tuple(custom)))
    builtin = answers.filter(F.col("layout").isin(*(layouts or LAYOUT_LISTS)))
    hits = explode_goods(builtin)
    for name, layout in custom.items():
        hits = hits.unionByName(explode_custom(answers, name, layout))
    return hits


def failure_reason(layout: Column, status: Column, body: Column) -> Column:
    """Why an answer yields no goods (the first reason that applies), null if it yields some."""
    def of(doc):
        goods = layout_list(doc, layout)
        return (F.when(doc.isNull(), F.lit("bad_json")).when(goods.isNull(), F.lit("no_list"))
                .when(F.size(goods) == 0, F.lit("empty_list")))
    # the lambda binds the parsed document, so it is parsed once
    return F.when(~status.between(200, 299), F.lit("http_status")).otherwise(
        F.transform(F.array(J.parse_document(body)), of)[0])


def response_errors(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Answers that yield no goods, with the first reason that applies."""
    reason = failure_reason(F.col("layout"), F.col("status"), F.col("body"))
    # exploding keeps the filter on the reason from repeating the parse
    return with_layout(responses, markets).select(
        "market", "run_id", "request", "status", "fetched_at",
        F.explode(F.filter(F.array(reason), lambda r: r.isNotNull())).alias("reason"))


def stale_searches(responses: DataFrame, markets: DataFrame, subscriptions: DataFrame, n: int = 3) -> DataFrame:
    """Subscriptions whose search failed in at least ``n`` of its latest answered runs in a row.

    A run fails if every answer to the search in it failed; runs without an answer are
    passed over.  ``reason`` is that of the last failed answer.
    """
    reason = failure_reason(F.col("layout"), F.col("status"), F.col("body"))
    answers = J.with_canonical_request(with_layout(responses, markets).select(
        "market", "run_id", "request", "fetched_at", F.explode(F.array(reason)).alias("reason")))
    last = F.min(F.struct((-F.unix_micros("fetched_at")).alias("_latest"), "reason"))["reason"]
    runs = answers.groupBy("market", "request", "run_id").agg(
        F.every(F.col("reason").isNotNull()).alias("failed"), last.alias("reason"))
    search = Window.partitionBy("market", "request")  # a row per run at most
    recovered = F.max(F.when(~F.col("failed"), F.col("run_id"))).over(search)
    streaks = (runs.withColumn("_ok", recovered).where("_ok is null or run_id > _ok")
               .groupBy("market", "request").agg(
                   F.count("*").alias("failed_runs"), F.min("run_id").alias("first_run"),
                   F.max("run_id").alias("last_run"), F.max_by("reason", "run_id").alias("reason"))
               .where(F.col("failed_runs") >= n))
    return (subscriptions.join(streaks, ["market", "request"])
            .select("market", "chat_id", "request", "failed_runs", "first_run", "last_run", "reason"))


SUCCESSFUL_RESPONSES_SQL = """
SELECT market, run_id, request, status, body, fetched_at FROM responses
WHERE status BETWEEN 200 AND 299
"""

RESPONSE_ERRORS_SQL = """
SELECT market, run_id, request, status, fetched_at, reason FROM (
  SELECT r.*, CASE
      WHEN NOT (r.status BETWEEN 200 AND 299) THEN 'http_status'
      WHEN r.body = '' OR NOT json_valid(r.body) THEN 'bad_json'
      WHEN coalesce(json_type(r.body, CASE m.layout WHEN 'items' THEN '$.items'
                                                    ELSE '$.data.products' END), '') <> 'ARRAY' THEN 'no_list'
      WHEN json_array_length(r.body, CASE m.layout WHEN 'items' THEN '$.items'
                                                   ELSE '$.data.products' END) = 0 THEN 'empty_list'
    END AS reason
  FROM responses r JOIN markets m ON lower(r.market) = lower(m.market)) t
WHERE reason IS NOT NULL
"""


# The typing rules stated again with DuckDB's JSON functions over tables
# ``responses`` and ``markets``, for tests.
EXTRACT_GOODS_SQL = r"""WITH ok AS (
  SELECT r.market, r.run_id, r.request, m.layout, m.product_url_template AS tpl, r.body
  FROM responses r JOIN markets m ON lower(r.market) = lower(m.market)
  WHERE r.status BETWEEN 200 AND 299 AND r.body <> '' AND json_valid(r.body)),
elems AS (
  SELECT market, run_id, request, layout, tpl,
         unnest(CAST(json_extract(body, CASE layout WHEN 'items' THEN '$.items' ELSE '$.data.products' END) AS JSON[])) AS e
  FROM ok
  WHERE json_type(body, CASE layout WHEN 'items' THEN '$.items' ELSE '$.data.products' END) = 'ARRAY'),
f AS (
  SELECT *,
    CASE WHEN json_type(e, '$.goods.goodsId') = 'VARCHAR' THEN json_extract_string(e, '$.goods.goodsId') ELSE '' END AS a_id,
    CASE WHEN json_type(e, '$.goods.title') = 'VARCHAR' THEN json_extract_string(e, '$.goods.title') ELSE '' END AS a_title,
    CASE WHEN json_type(e, '$.goods.webUrl') = 'VARCHAR' THEN json_extract_string(e, '$.goods.webUrl') ELSE '' END AS a_url,
    CASE WHEN json_type(e, '$.brand') = 'VARCHAR' THEN json_extract_string(e, '$.brand') ELSE '' END AS b_brand,
    CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') ELSE '' END AS b_name,
    CASE WHEN json_type(e, CASE layout WHEN 'items' THEN '$.priceFrom' ELSE '$.salePriceU' END)
              IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(trim(json_extract_string(e, CASE layout WHEN 'items' THEN '$.priceFrom' ELSE '$.salePriceU' END)) AS DECIMAL(38, 18)) END AS p_dec,
    CASE WHEN json_type(e, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(trim(json_extract_string(e, '$.id')) AS DECIMAL(38, 18)) END AS id_dec
  FROM elems),
g AS (
  SELECT *,
    CASE WHEN p_dec IS NOT NULL AND p_dec = floor(p_dec) AND p_dec BETWEEN -2147483648 AND 2147483647
         THEN CAST(p_dec AS INTEGER) ELSE 0 END AS price,
    CASE WHEN id_dec IS NOT NULL AND id_dec = floor(id_dec) AND id_dec BETWEEN -9223372036854775808 AND 9223372036854775807
         THEN CAST(CAST(id_dec AS BIGINT) AS VARCHAR) ELSE '' END AS b_id
  FROM f)
SELECT market, run_id, request,
  CASE layout WHEN 'items' THEN a_id ELSE b_id END AS good_id,
  CASE layout WHEN 'items' THEN a_title ELSE b_brand || ' ' || b_name END AS title,
  CASE layout WHEN 'items' THEN price ELSE CAST(trunc(price / 100) AS INTEGER) END AS price_from,
  CASE layout WHEN 'items' THEN a_url ELSE replace(tpl, '{id}', b_id) END AS url
FROM g
"""

EXTRACT_ITEMS_SQL = f"""
SELECT g.* FROM ({EXTRACT_GOODS_SQL}) g JOIN markets m ON lower(g.market) = lower(m.market)
WHERE m.layout = 'items'
"""

EXTRACT_PRODUCTS_SQL = f"""
SELECT g.* FROM ({EXTRACT_GOODS_SQL}) g JOIN markets m ON lower(g.market) = lower(m.market)
WHERE m.layout = 'products'
"""
