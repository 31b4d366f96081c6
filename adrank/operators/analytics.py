"""Questions about recommendation lists, answered for all advertisers at once.

The operators take a *lists* frame with columns
``date DATE, advertiser_id, product_id, modelo, pos BIGINT``, where ``pos``
orders a list (the export's row index, or a computed rank). Lists exported by
another system are turned into that shape by :func:`published_lists`; lists
scored here by :func:`ranked_lists`. Ids are compared exactly as text.

A single list is bounded (at most k products plus stored copies), and so is a
history of one advertiser and model (one list per day). Operators that build
arrays or maps gather at most one such unit per group; everything else is a
distributed aggregate or join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.dates import as_date, day_text, iso_day
from adrank.functions.lists import ordered_array, ordered_join, split_products
from adrank.operators.scoring import LISTS_CTE

M1, M2 = schemas.CTR_MODEL, schemas.VIEWS_MODEL
DEFAULT_HISTORY_DAYS = 7


def published_lists(published_recs: DataFrame) -> DataFrame:
    """Exported lists (row_index order) in the lists shape."""
    return published_recs.select(
        iso_day("date").alias("date"), "advertiser_id", "product_id", "modelo", F.col("row_index").alias("pos")
    )


def ranked_lists(recommendations: DataFrame) -> DataFrame:
    """Scored lists (rank order) in the lists shape."""
    return recommendations.select("date", "advertiser_id", "product_id", "modelo", F.col("rank").alias("pos"))


def recommendation_lists(lists: DataFrame) -> DataFrame:
    """Every list as one comma-joined text in list order, with its row count."""
    return lists.groupBy("date", "advertiser_id", "modelo").agg(
        ordered_join("product_id", "pos").alias("products"), F.count(F.lit(1)).alias("n_products")
    )


def recommendation_lookup(published_recs: DataFrame, advertiser_id: str, day: str, modelo: str) -> DataFrame:
    """One list, looked up by exact advertiser, day text and model.

    Always one row; ``products`` is NULL when nothing matches. The parameters
    are bound as literal values (pushed down to the scan), never as SQL text.
    """
    rows = published_recs.where(
        (F.col("advertiser_id") == F.lit(advertiser_id))
        & (F.col("date") == F.lit(day))
        & (F.col("modelo") == F.lit(modelo))
    )
    found = rows.agg(F.when(F.count(F.lit(1)) > 0, ordered_join("product_id", "row_index")).alias("products"))
    return found.select(
        F.lit(advertiser_id).cast("string").alias("advertiser_id"),
        F.lit(day).cast("string").alias("date"),
        F.lit(modelo).cast("string").alias("modelo"),
        "products",
    )


def advertiser_stats(lists: DataFrame) -> DataFrame:
    """One row: the sorted distinct advertisers with any list, and their number.

    Advertisers are de-duplicated by a distributed aggregate first, so only
    the distinct ids (not the list rows) meet in the final single row.
    """
    ids = lists.select("advertiser_id").distinct()
    return ids.agg(
        F.array_sort(F.collect_list("advertiser_id")).alias("advertiser_ids"),
        F.count(F.lit(1)).alias("n_advertisers"),
    )


def _model_pairs(lists: DataFrame) -> DataFrame:
    # Both models of one (date, advertiser) meet in one partition, so the
    # per-product window and the per-list aggregate need no further shuffle.
    return lists.where(F.col("modelo").isin(M1, M2)).repartition("date", "advertiser_id")


def model_overlap(lists: DataFrame) -> DataFrame:
    """Per day and advertiser, the modelo_1 products also in modelo_2, in modelo_1 order."""
    in_m2 = F.max((F.col("modelo") == M2).cast("int")).over(Window.partitionBy("date", "advertiser_id", "product_id"))
    flagged = _model_pairs(lists).withColumn("in_m2", in_m2)
    shared = flagged.where((F.col("modelo") == M1) & (F.col("in_m2") == 1))
    return shared.groupBy("date", "advertiser_id").agg(ordered_join("product_id", "pos").alias("products"))


def model_overlap_lookup(published_recs: DataFrame, advertiser_id: str, day: str) -> DataFrame:
    """The overlap of one advertiser and day text; one row, NULL when empty."""
    rows = published_recs.where((F.col("advertiser_id") == F.lit(advertiser_id)) & (F.col("date") == F.lit(day)))
    m2_products = rows.where(F.col("modelo") == M2).select("product_id")
    shared = rows.where(F.col("modelo") == M1).join(m2_products, "product_id", "left_semi")
    found = shared.agg(
        F.when(F.count(F.lit(1)) > 0, ordered_join("product_id", "row_index")).alias("products")
    )
    return found.select(
        F.lit(advertiser_id).cast("string").alias("advertiser_id"),
        F.lit(day).cast("string").alias("date"),
        "products",
    )


def model_overlap_sorted(lists: DataFrame) -> DataFrame:
    """Per day and advertiser, the sorted products listed exactly once by each model.

    A product qualifies only if its rows' sorted model labels are exactly
    modelo_1, modelo_2: a stored copy or a row of any other model disqualifies it.
    """
    per_product = (
        lists.repartition("date", "advertiser_id")
        .groupBy("date", "advertiser_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("modelo") == M1).alias("n1"),
            F.count_if(F.col("modelo") == M2).alias("n2"),
        )
    )
    qualifying = per_product.where((F.col("n") == 2) & (F.col("n1") == 1) & (F.col("n2") == 1))
    return qualifying.groupBy("date", "advertiser_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("products")
    )


def history(lists: DataFrame, day: _dt.date | str, days_back: int = DEFAULT_HISTORY_DAYS) -> DataFrame:
    """Per advertiser and model, a map from each day of ``day - days_back`` .. ``day``
    (as yyyy-MM-dd) to that day's products in list order. Empty days are absent."""
    day = as_date(day)
    kept = lists.where(F.col("date").between(F.lit(day - _dt.timedelta(days=days_back)), F.lit(day)))
    per_day = (
        kept.repartition("advertiser_id", "modelo")
        .groupBy("advertiser_id", "modelo", "date")
        .agg(ordered_array("product_id", "pos").alias("products"))
    )
    entries = F.array_sort(F.collect_list(F.struct(day_text("date").alias("k"), F.col("products").alias("v"))))
    return per_day.groupBy("advertiser_id", "modelo").agg(F.map_from_entries(entries).alias("results"))


def new_products(lists: DataFrame, modelo: str, day: _dt.date | str) -> DataFrame:
    """Per advertiser, the model's products of ``day`` that no list at all had the day before.

    A product recommended the previous day to any advertiser, under any model,
    is not new. Advertisers with nothing new are omitted; with no lists the
    day before, every product is new.
    """
    day = as_date(day)
    current = lists.where((F.col("modelo") == modelo) & (F.col("date") == F.lit(day))).select(
        "advertiser_id", "product_id"
    )
    before = lists.where(F.col("date") == F.lit(day - _dt.timedelta(days=1))).select("product_id").distinct()
    fresh = current.join(before, "product_id", "left_anti")
    return _count_new(fresh, modelo)


def new_products_by_advertiser(lists: DataFrame, modelo: str, day: _dt.date | str) -> DataFrame:
    """Per advertiser, the model's products of ``day`` absent from its own list the day before."""
    day = as_date(day)
    of_model = lists.where(F.col("modelo") == modelo)
    current = of_model.where(F.col("date") == F.lit(day)).select("advertiser_id", "product_id")
    before = of_model.where(F.col("date") == F.lit(day - _dt.timedelta(days=1))).select(
        "advertiser_id", "product_id"
    )
    fresh = current.join(before, ["advertiser_id", "product_id"], "left_anti")
    return _count_new(fresh, modelo)


def _count_new(fresh: DataFrame, modelo: str) -> DataFrame:
    # One advertiser's rows of one day and model form one bounded list, so
    # placing them together lets the distinct count finish without a shuffle.
    counted = (
        fresh.repartition("advertiser_id")
        .groupBy("advertiser_id")
        .agg(F.countDistinct("product_id").alias("new_products"))
    )
    return counted.select(F.lit(modelo).alias("modelo"), "advertiser_id", "new_products")


def variation_series(lists: DataFrame, modelo: str) -> DataFrame:
    """Per advertiser, the change in list size between consecutive list days.

    ``variations`` maps each list day but the last (yyyy-MM-dd) to the absolute
    difference between its number of distinct products and that of the next
    day *with a list*; ``total_variations`` sums them (0 and an empty map for
    an advertiser with one list day).
    """
    sizes = (
        lists.where(F.col("modelo") == modelo)
        .repartition("advertiser_id")
        .groupBy("advertiser_id", "date")
        .agg(F.countDistinct("product_id").alias("size"))
    )
    following = sizes.withColumn(
        "next_size", F.lead("size").over(Window.partitionBy("advertiser_id").orderBy("date"))
    )
    change = F.abs(F.col("size") - F.col("next_size"))
    entry = F.when(F.col("next_size").isNotNull(), F.struct(day_text("date").alias("k"), change.alias("v")))
    series = following.groupBy("advertiser_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("variations"),
        F.coalesce(F.sum(change), F.lit(0)).cast("bigint").alias("total_variations"),
    )
    return series.select(F.lit(modelo).alias("modelo"), "advertiser_id", "variations", "total_variations")


def history_lookup(lists: DataFrame, advertiser_id: str, modelo: str, day: _dt.date | str, days_back: int = DEFAULT_HISTORY_DAYS) -> DataFrame:
    """One row: the history of one advertiser's lists under one model, an empty map if there are none."""
    day = as_date(day)
    own = lists.where((F.col("advertiser_id") == F.lit(advertiser_id)) & (F.col("modelo") == F.lit(modelo)))
    nothing = F.map_from_entries(F.array().cast("array<struct<k:string,v:array<string>>>"))
    found = history(own, day, days_back).agg(F.first("results").alias("results"))
    return found.select(
        F.lit(advertiser_id).alias("advertiser_id"),
        F.lit(modelo).alias("modelo"),
        F.lit(day.isoformat()).alias("date"),
        F.coalesce("results", nothing).alias("results"),
    )


def new_product_counts(lists: DataFrame) -> DataFrame:
    """Per day, model and advertiser, the number of products that no list had the day before, where there are any."""
    current = lists.where("product_id IS NOT NULL").select("date", "modelo", "advertiser_id", "product_id").distinct()
    before = current.select(F.date_add("date", 1).alias("date"), "product_id").distinct()
    fresh = current.join(before, ["date", "product_id"], "left_anti")
    return fresh.groupBy("date", "modelo", "advertiser_id").agg(F.count("*").alias("new_products"))


def whole_lists(lists: DataFrame) -> DataFrame:
    """One row per list: its products in order, each at its first place."""
    products = F.array_distinct(ordered_array("product_id", "pos")).alias("products")
    return lists.where("product_id IS NOT NULL").groupBy("date", "advertiser_id", "modelo").agg(products)


def lists_in_force(lists: DataFrame, periods: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Per day from ``first`` to ``last``, advertiser active on it and model: its latest list up to that day.

    ``periods`` comes from :func:`adrank.operators.prepare.active_periods`. An
    advertiser without any such list has a row with nulls. The window runs
    over one advertiser and model's days.
    """
    start = F.greatest("valid_from", F.lit(first)).alias("start")
    end = F.least("valid_to", F.lit(last)).alias("end")
    days = periods.select("advertiser_id", start, end).where("start <= end").select(F.explode(F.sequence("start", "end")).alias("date"), "advertiser_id")
    models = F.explode(F.array(*map(F.lit, schemas.MODELS))).alias("modelo")
    asked = days.distinct().select("date", "advertiser_id", models, F.lit(True).alias("asked"))
    shown = whole_lists(lists.where(F.col("modelo").isin(*schemas.MODELS)))
    shown = shown.select("date", "advertiser_id", "modelo", F.struct(F.col("date").alias("source_date"), "products").alias("list"))
    until = Window.partitionBy("advertiser_id", "modelo").orderBy("date")
    both = asked.unionByName(shown, allowMissingColumns=True)
    current = both.withColumn("list", F.last("list", ignorenulls=True).over(until)).where("asked")
    age = F.date_diff("date", "list.source_date").cast("bigint").alias("age_days")
    return current.select("date", "advertiser_id", "modelo", "list.source_date", age, "list.products")


def merged_reruns(lists: DataFrame, reruns: DataFrame) -> DataFrame:
    """The current lists, one row per product: the latest rerun of a list replaces it, an empty one removes it."""
    keys = ["date", "advertiser_id", "modelo"]
    original = whole_lists(lists).select(*keys, "products", F.lit(None).cast("timestamp").alias("run_at"), F.lit(None).cast("bigint").alias("rerun_id"))
    later = reruns.select(iso_day("date").alias("date"), "advertiser_id", "modelo", "products", "run_at", "rerun_id").where("date IS NOT NULL")
    # Originals have no run time, which orders before any other.
    latest = F.max_by(F.struct("products", "run_at"), F.struct("run_at", "rerun_id")).alias("list")
    current = original.unionByName(later).groupBy(*keys).agg(latest)
    products = F.posexplode(F.array_distinct(F.array_compact("list.products"))).alias("place", "product_id")
    rows = current.select(*keys, "list.run_at", products)
    return rows.select("date", "advertiser_id", "product_id", "modelo", (F.col("place") + 1).cast("bigint").alias("rank"), "run_at")


def compared_lists(published: DataFrame, scored: DataFrame) -> DataFrame:
    """Per list on either side: both sizes, the products they share, and whether they are the same in order."""
    keys = ["date", "advertiser_id", "modelo"]
    sides = whole_lists(published).withColumn("side", F.lit("published")).unionByName(whole_lists(scored).withColumn("side", F.lit("scored")))
    of_side = lambda side: F.coalesce(F.first(F.when(F.col("side") == side, F.col("products")), ignorenulls=True), F.array().cast("array<string>"))
    both = sides.groupBy(*keys).agg(of_side("published").alias("p"), of_side("scored").alias("s"))
    size = lambda products: F.size(products).cast("bigint")
    return both.select(
        *keys, size("p").alias("published"), size("s").alias("scored"), size(F.array_intersect("p", "s")).alias("shared"), (F.col("p") == F.col("s")).alias("identical")
    )


def list_sizes(lists: DataFrame) -> DataFrame:
    """Per list: its distinct products and its rows (stored copies included)."""
    return lists.repartition("date", "advertiser_id").groupBy("date", "advertiser_id", "modelo").agg(
        F.countDistinct("product_id").alias("products"), F.count(F.lit(1)).alias("rows")
    )


def next_list_day(lists: DataFrame) -> DataFrame:
    """Per advertiser, model and list day: the next day that has a list (NULL for the last)."""
    days = lists.select("modelo", "advertiser_id", "date").repartition("modelo", "advertiser_id").distinct()
    following = F.lead("date").over(Window.partitionBy("modelo", "advertiser_id").orderBy("date"))
    return days.withColumn("next_date", following)


def split_lists(lists: DataFrame) -> DataFrame:
    """Every list as comma-joined text and as the array it splits back into."""
    joined = recommendation_lists(lists).drop("n_products")
    return joined.withColumn("product_list", split_products("products"))


def variation_ranking(lists: DataFrame, modelo: str) -> DataFrame:
    """Advertisers ordered by total list-size change, largest first (ties by id).

    A sort reads its input twice, first for the ranges. The series are shuffled
    before it, so that both times only they are read and not worked out again.
    """
    return variation_series(lists, modelo).repartition("advertiser_id", "total_variations").orderBy(F.desc("total_variations"), "advertiser_id")


def list_turnover(lists: DataFrame) -> DataFrame:
    """Per list, its size and how many products entered and left since the
    same advertiser and model's list of the previous calendar day.

    One pass over each advertiser and model's lists (one shuffle): a window
    over every product's list days tells whether the product was also listed
    the day before (else it entered) and the day after (else it left, which
    counts on the next day). Each row adds to its own day and, through the
    explode, to the following one.
    """
    sets = (
        lists.select("date", "advertiser_id", "modelo", "product_id")
        .repartition("advertiser_id", "modelo")
        .distinct()
    )
    days = Window.partitionBy("advertiser_id", "modelo", "product_id").orderBy("date")
    sets = sets.withColumn("before", F.lag("date").over(days)).withColumn("after", F.lead("date").over(days))
    before, after = F.col("before"), F.col("after")
    entered = (before.isNull() | (before != F.date_sub("date", 1))).cast("int")
    leaves = (after.isNull() | (after != F.date_add("date", 1))).cast("int")
    contributions = F.array(
        F.struct(F.col("date").alias("day"), F.lit(1).alias("now"), entered.alias("entered"), F.lit(0).alias("left")),
        F.struct(F.date_add("date", 1).alias("day"), F.lit(0).alias("now"), F.lit(0).alias("entered"), leaves.alias("left")),
    )
    spread = sets.select("advertiser_id", "modelo", F.explode(contributions).alias("c"))
    turnover = spread.groupBy(F.col("c.day").alias("date"), "advertiser_id", "modelo").agg(
        F.sum("c.now").cast("bigint").alias("size"),
        F.sum("c.entered").cast("bigint").alias("entered"),
        F.sum("c.left").cast("bigint").alias("left_count"),
    )
    return turnover.where(F.col("size") > 0)


def overlap_counts(lists: DataFrame) -> DataFrame:
    """Per day and advertiser: distinct products of each model and shared by both."""
    per_product = (
        _model_pairs(lists)
        .groupBy("date", "advertiser_id", "product_id")
        .agg(
            F.max((F.col("modelo") == M1).cast("int")).alias("in1"),
            F.max((F.col("modelo") == M2).cast("int")).alias("in2"),
        )
    )
    return per_product.groupBy("date", "advertiser_id").agg(
        F.sum("in1").cast("bigint").alias("m1_products"),
        F.sum("in2").cast("bigint").alias("m2_products"),
        F.sum(F.col("in1") * F.col("in2")).cast("bigint").alias("shared"),
    )


# Reference SQL (DuckDB). Each statement is a function of the CTE that names
# the lists ``plists`` (date, advertiser_id, product_id, modelo, pos), so the
# same statement states results over exported lists and over scored ones.
# Parameters default to the latest list day and modelo_1.
PUBLISHED_LISTS_CTE = """plists AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, advertiser_id, product_id,
         modelo, row_index AS pos
  FROM published_recs)"""


def recommendation_lists_sql(lists_cte: str, with_count: bool = True) -> str:
    count = ", count(*) AS n_products" if with_count else ""
    return f"""WITH {lists_cte}
SELECT date, advertiser_id, modelo, string_agg(product_id, ',' ORDER BY pos) AS products{count}
FROM plists GROUP BY date, advertiser_id, modelo"""


def model_overlap_sql(lists_cte: str) -> str:
    return f"""WITH {lists_cte}
SELECT date, advertiser_id, string_agg(product_id, ',' ORDER BY pos) AS products
FROM plists a
WHERE modelo = 'modelo_1' AND EXISTS (
  SELECT 1 FROM plists b WHERE b.modelo = 'modelo_2' AND b.date = a.date
    AND b.advertiser_id = a.advertiser_id AND b.product_id = a.product_id)
GROUP BY date, advertiser_id"""


def history_sql(lists_cte: str) -> str:
    return f"""WITH {lists_cte},
params AS (SELECT max(date) AS d FROM plists),
per_day AS (
  SELECT advertiser_id, modelo, date, list(product_id ORDER BY pos) AS products
  FROM plists, params WHERE date BETWEEN d - 7 AND d GROUP BY advertiser_id, modelo, date)
SELECT advertiser_id, modelo,
       map_from_entries(list(struct_pack(k := strftime(date, '%Y-%m-%d'), v := products))) AS results
FROM per_day GROUP BY advertiser_id, modelo"""


def new_products_sql(lists_cte: str, same_advertiser: bool = False) -> str:
    scope = "AND b.advertiser_id = a.advertiser_id AND b.modelo = 'modelo_1'" if same_advertiser else ""
    return f"""WITH {lists_cte},
params AS (SELECT max(date) AS d FROM plists)
SELECT 'modelo_1' AS modelo, advertiser_id, count(DISTINCT product_id) AS new_products
FROM plists a, params
WHERE a.modelo = 'modelo_1' AND a.date = params.d AND NOT EXISTS (
  SELECT 1 FROM plists b WHERE b.date = params.d - 1 AND b.product_id = a.product_id {scope})
GROUP BY advertiser_id"""


def variation_series_sql(lists_cte: str) -> str:
    return f"""WITH {lists_cte},
sizes AS (
  SELECT advertiser_id, date, count(DISTINCT product_id) AS size
  FROM plists WHERE modelo = 'modelo_1' GROUP BY advertiser_id, date),
seq AS (
  SELECT *, lead(size) OVER (PARTITION BY advertiser_id ORDER BY date) AS next_size FROM sizes)
SELECT 'modelo_1' AS modelo, advertiser_id,
       map_from_entries(coalesce(
         list(struct_pack(k := strftime(date, '%Y-%m-%d'), v := abs(size - next_size)))
           FILTER (WHERE next_size IS NOT NULL),
         [])) AS variations,
       CAST(coalesce(sum(abs(size - next_size)), 0) AS BIGINT) AS total_variations
FROM seq GROUP BY advertiser_id"""


RECOMMENDATION_LISTS_SQL = recommendation_lists_sql(PUBLISHED_LISTS_CTE)

RECOMMENDATION_LOOKUP_SQL = """WITH req AS (
  SELECT advertiser_id, date, modelo FROM published_recs ORDER BY row_index LIMIT 1)
SELECT req.advertiser_id, req.date, req.modelo,
       (SELECT string_agg(p.product_id, ',' ORDER BY p.row_index) FROM published_recs p
        WHERE p.advertiser_id = req.advertiser_id AND p.date = req.date AND p.modelo = req.modelo)
         AS products
FROM req"""

ADVERTISER_STATS_SQL = """SELECT list_sort(list(DISTINCT advertiser_id)) AS advertiser_ids,
       count(DISTINCT advertiser_id) AS n_advertisers
FROM published_recs"""

MODEL_OVERLAP_SQL = model_overlap_sql(PUBLISHED_LISTS_CTE)

MODEL_OVERLAP_LOOKUP_SQL = """WITH req AS (
  SELECT advertiser_id, date FROM published_recs ORDER BY row_index LIMIT 1)
SELECT req.advertiser_id, req.date,
       (SELECT string_agg(a.product_id, ',' ORDER BY a.row_index) FROM published_recs a
        WHERE a.advertiser_id = req.advertiser_id AND a.date = req.date AND a.modelo = 'modelo_1'
          AND a.product_id IN (SELECT b.product_id FROM published_recs b
                               WHERE b.advertiser_id = req.advertiser_id AND b.date = req.date
                                 AND b.modelo = 'modelo_2')) AS products
FROM req"""

MODEL_OVERLAP_SORTED_SQL = f"""WITH {PUBLISHED_LISTS_CTE},
qualifying AS (
  SELECT date, advertiser_id, product_id FROM plists
  GROUP BY date, advertiser_id, product_id
  HAVING string_agg(modelo, ',' ORDER BY modelo) = 'modelo_1,modelo_2')
SELECT date, advertiser_id, list_sort(list(product_id)) AS products
FROM qualifying GROUP BY date, advertiser_id"""

RECOMMENDATION_HISTORY_SQL = history_sql(PUBLISHED_LISTS_CTE)
NEW_PRODUCTS_SQL = new_products_sql(PUBLISHED_LISTS_CTE)
NEW_PRODUCTS_BY_ADVERTISER_SQL = new_products_sql(PUBLISHED_LISTS_CTE, same_advertiser=True)
VARIATION_SERIES_SQL = variation_series_sql(PUBLISHED_LISTS_CTE)

def list_turnover_sql(lists_cte: str) -> str:
    return f"""WITH {lists_cte},
sets AS (SELECT DISTINCT date, advertiser_id, modelo, product_id FROM plists),
sizes AS (SELECT date, advertiser_id, modelo, count(*) AS size FROM sets GROUP BY ALL),
entered AS (
  SELECT a.date, a.advertiser_id, a.modelo, count(*) FILTER (WHERE b.product_id IS NULL) AS entered
  FROM sets a LEFT JOIN sets b
    ON b.date = a.date - 1 AND b.advertiser_id = a.advertiser_id AND b.modelo = a.modelo
   AND b.product_id = a.product_id
  GROUP BY ALL),
gone AS (
  SELECT a.date + 1 AS date, a.advertiser_id, a.modelo,
         count(*) FILTER (WHERE b.product_id IS NULL) AS left_count
  FROM sets a LEFT JOIN sets b
    ON b.date = a.date + 1 AND b.advertiser_id = a.advertiser_id AND b.modelo = a.modelo
   AND b.product_id = a.product_id
  GROUP BY ALL)
SELECT s.date, s.advertiser_id, s.modelo, s.size, e.entered, coalesce(g.left_count, 0) AS left_count
FROM sizes s JOIN entered e USING (date, advertiser_id, modelo)
LEFT JOIN gone g USING (date, advertiser_id, modelo)"""


LIST_TURNOVER_SQL = list_turnover_sql(PUBLISHED_LISTS_CTE)

OVERLAP_COUNTS_SQL = f"""WITH {PUBLISHED_LISTS_CTE},
per AS (
  SELECT date, advertiser_id, product_id,
         bool_or(modelo = 'modelo_1') AS in1, bool_or(modelo = 'modelo_2') AS in2
  FROM plists WHERE modelo IN ('modelo_1', 'modelo_2') GROUP BY ALL)
SELECT date, advertiser_id,
       count(*) FILTER (WHERE in1) AS m1_products,
       count(*) FILTER (WHERE in2) AS m2_products,
       count(*) FILTER (WHERE in1 AND in2) AS shared
FROM per GROUP BY date, advertiser_id"""

# The same statements over lists scored from the raw logs.
SCORED_LISTS_CTE = f"""{LISTS_CTE},
plists AS (SELECT date, advertiser_id, product_id, modelo, rank AS pos FROM lists)"""

RECOMMENDATION_LISTS_FROM_LOGS_SQL = recommendation_lists_sql(SCORED_LISTS_CTE, with_count=False)
MODEL_OVERLAP_FROM_LOGS_SQL = model_overlap_sql(SCORED_LISTS_CTE)
NEW_PRODUCTS_FROM_LOGS_SQL = new_products_sql(SCORED_LISTS_CTE)
VARIATION_SERIES_FROM_LOGS_SQL = variation_series_sql(SCORED_LISTS_CTE)
HISTORY_FROM_LOGS_SQL = history_sql(SCORED_LISTS_CTE)

LIST_SIZES_SQL = f"""WITH {PUBLISHED_LISTS_CTE}
SELECT date, advertiser_id, modelo, count(DISTINCT product_id) AS products, count(*) AS rows
FROM plists GROUP BY date, advertiser_id, modelo"""

NEXT_LIST_DAY_SQL = f"""WITH {PUBLISHED_LISTS_CTE},
days AS (SELECT DISTINCT modelo, advertiser_id, date FROM plists)
SELECT modelo, advertiser_id, date,
       lead(date) OVER (PARTITION BY modelo, advertiser_id ORDER BY date) AS next_date
FROM days"""

SPLIT_LISTS_SQL = f"""WITH {PUBLISHED_LISTS_CTE},
joined AS (
  SELECT date, advertiser_id, modelo, string_agg(product_id, ',' ORDER BY pos) AS products
  FROM plists GROUP BY date, advertiser_id, modelo)
SELECT date, advertiser_id, modelo, products, string_split(products, ',') AS product_list FROM joined"""
LIST_TURNOVER_FROM_LOGS_SQL = list_turnover_sql(SCORED_LISTS_CTE)

NEW_PRODUCTS_RANKING_SQL = f"""WITH {PUBLISHED_LISTS_CTE},
fresh AS (
  SELECT date, modelo, advertiser_id, count(DISTINCT product_id) AS new_products FROM plists c
  WHERE NOT EXISTS (SELECT 1 FROM plists b WHERE b.date = c.date - 1 AND b.product_id = c.product_id)
  GROUP BY ALL)
SELECT date, modelo, row_number() OVER (PARTITION BY date, modelo ORDER BY new_products DESC, advertiser_id) AS position,
       advertiser_id, new_products
FROM fresh WHERE new_products > 0"""

LISTS_IN_FORCE_SQL = f"""WITH {PUBLISHED_LISTS_CTE},
shown AS (
  SELECT date, advertiser_id, modelo, list(product_id ORDER BY pos) AS products
  FROM (SELECT date, advertiser_id, modelo, product_id, min(pos) AS pos FROM plists GROUP BY ALL) p GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM plists),
asked AS (
  SELECT DISTINCT d.date, p.advertiser_id, m.modelo
  FROM days d JOIN advertiser_periods p
    ON d.date BETWEEN coalesce(p.valid_from, DATE '0001-01-01') AND coalesce(p.valid_to, DATE '9999-12-31')
  CROSS JOIN (VALUES ('modelo_1'), ('modelo_2')) m(modelo)
  WHERE p.advertiser_id IS NOT NULL)
SELECT a.date, a.advertiser_id, a.modelo, s.date AS source_date, a.date - s.date AS age_days, s.products
FROM asked a ASOF LEFT JOIN shown s
  ON s.advertiser_id = a.advertiser_id AND s.modelo = a.modelo AND s.date <= a.date"""

MERGED_RERUNS_SQL = f"""WITH {PUBLISHED_LISTS_CTE},
latest AS (
  SELECT CAST(date AS DATE) AS date, advertiser_id, modelo, products, run_at FROM published_reruns
  QUALIFY row_number() OVER (PARTITION BY date, advertiser_id, modelo ORDER BY run_at DESC, rerun_id DESC) = 1),
places AS (
  SELECT date, advertiser_id, modelo, unnest(products) AS product_id, generate_subscripts(products, 1) AS pos, run_at FROM latest
  UNION ALL
  SELECT date, advertiser_id, modelo, product_id, pos, NULL FROM plists ANTI JOIN latest USING (date, advertiser_id, modelo)),
firsts AS (
  SELECT date, advertiser_id, product_id, modelo, min(pos) AS pos, max(run_at) AS run_at
  FROM places WHERE product_id IS NOT NULL GROUP BY date, advertiser_id, product_id, modelo)
SELECT date, advertiser_id, product_id, modelo,
       row_number() OVER (PARTITION BY date, advertiser_id, modelo ORDER BY pos) AS rank, run_at
FROM firsts"""

COMPARED_LISTS_SQL = f"""WITH {LISTS_CTE},
{PUBLISHED_LISTS_CTE},
firsts AS (
  SELECT date, advertiser_id, modelo, product_id, min(pos) AS pos FROM plists
  WHERE modelo IN ('modelo_1', 'modelo_2') AND product_id IS NOT NULL GROUP BY date, advertiser_id, modelo, product_id),
p AS (SELECT date, advertiser_id, modelo, list(product_id ORDER BY pos) AS old FROM firsts GROUP BY date, advertiser_id, modelo),
s AS (SELECT date, advertiser_id, modelo, list(product_id ORDER BY rank) AS new FROM lists GROUP BY date, advertiser_id, modelo)
SELECT date, advertiser_id, modelo, coalesce(len(old), 0) AS published, coalesce(len(new), 0) AS scored,
       coalesce(len(list_intersect(old, new)), 0) AS shared, coalesce(old = new, false) AS identical
FROM p FULL JOIN s USING (date, advertiser_id, modelo)"""
