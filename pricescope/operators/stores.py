"""Store-level tools over the score table: lookup, filters, facets, bands and reports.

The score table holds one row per scored store, so every operator here works
on data the size of the store directory, never on price rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.functions.bands import STORE_CUTS, detail_band, store_band, store_color
from pricescope.functions.formatting import fixed, rounded, signed_percent, text_or_placeholder, trim_point_zero
from pricescope.functions.geo import finite
from pricescope.operators.ranking import positions_within

DEFAULT_LOGO = "logos/default.png"
# Shown in the detail view for a missing field: "not available".
PLACEHOLDER = "לא זמין"
# The map's default score cap: stores scoring above it, or unscored, are hidden.
DEFAULT_MAX_DIFF = 20.0
# Fields that a store search looks into.
SEARCHED = ("store_name", "chainname", "subchainname", "address", "city")


def chain_matches(names: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every lookup row whose pattern occurs in a chain name, as an equi-join.

    Each distinct name is expanded into all of its substrings, and those are
    joined to the patterns on equality. No pair of name and pattern is ever
    formed blindly, and the lookup may be as large as it likes; the
    expansion grows with the square of a chain name's length, which is short.
    """
    subs = (
        names.select("chainname", F.length("chainname").alias("_len"))
        .filter(F.col("_len") > 0)
        .select("chainname", "_len", F.explode(F.sequence(F.lit(1), F.col("_len"))).alias("_start"))
        .select(
            "chainname",
            "_start",
            F.explode(F.sequence(F.lit(1), F.col("_len") - F.col("_start") + 1)).alias("_width"),
        )
        .select("chainname", F.expr("substring(chainname, _start, _width)").alias("pattern"))
        .distinct()
    )
    return subs.join(lookup.select("pattern", "priority", "value"), "pattern", "inner")


def resolve_chains(stores: DataFrame, lookup: DataFrame, default: str = DEFAULT_LOGO) -> DataFrame:
    """Map each store's chain name to a lookup value: exact match, else contained pattern, else default.

    Among several matches of the same kind the lowest priority number wins.
    Matching is case-sensitive and untrimmed; a NULL name gets the default.
    ``match_kind`` is ``exact``, ``contains`` or ``default``.
    """
    names = stores.select("chainname").filter(F.col("chainname").isNotNull()).distinct()
    matches = chain_matches(names, lookup).withColumn(
        "_kind_rank", F.when(F.col("pattern") == F.col("chainname"), 0).otherwise(1)
    )
    best = matches.groupBy("chainname").agg(
        F.min_by(F.struct("value", "_kind_rank"), F.struct("_kind_rank", "priority")).alias("_best")
    )
    resolved = stores.join(best, "chainname", "left")
    return resolved.select(
        "store_code",
        "chainname",
        F.coalesce(F.col("_best.value"), F.lit(default)).alias("logo"),
        F.when(F.col("_best").isNull(), "default")
        .when(F.col("_best._kind_rank") == 0, "exact")
        .otherwise("contains")
        .alias("match_kind"),
    )


def unmapped_chains(resolved: DataFrame) -> DataFrame:
    """Chain names that fell back to the default, with their store counts (NULL is a group)."""
    return (
        resolved.filter(F.col("match_kind") == "default")
        .groupBy("chainname")
        .agg(F.count(F.lit(1)).alias("store_count"))
    )


def filter_stores(
    scores: DataFrame, chain: str | None = None, city: str | None = None, max_diff: float | None = DEFAULT_MAX_DIFF
) -> DataFrame:
    """Stores the map shows: optional exact chain and city, non-null score at most ``max_diff``.

    ``max_diff=None`` lifts the cap, but unscored stores stay hidden.
    """
    keep = F.col("average_price_diff").isNotNull()
    if max_diff is not None:
        keep = keep & (F.col("average_price_diff") <= F.lit(float(max_diff)))
    if chain is not None:
        keep = keep & (F.col("chainname") == F.lit(chain))
    if city is not None:
        keep = keep & (F.col("city") == F.lit(city))
    return scores.filter(keep)


def map_id() -> F.Column:
    """The id the map uses for a store: ``storeid`` as text, or ``store_code`` when it is NULL or 0."""
    return F.coalesce(F.nullif(F.col("storeid"), F.lit(0)).cast("string"), F.col("store_code"))


def find_store(scores: DataFrame, store_id: str) -> DataFrame:
    """The store with the smallest code among those whose map id equals ``store_id``."""
    return scores.filter(map_id() == F.lit(str(store_id))).orderBy("store_code").limit(1)


def _folded(text: F.Column) -> F.Column:
    """Lower-case text without vowel points and accents that are characters of their own."""
    return F.regexp_replace(F.lower(text), r"\p{Mn}", "")


def search_stores(scores: DataFrame, term: str, fields: Sequence[str] = SEARCHED) -> DataFrame:
    """The stores of which every word of ``term`` is part of some field.

    Words may come in any order and match different fields. Case and vowel
    points do not matter, and no character has a special meaning. A term
    without words keeps every store.
    """
    words = F.filter(F.split(_folded(F.lit(term)), r"(?U)\s+"), lambda word: word != "")
    texts = F.array_compact(F.array(*[_folded(F.col(c)) for c in fields]))
    return scores.where(F.forall(words, lambda word: F.exists(texts, lambda text: F.contains(text, word))))


def facet_values(scores: DataFrame, columns: tuple[str, ...] = ("chainname", "city")) -> DataFrame:
    """Distinct non-empty values of each facet column, numbered in code point order."""
    long = scores.unpivot([], list(columns), "column_name", "value")
    distinct = long.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    return positions_within(distinct, "column_name", [F.col("value")])


def band_stores(scores: DataFrame, cuts: Sequence[float] = STORE_CUTS) -> DataFrame:
    """Each store's map band and display color from its raw score; ``cuts`` are the bands' inclusive upper bounds."""
    x = F.col("average_price_diff")
    return scores.select(
        "store_code", "average_price_diff", store_band(x, cuts).alias("band"), store_color(x, cuts).alias("color")
    )


def band_cut_impact(scores: DataFrame, new_cuts: Sequence[float], cuts: Sequence[float] = STORE_CUTS) -> DataFrame:
    """How many stores are in which band now, and in which one under ``new_cuts``."""
    if len(new_cuts) != len(cuts) or sorted(new_cuts) != list(new_cuts):
        raise ValueError(f"give {len(cuts)} ascending cuts, not {new_cuts!r}")
    x = F.col("average_price_diff")
    bands = scores.select(store_band(x, cuts).alias("current_band"), store_band(x, new_cuts).alias("new_band"))
    return bands.groupBy("current_band", "new_band").agg(F.count("*").alias("store_count"))


def store_details(scores: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """The descriptive lines of each store's detail view.

    A missing name, chain, address or zip code is shown as the placeholder; a
    missing sub-chain or city is left out. Text is otherwise kept as it is.
    """

    def shown(column: str) -> F.Column:
        return text_or_placeholder(F.col(column), placeholder)

    def optional(column: str) -> F.Column:
        return F.coalesce(F.col(column), F.lit(""))

    subchain = F.when(optional("subchainname") != "", F.concat(F.lit(" - "), F.col("subchainname"))).otherwise("")
    return scores.select(
        "store_code",
        shown("store_name").alias("name_text"),
        F.concat(shown("chainname"), subchain).alias("chain_text"),
        F.concat(shown("address"), F.lit(", "), optional("city")).alias("address_text"),
        shown("zipcode").alias("zip_text"),
    )


def review_scores(published: DataFrame, scores: DataFrame) -> DataFrame:
    """Published scores ``(store_code, published_diff)`` beside the new ones, with what happens to each store.

    ``status`` is ``added``, ``removed``, ``same_band`` or ``new_band``. A score
    that was published without a readable number has no band, so such a store
    moves to a new one.
    """
    old = published.select("store_code", "published_diff", F.lit(True).alias("was"))
    new = scores.select("store_code", F.col("average_price_diff").alias("current_diff"), F.lit(True).alias("is_now"))
    before, now = F.col("published_diff"), F.col("current_diff")
    same = F.coalesce(store_band(before) == store_band(now), F.lit(False))
    status = F.when(F.col("was").isNull(), "added").when(F.col("is_now").isNull(), "removed").when(same, "same_band").otherwise("new_band")
    return old.join(new, "store_code", "full").select(
        "store_code", "published_diff", "current_diff", (now - before).alias("change"), status.alias("status")
    )


def store_band_counts(scores: DataFrame) -> DataFrame:
    return (
        scores.select(store_band(F.col("average_price_diff")).alias("band"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("store_count"))
    )


def chain_band_matrix(scores: DataFrame) -> DataFrame:
    return (
        scores.select("chainname", store_band(F.col("average_price_diff")).alias("band"))
        .groupBy("chainname", "band")
        .agg(F.count(F.lit(1)).alias("store_count"))
    )


def chain_price_index(scores: DataFrame) -> DataFrame:
    """Per chain as written: scored stores and their unweighted mean, min and max score."""
    x = F.col("average_price_diff")
    return scores.groupBy("chainname").agg(
        F.count(F.lit(1)).alias("store_count"),
        F.avg(x).alias("mean_diff"),
        F.min(x).alias("min_diff"),
        F.max(x).alias("max_diff"),
    )


def city_price_index(scores: DataFrame) -> DataFrame:
    """Per city (NULL and empty text together as NULL): store count, mean score, cheapest store."""
    x = F.col("average_price_diff")
    city = F.when(F.col("city") != "", F.col("city"))
    return scores.withColumn("city", city).groupBy("city").agg(
        F.count(F.lit(1)).alias("store_count"),
        F.avg(x).alias("mean_diff"),
        F.min_by("store_code", F.struct(x, F.col("store_code"))).alias("cheapest_store"),
    )


def cheapest_stores(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest scores, ties by store code, ranked 1..k (a top-k, then a window over k rows)."""
    order = [F.col("average_price_diff").asc(), F.col("store_code").asc()]
    top = scores.filter(F.col("average_price_diff").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "store_code",
        "store_name",
        "chainname",
        "city",
        "average_price_diff",
        "popular_item_count",
    )


def store_report(scores: DataFrame, logos: DataFrame) -> DataFrame:
    """The detail view of each store: logo, signed rounded score text and detail band.

    The score is rounded to one decimal on its exact binary value (NULL as 0).
    The text is ``-`` for a negative value, ``+`` in the orange and higher
    bands, nothing in between, then the magnitude without a trailing ``.0``
    and ``%``.
    """
    r = F.coalesce(rounded(F.col("average_price_diff"), 1), F.lit(0.0))
    band = detail_band(r)
    sign = F.when(r < 0, "-").when(band.isin("orange", "higher"), "+").otherwise("")
    text = F.concat(sign, trim_point_zero(fixed(F.abs(r), 1)), F.lit("%"))
    return scores.join(logos.select("store_code", "logo"), "store_code", "left").select(
        "store_code", "logo", text.alias("score_text"), band.alias("detail_band")
    )


def map_markers(features: DataFrame, shown: DataFrame, logos: DataFrame) -> DataFrame:
    """Markers of stores both exportable and shown: position, color, logo and score label."""
    x = F.col("average_price_diff")
    base = features.join(shown.select("store_code"), "store_code", "left_semi")
    return base.join(logos.select("store_code", "logo"), "store_code", "left").select(
        "store_code",
        "latitude",
        "longitude",
        store_color(x).alias("color"),
        "logo",
        signed_percent(rounded(x, 1)).alias("label"),
    )


def score_change(history: DataFrame, previous: object, current: object) -> DataFrame:
    """Score movement of stores scored on both dates, from a per-date score table.

    A conditional aggregate per store lines the two dates up without a self join.
    """
    d = F.col("upload_date")
    x = F.col("average_price_diff")
    n = F.col("popular_item_count")
    both = history.filter(d.isin(previous, current)).groupBy("store_code").agg(
        F.max(F.when(d == F.lit(previous), x)).alias("previous_diff"),
        F.max(F.when(d == F.lit(current), x)).alias("current_diff"),
        F.max(F.when(d == F.lit(previous), n)).alias("previous_count"),
        F.max(F.when(d == F.lit(current), n)).alias("current_count"),
    )
    return both.filter(F.col("previous_count").isNotNull() & F.col("current_count").isNotNull()).select(
        "store_code",
        "previous_diff",
        "current_diff",
        (F.col("current_diff") - F.col("previous_diff")).alias("change"),
        "previous_count",
        "current_count",
    )


def store_bounds(located: DataFrame) -> DataFrame:
    """Bounding box of the given stores; no row when there are none."""
    box = located.agg(
        F.count(F.lit(1)).alias("store_count"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )
    return box.filter(F.col("store_count") > 0)


def valid_coordinates(df: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """Rows whose latitude and longitude are both present and finite (0 too, unless ``zero_is_missing``)."""
    keep = finite(F.col("latitude")) & finite(F.col("longitude"))
    if zero_is_missing:
        keep = keep & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    return df.filter(keep)


def coordinate_reason(zero_is_missing: bool = False) -> F.Column:
    """First coordinate problem, latitude before longitude: ``missing`` or ``non_finite``; NULL if none."""
    expr = None
    for name in ("latitude", "longitude"):
        c = F.col(name)
        missing = c.isNull()
        if zero_is_missing:
            missing = missing | (c == 0)
        bad = ~finite(c)
        step = [(missing, "missing"), (bad, "non_finite")]
        for cond, label in step:
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def coordinate_rejects(df: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """The rows ``valid_coordinates`` drops, with the first reason; together they partition the input."""
    return df.withColumn("reason", coordinate_reason(zero_is_missing)).filter(F.col("reason").isNotNull())
