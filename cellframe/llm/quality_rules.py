"""Quality rules: simple limits on a text's words, and robust multivariate outliers of its statistics.

Documents of one language and source share a centre and a covariance, estimated by the minimum covariance
determinant method: from each of three starts, the three quarters of documents nearest to the centre give the
next estimate, whose determinant can only be smaller, until it settles; the start that ends with the smallest one
counts.  A document far from its group's centre in Mahalanobis distance is rejected.  Groups with too few documents
for a covariance are estimated together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.sources.tables import read_table

from .staging import staged
from .words import SPACES

WINDOW = 8
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = "!?"
#: Statistics per word, and the least standard deviation of each after its transformation.
FEATURES = {"word_chars": 0.05, "n_symbols": 0.05, "n_capitals": 0.05, "n_marks": 0.05, "n_repeat_words": 0.05}
#: Words at the group's usual rates that are added to each text, so that short texts don't stand out by chance.
PRIOR_WORDS = 50
NEAREST = 0.75
#: An estimate has settled when the logarithm of its determinant's root moves by less than that; and the most steps to it.
SETTLED, MOST_STEPS = 0.005, 20
#: Median of a chi-squared variable with as many degrees of freedom as there are features.
CHI2_MEDIAN = 4.351


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _removed(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of WINDOW words that the array holds more than once."""
    def covered(hashes: Column) -> Column:
        in_order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(in_order, lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                                                  | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        gaps = _let(starts, lambda s: F.transform(s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    runs = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
    # Nearly all texts have no such run, which the cheaper test shows.
    return _let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of each text; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    plain = F.trim(F.translate(text, SPACES, " " * len(SPACES)))
    words = F.when(plain != "", F.split(plain, " +")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(F.translate(x, SPACES, " " * len(SPACES))) != "")
    counted = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    return docs.select(
        "doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
        counted.alias("words"), (F.length(text) - _removed(text, SPACES)).cast("long").alias("word_chars"),
        _removed(text, SYMBOLS).alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _removed(text, CAPITALS).alias("n_capitals"), _removed(text, MARKS).alias("n_marks"),
    ).select("doc_id", "lang", "source", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
             F.col("words.repeated").alias("n_repeat_words"), "n_capitals", "n_marks")


def _grouped(stats: DataFrame, least_group: int) -> DataFrame:
    """Rows with their group and transformed rates ``x0, x1, ...``.

    Tables with a row per group are stored before they are joined: Spark then sees that they are small, and no group
    has to fit into one task.
    """
    sizes = stats.filter("not base_failed").groupBy("lang", "source").count()
    by_lang = sizes.filter(F.col("count") < least_group).groupBy("lang").agg(F.sum("count").alias("rest"))
    group = (F.when(F.col("count") >= least_group, F.struct("lang", "source"))
             .when(F.col("rest") >= least_group, F.struct("lang", F.lit(None).cast("string").alias("source")))
             .otherwise(F.struct(F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"))))
    groups = staged(sizes.join(by_lang, "lang", "left").select("lang", "source", F.to_json(group).alias("group")), "outlier-groups")
    rows = stats.filter("not base_failed").join(groups, ["lang", "source"])
    usual = rows.groupBy("group").agg(*((F.sum(c) / F.sum("n_words")).alias(f"usual_{c}") for c in FEATURES))
    rate = lambda c: (F.col(c) + PRIOR_WORDS * F.col(f"usual_{c}")) / (F.col("n_words") + PRIOR_WORDS)
    return rows.join(staged(usual, "outlier-rates"), "group").select("row", "group", *(F.sqrt(rate(c)).alias(f"x{i}") for i, c in enumerate(FEATURES)))


def _cholesky(moments: DataFrame) -> DataFrame:
    """``moments`` with the lower triangle ``l0_0, ...`` of the covariance's root in place of its mean products."""
    floor = list(FEATURES.values())
    for j in range(len(FEATURES)):
        for i in range(j, len(FEATURES)):
            rest = F.col(f"s{i}_{j}") - F.col(f"m{i}") * F.col(f"m{j}")
            rest = reduce(lambda r, k: r - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}"), range(j), rest)
            root = F.sqrt(F.greatest(rest, F.lit(0.0)) + floor[i] ** 2) if i == j else rest / F.col(f"l{j}_{j}")
            moments = moments.withColumn(f"l{i}_{j}", root)
    return moments.drop(*(f"s{i}_{j}" for i in range(len(FEATURES)) for j in range(i + 1)))


def _moments(rows: DataFrame) -> DataFrame:
    """Means ``m0, ...`` and mean products ``s0_0, ...`` by group and start."""
    n = range(len(FEATURES))
    return rows.groupBy("group", "start").agg(*(F.avg(f"x{i}").alias(f"m{i}") for i in n), *(
        F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i in n for j in range(i + 1)))


def _starts(rows: DataFrame) -> DataFrame:
    """First estimates of each group: medians with scales from quartiles, medians with equal scales, and plain moments."""
    n, floor = range(len(FEATURES)), list(FEATURES.values())
    middle = rows.groupBy("group").agg(*(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 10000).alias(f"q{i}") for i in n))
    scales = [[F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(floor[i])) for i in n], [F.lit(x) for x in floor]]
    shapes = [middle.select("group", F.lit(start).alias("start"), *(F.col(f"q{i}")[1].alias(f"m{i}") for i in n), *(
        (scale[i] if i == j else F.lit(0.0)).alias(f"l{i}_{j}") for i in n for j in range(i + 1))) for start, scale in enumerate(scales)]
    return reduce(DataFrame.unionByName, shapes, _cholesky(_moments(rows.withColumn("start", F.lit(len(scales))))))


def _distances(rows: DataFrame, shape: DataFrame) -> DataFrame:
    """Squared Mahalanobis distances of ``rows`` from each start's estimate of their group."""
    rows = rows.join(shape, "group")
    for i in range(len(FEATURES)):
        rest = reduce(lambda r, k: r - F.col(f"l{i}_{k}") * F.col(f"y{k}"), range(i), F.col(f"x{i}") - F.col(f"m{i}"))
        rows = rows.withColumn(f"y{i}", rest / F.col(f"l{i}_{i}"))
    square = reduce(lambda a, b: a + b, (F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(FEATURES))))
    return rows.select("row", "group", "start", *(f"x{i}" for i in range(len(FEATURES))), square.alias("distance"))


def outlier_distances(rows: DataFrame) -> DataFrame:
    """``row, distance``: squared robust distance from the centre of the row's ``group`` over ``x0, x1, ...``."""
    spread = reduce(lambda a, b: a + b, (F.log(f"l{i}_{i}") for i in range(len(FEATURES))))
    shape = staged(_starts(rows), "outlier-shape")
    for _ in range(MOST_STEPS):
        far = _distances(rows, shape)
        limit = staged(far.groupBy("group", "start").agg(F.percentile_approx("distance", NEAREST, 10000).alias("limit")), "outlier-limit")
        near = far.join(limit, ["group", "start"]).filter("distance <= limit")
        before = shape.select("group", "start", spread.alias("before"))
        shape = staged(_cholesky(_moments(near)), "outlier-shape")
        moved = shape.select("group", "start", spread.alias("now")).join(before, ["group", "start"])
        if moved.filter(F.abs(F.col("now") - F.col("before")) >= SETTLED).isEmpty():
            break
    least = shape.groupBy("group").agg(F.min(F.struct(spread.alias("spread"), "start")).alias("least"))
    shape = staged(shape.join(least, "group").filter("start = least.start").drop("least"), "outlier-shape")
    far = _distances(rows, shape)
    scale = staged(far.groupBy("group").agg((F.percentile_approx("distance", 0.5, 10000) / CHI2_MEDIAN).alias("scale")), "outlier-scale")
    return far.join(scale, "group").select("row", (F.col("distance") / F.greatest("scale", F.lit(1.0))).alias("distance"))


def judge_quality(docs: DataFrame, most_distance: float = 45.0, least_group: int = 25) -> DataFrame:
    """The counts of each row of ``docs`` (``doc_id, text, lang, source``) and whether to keep it.

    ``base_failed`` marks texts of under 20 words or with more than 30 % of their words in repeated runs; they are not
    kept.  Others are kept unless ``distance``, the squared robust distance from their language and source's centre,
    exceeds ``most_distance``.  A language and source with fewer than ``least_group`` documents that pass the base rules
    is judged with the others of its language that have so few, or of all languages.  Nulls in ``lang`` or ``source`` are values of their own; rows that repeat an id are
    judged one by one.
    """
    stats = text_statistics(docs).withColumn("row", F.monotonically_increasing_id())
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = staged(stats.withColumn("base_failed", failed), "text-statistics")
    far = outlier_distances(staged(_grouped(stats, least_group), "outlier-features"))
    return (stats.join(far, "row", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most_distance))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "distance"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
