"""Rule-based text quality with robust multivariate outlier rejection.

A few statistics of each text are transformed to comparable scales. For every
language and source, a minimum-covariance-determinant estimate finds the centre
and spread of the densest three quarters of its documents, and a document far
from that centre is rejected. Built-in column functions only; all estimates are
pre-aggregated sums over every document."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import small_side, stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Statistic and the least standard deviation it is given: most texts have no
# symbols or repeats at all, and a single one must not make an outlier.
TRANSFORMED = {"log_word_length": 0.05, "symbol_share": 0.05, "repeated_line_share": 0.12,
               "repeated_word_share": 0.12, "short_word_share": 0.05}
CORE_SHARE = 0.75
STEPS = 3


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and, from column ``text`` (null: no words), n_words,
    word_chars (characters in words), n_symbols, n_lines (with a word),
    n_dup_lines, n_repeat_words (words inside 8-word windows that occur more than
    once in the text) and n_short_words (of at most three characters)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(*keep, text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("words")
    windows = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(n - WINDOW + 1, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    counted = split.select(
        *keep, n.cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.length(w) <= 3)).cast("long").alias("n_short_words"),
        windows.alias("windows"))
    # only texts with an equal pair of windows go on to find where they stand
    ranked = counted.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    equal = lambda x, k: F.coalesce(F.get("windows", k)["h"] == x["h"], F.lit(False))
    repeated = ranked.withColumn("windows", F.sort_array(F.transform(
        F.filter("windows", lambda x, k: equal(x, k - 1) | equal(x, k + 1)), lambda x: x["i"])))
    covered = F.aggregate(
        "windows", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")))["n"]
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")


def chi_square_quantile(p: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation."""
    c = 2 / (9 * freedom)
    return freedom * (1 - c + NormalDist().inv_cdf(p) * c ** 0.5) ** 3


def squared_distance(names: list[str]) -> Column:
    """Squared length of the centred vector after whitening: row i of the inverse
    Cholesky factor is in columns w_i_0 ... w_i_i."""
    total = F.lit(0.0)
    for i in range(len(names)):
        part = sum((F.col(f"w_{i}_{j}") * (F.col(names[j]) - F.col(f"m_{j}")) for j in range(i + 1)), F.lit(0.0))
        total = total + part * part
    return total


def whitening(moments: DataFrame, names: list[str]) -> DataFrame:
    """Adds the inverse Cholesky factor of the covariance columns c_i_j."""
    p = len(names)
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    for i in range(p):
        for j in range(i + 1):
            if i == j:
                value = 1 / F.col(f"l_{i}_{i}")
            else:
                value = -sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0)) / F.col(f"l_{i}_{i}")
            moments = moments.withColumn(f"w_{i}_{j}", value)
    return moments.select("pool", *[f"m_{i}" for i in range(p)], *[f"w_{i}_{j}" for i in range(p) for j in range(i + 1)])


def beside(rows: DataFrame, by_pool: DataFrame, name: str) -> DataFrame:
    """Each row with the columns that ``by_pool`` has for its pool. That table is small
    and goes to the rows, so a pool with most of them stays spread over all tasks."""
    return rows.join(small_side(stored(by_pool, name), 400), "pool")


def robust_distances(rows: DataFrame, floors: dict[str, float], steps: int = STEPS) -> DataFrame:
    """``rows`` (pool, the statistics in ``floors``, other columns) with ``d2``, the
    squared Mahalanobis distance from the pool's minimum-covariance-determinant
    centre. It starts from medians; each step keeps the three quarters of a
    pool nearest to the centre and estimates centre and covariance from those,
    which never enlarges the determinant. Distances are scaled so that their
    median is that of normal data."""
    names = list(floors)
    p = len(names)
    middle = rows.groupBy("pool").agg(*[F.percentile_approx(n, 0.5).alias(f"m_{i}") for i, n in enumerate(names)])
    wide = beside(rows, middle, "medians").groupBy("pool").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(p)],
        *[F.percentile_approx(F.abs(F.col(n) - F.col(f"m_{i}")), 0.5).alias(f"s_{i}") for i, n in enumerate(names)])
    shape = wide.select("pool", *[f"m_{i}" for i in range(p)], *[
        (1 / F.greatest(F.col(f"s_{i}") * 1.4826, F.lit(floors[n])) if i == j else F.lit(0.0)).alias(f"w_{i}_{j}")
        for i, n in enumerate(names) for j in range(i + 1)])
    d2 = squared_distance(names)
    for _ in range(steps):
        near = beside(rows, shape, "spread").select("pool", *names, d2.alias("d2"))
        edge = near.groupBy("pool").agg(F.percentile_approx("d2", CORE_SHARE).alias("edge"))
        core = beside(near, edge, "edges").where("d2 <= edge").groupBy("pool").agg(
            *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[(F.covar_pop(names[i], names[j]) + (floors[names[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
              for i in range(p) for j in range(i + 1)])
        shape = whitening(core, names)
    placed = beside(rows, shape, "spread").withColumn("d2", d2)
    # floors widen the core's spread, so distances are only ever scaled down
    scale = placed.groupBy("pool").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("d2", 0.5) / chi_square_quantile(0.5, p)).alias("scale"))
    return beside(placed, scale, "scales").withColumn("d2", F.col("d2") / F.col("scale")).select(*rows.columns, "d2")


def quality_rules(docs: DataFrame, tail: float = 1e-6, min_pool: int = 200) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, distance) for every row of ``docs`` (doc_id, text, lang,
    source; other columns are ignored).

    ``base_failed`` marks texts with fewer than 20 words or more than 30 % of
    their words in repeated 8-word windows. Of the others, those stay whose
    squared ``distance`` from their language and source is within the quantile
    that normal data exceed with probability ``tail``. Sources with fewer than
    ``min_pool`` such documents are pooled by language, and languages with fewer
    are pooled together; a last pool that is still smaller is judged by the
    estimate over the whole table. Null and empty texts fail; null languages and sources are groups
    of their own."""
    stats = stored(text_statistics(docs, ["doc_id", "lang", "source"]), "text_statistics")
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    rows = stats.where(~failed).select(
        "doc_id", F.coalesce("lang", F.lit("?")).alias("lang"), F.coalesce("source", F.lit("?")).alias("source"),
        F.log(F.col("word_chars") / F.col("n_words")).alias("log_word_length"),
        F.sqrt(F.col("n_symbols") / F.col("word_chars")).alias("symbol_share"),
        F.sqrt(F.col("n_dup_lines") / F.col("n_lines")).alias("repeated_line_share"),
        F.sqrt(F.col("n_repeat_words") / F.col("n_words")).alias("repeated_word_share"),
        (F.col("n_short_words") / F.col("n_words")).alias("short_word_share"))
    by_source = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < min_pool
    by_language = by_source.where(small).groupBy("lang").agg(F.sum("n").alias("rest"))
    pools = stored(by_source.join(by_language, "lang", "left").select("lang", "source", F.when(
        ~small, F.to_json(F.array("lang", "source"))).when(F.col("rest") >= min_pool, F.to_json(F.array("lang"))).otherwise(
        "[]").alias("pool")), "pools")
    pooled = stored(rows.join(small_side(pools, 200), ["lang", "source"]).drop("lang", "source").withColumn(
        "own", F.lit(True)), "pooled")
    last = F.col("pool") == "[]"
    if 0 < pooled.where(last).count() < min_pool:
        pooled = pooled.unionByName(pooled.where(~last).withColumns({"pool": F.lit("[]"), "own": F.lit(False)}))
    limit = chi_square_quantile(1 - tail, len(TRANSFORMED))
    verdict = robust_distances(pooled, TRANSFORMED).where("own").select(
        "doc_id", "d2", (F.col("d2") <= limit).alias("typical"))
    return stats.join(verdict, "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.coalesce("typical", F.lit(False))).alias("kept"), F.col("d2").alias("distance"))
