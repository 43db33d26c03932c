"""Quality rules for texts: simple limits, then outliers among texts of the same language and source.

A text's statistics form a vector: mean word length and the shares of symbols, repeated
lines and repeated words, the shares under a square root, which evens out their spread.
For every language and source, mean and covariance are estimated from the three quarters
of texts that lie closest together, so that junk does not widen the norm it is measured
by (minimum covariance determinant). Starting from medians and quartile ranges, each step
re-estimates both from the closest texts under the estimate before; no step can raise the
determinant. A text is rejected when its Mahalanobis distance is beyond any plausible one.
A few texts of a language and source set no norm of their own: every estimate is drawn towards
that of the whole language, which counts like ``PRIOR`` further texts, and a language's
estimate in the same way towards that of the whole corpus.

Everything runs in built-in functions. Groups are only ever summed up, never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaycast.llm.words import SPACES, WORD, content
from relaycast.operators.joins import join_small
from relaycast.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50      # percent of words in repeated three-word windows
PRIOR = 100             # texts that the norm of the language, or of the corpus, counts for
CORE = 0.75             # share of a group that the estimates are made from
STEPS = 4
CUTOFF = 33.4           # squared distance that one in a million texts of a normal spread exceeds
MEDIAN = 3.357          # median squared distance of a normal spread in four dimensions
#: Statistics and how far each must be off the mean to reject a text by itself where no other text varies: 3.5
#: characters a word, or 5 % symbols, 80 % repeated lines or 45 % repeated words where others have none.
ALONE = {"word_length": 3.5, "symbols": 0.05 ** 0.5, "lines": 0.8 ** 0.5, "repeats": 0.45 ** 0.5}
#: The least standard deviations that follow; with them, uniform groups tolerate small deviations.
FEATURES = {name: off / CUTOFF ** 0.5 for name, off in ALONE.items()}
_PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def text_statistics(docs: DataFrame, text: str, *columns) -> DataFrame:
    """``columns`` and the counts of each whole text; null has none.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` and
    ``n_dup_lines`` (lines with a word, and those equal to an earlier one) and
    ``n_repeat_words`` (words in three-word windows that occur twice or more).
    """
    body = content(F.col(text))
    read = docs.select(
        F.struct(*columns).alias("of"), F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("words"),
        F.length(F.translate(body, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    windows = read.withColumn("windows", F.expr("""
        sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
            (word, i) -> struct(xxhash64(word, get(words, i + 1), get(words, i + 2)) as hash, i as place)))"""))
    repeated = windows.withColumn("places", F.expr("""
        sort_array(transform(filter(windows, (w, i) ->
            w.hash = get(windows, i + 1).hash or w.hash = get(windows, i - 1).hash), w -> w.place))"""))
    covered = F.expr("""
        aggregate(places, struct(0 as upto, 0L as words), (seen, place) ->
            struct(place + 3 as upto, seen.words + place + 3 - greatest(place, seen.upto) as words), seen -> seen.words)""")
    return repeated.select(
        "of.*", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))


def _share(part: str, whole: str) -> Column:
    return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution through the Cholesky factor."""
    steps: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j, y in enumerate(steps):
            rest = rest - F.col(f"l_{i}{j}") * y
        steps.append(rest / F.col(f"l_{i}{i}"))
    return sum((y * y for y in steps[1:]), steps[0] * steps[0])


def _drawn(found: DataFrame) -> DataFrame:
    """Means and Cholesky factors of groups, each drawn towards the group above it.

    ``found`` has ``group``, ``above`` (null for the corpus), ``depth``, ``texts``, ``mean_i`` and the
    covariances ``c_ij``. The group above has the weight of ``PRIOR`` texts.
    """
    means, spreads = [f"mean_{i}" for i in range(len(FEATURES))], [f"c_{i}{j}" for i, j in _PAIRS]
    found = found.checkpoint()
    done = level = found.filter("depth = 0").select("group", *means, *spreads)
    own, other = F.col("texts") / (F.col("texts") + PRIOR), PRIOR / (F.col("texts") + PRIOR)
    for depth in (1, 2):
        above = level.select(F.col("group").alias("above"), *[F.col(c).alias(f"above_{c}") for c in means + spreads])
        level = found.filter(F.col("depth") == depth).join(above, "above").select(
            "group", *[(own * F.col(x) + other * F.col(f"above_{x}")).alias(x) for x in means + spreads])
        done = done.unionByName(level)
    for i, j in _PAIRS:
        value = F.col(f"c_{i}{j}") + (list(FEATURES.values())[i] ** 2 if i == j else 0.0)
        for k in range(j):
            value = value - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
        done = done.withColumn(f"l_{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}{j}"))
    return done.select("group", *means, *[f"l_{i}{j}" for i, j in _PAIRS])


_GROUP = ["group", "above", "depth"]


def _estimates(rows: DataFrame) -> DataFrame:
    """Estimates from the mean and covariance of each group."""
    names = list(FEATURES)
    return _drawn(rows.groupBy(*_GROUP).agg(
        F.count(F.lit(1)).alias("texts"), *[F.avg(x).alias(f"mean_{i}") for i, x in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{i}{j}") for i, j in _PAIRS]))


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Estimates from the medians and quartile ranges of each group."""
    quartiles = rows.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("texts"), *[
        F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in FEATURES])
    spread = [((F.col(x)[2] - F.col(x)[0]) / 1.349) ** 2 for x in FEATURES]
    return _drawn(quartiles.select(*_GROUP, "texts", *[F.col(x)[1].alias(f"mean_{i}") for i, x in enumerate(FEATURES)],
                                   *[(spread[i] if i == j else F.lit(0.0)).alias(f"c_{i}{j}") for i, j in _PAIRS]))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          source: str = "source") -> DataFrame:
    """One row per input row: ``key``, the counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``LEAST_WORDS`` words or with more than
    ``MOST_REPEATED`` percent of them in repeated windows; they take no part in the
    estimates and have no distance. The others are kept unless their distance exceeds
    ``CUTOFF``. A missing language or source is a value like any other. Null and empty
    texts fail for lack of words. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    counts = text_statistics(docs, text, F.col(key), F.struct(F.col(lang).alias("lang"), F.col(source).alias("source")).alias("cell"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = counts.withColumn("base_failed", failed).checkpoint()

    # A text counts for its language and source, for its language and for the corpus.
    names = F.array(F.lit(""), F.to_json(F.array("cell.lang")), F.to_json("cell"))
    vectors = rows.filter("not base_failed").select(
        F.col(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (F.col("word_chars") / F.col("n_words")).alias("word_length"), _share("n_symbols", "word_chars").alias("symbols"),
        _share("n_dup_lines", "n_lines").alias("lines"), _share("n_repeat_words", "n_words").alias("repeats"),
        names.alias("names"), F.posexplode(names).alias("depth", "group")).withColumn(
        "above", F.when(F.col("depth") > 0, F.element_at("names", F.col("depth")))).drop("names")

    estimates = _first_estimates(vectors)
    for _ in range(STEPS):
        measured = join_small(vectors, estimates, "group").withColumn("distance", _distance())
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", CORE).alias("limit"))
        estimates = _estimates(join_small(measured, limits, "group").filter("distance <= limit"))
    measured = join_small(vectors.filter("depth = 2"), estimates, "group").withColumn("distance", _distance())
    # The core is narrower than the whole; the median distance tells by how much.
    widths = measured.groupBy("group").agg(
        F.count(F.lit(1)).alias("texts"), F.log(F.greatest(F.percentile_approx("distance", 0.5) / MEDIAN, F.lit(1.0))).alias("width"))
    scale = widths.select("group", F.exp(F.col("width") * F.col("texts") / (F.col("texts") + PRIOR)).alias("scale"))
    result = [key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = join_small(measured, scale, "group").withColumn("distance", F.col("distance") / F.col("scale"))
    return judged.select(*result, "distance", (F.col("distance") <= CUTOFF).alias("kept")).unionByName(
        rows.filter("base_failed").select(*result, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
