"""Rates that mix documents to target weights of domains.

A document rarely belongs to one domain alone, so domains are soft. A naive
Bayes classifier learns, from a table of labelled documents, how measures of
the text are distributed in each domain, and gives every document its
posterior share of each. Projected gradient descent then looks for
non-negative rates, how often to use each document, so that the expected words
of every domain meet its target. Only a few sums a domain reach the driver in
each step; the rates themselves stay in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input

MEASURES = ("symbols", "word_length", "distinct_words", "repeated_lines", "capitals")

#: Each step of the descent tries these lengths; long ones help where domains are hard to tell apart.
STEP_LENGTHS = (1, 4, 16, 64, 256, 1024)


def measure_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, the number of words and five measures of each text; a null text is empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.length(text).alias("chars"),
        F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "").alias("parts"), F.split(text, "\n").alias("lines"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("marks"),
        (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("upper"),
    )
    rows = rows.select(
        "*", F.size("parts").cast("long").alias("words"), F.greatest(F.size("parts"), F.lit(1)).alias("n"), F.size(F.array_distinct("parts")).alias("distinct"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("lines")).alias("distinct_lines"),
    )
    return rows.select(
        "doc_id", "words",
        F.log1p(100 * F.col("marks") / (F.col("chars") + 1)).alias("symbols"),
        F.log1p(F.col("chars") / F.col("n")).alias("word_length"),
        (F.col("distinct") / F.sqrt("n") / F.log1p(F.col("n") + 1)).alias("distinct_words"),
        (1 - F.col("distinct_lines") / F.col("n_lines")).alias("repeated_lines"),
        F.log1p(100 * F.col("upper") / (F.col("chars") + 1)).alias("capitals"),
    )


def fit_domains(measured: DataFrame, labelled: DataFrame) -> list[dict]:
    """Prior, means and variances of the measures in each domain.

    ``labelled`` has (doc_id, domain). Rows without a domain are left out. The
    result has one entry a domain, in order of the domains.
    """
    known = measured.join(labelled.dropna(), "doc_id")
    stats = [f(m).alias(f"{m}_{n}") for m in MEASURES for n, f in (("mean", F.avg), ("var", F.var_pop))]
    return [r.asDict() for r in known.groupBy("domain").agg(F.count(F.lit(1)).alias("n"), *stats).orderBy("domain").collect()]


def posteriors(model: list[dict]) -> Column:
    """Array with the posterior share of each domain, in the model's order; they sum to 1."""
    total = sum(d["n"] for d in model)
    scores = []
    for d in model:
        score = F.lit(math.log(d["n"] / total))
        for m in MEASURES:
            spread = d[f"{m}_var"] + 1e-3  # a measure that never varies must not decide alone
            score = score - F.pow(F.col(m) - d[f"{m}_mean"], 2) / (2 * spread) - 0.5 * math.log(spread)
        scores.append(score)
    raw = F.array(*scores)
    top = F.array_max(raw)
    exps = F.transform(raw, lambda s: F.exp(s - top))
    return F.transform(exps, lambda e: e / F.aggregate(exps, F.lit(0.0), lambda a, b: a + b))


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, weights: dict, lowest: float = 0.0, words: float | None = None,
    tolerance: float = 1e-3,
) -> DataFrame:
    """How often to use each document so that domains meet their ``weights``.

    Returns ``doc_id``, ``words``, ``shares`` (posterior of each domain, in
    order of the domains), ``rate`` and ``gap``, for each row of ``docs``.
    ``weights`` count relative to their sum; a domain without one has the
    weight 0. ``words`` is the size of the mixture; without it, the size of
    ``docs``, or with a ``lowest`` rate above 0 the smallest size at which no
    domain has to shrink. The descent ends when every domain is within
    ``tolerance`` of the mixture's size, or when a step no longer brings the
    domains closer: the targets can't be met then. ``gap``, the same in all
    rows, is what the worst domain still lacks or has too much, as a share of
    the mixture. Texts without words get a rate too. Without
    any labelled document, all rates are 1, ``shares`` is empty and ``gap`` null. Rows that
    repeat an id count as documents of their own.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "mixing")
    measure_texts(docs).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    model = fit_domains(measured, labelled)
    if not model:
        return measured.select("doc_id", "words", F.array().cast("array<double>").alias("shares"), F.lit(1.0).alias("rate"),
                               F.lit(None).cast("double").alias("gap"))
    measured.select("doc_id", "words", posteriors(model).alias("shares")).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    def totals(rates: list[Column]) -> list[list[float]]:
        """The words of each domain at each of some rates."""
        sums = [F.sum(F.col("words") * F.col("shares")[k] * F.col("rates")[i])
                for i in range(len(rates)) for k in range(len(model))]
        found = shares.withColumn("rates", F.array(*rates)).agg(*(s.alias(f"s{n}") for n, s in enumerate(sums))).first()
        return [[float(x or 0) for x in found[i : i + len(model)]] for i in range(0, len(sums), len(model))]

    rate, have = F.lit(1.0), totals([F.lit(1.0)])[0]
    part = [weights.get(d["domain"], 0.0) for d in model]
    if not sum(part) > 0:
        raise ValueError("no labelled domain has a weight")
    part = [p / sum(part) for p in part]
    if words is None:
        words = sum(have) if lowest <= 0 else max(h / p for h, p in zip(have, part) if p > 0)
    aims, start = [words * p for p in part], [max(h, 1.0) for h in have]

    def error(now: list[float]) -> float:
        return sum((n - a) ** 2 / s for n, a, s in zip(now, aims, start))

    now, steps = have, 0
    while True:
        gap = max(abs(n - a) for n, a in zip(now, aims)) / max(words, 1.0)
        if gap <= tolerance:
            break
        down = sum((F.col("shares")[k] * ((n - a) / s) for k, (n, a, s) in enumerate(zip(now, aims, start))), F.lit(0.0))
        tried = [F.greatest(F.lit(float(lowest)), rate - length * down) for length in STEP_LENGTHS]
        reached = totals(tried)
        best = min(range(len(tried)), key=lambda i: error(reached[i]))
        if error(reached[best]) > error(now) * (1 - 1e-4):
            break
        rate, now, steps = tried[best], reached[best], steps + 1
        if steps % 5 == 0:  # keeps the expression, and so each step, small
            shares.select("doc_id", "words", "shares", rate.alias("rate")).write.parquet(f"{folder}/rates-{steps}")
            shares, rate = spark.read.parquet(f"{folder}/rates-{steps}"), F.col("rate")
    return shares.select("doc_id", "words", "shares", rate.alias("rate"), F.lit(gap).alias("gap"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates for ``documents`` at which 95 % of the words are expected to be of good quality."""
    labelled = read_input(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("domain"))
    rates = mixing_rates(read_input(spark, sf_dir, "documents"), labelled, {0: 0.05, 1: 0.95})
    return rates.select("doc_id", "words", F.get("shares", F.lit(1)).alias("good_quality"), "rate", "gap")
