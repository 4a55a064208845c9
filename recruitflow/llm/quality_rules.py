"""Quality rules whose cutoffs come with a guarantee, in DataFrame functions only.

Each rule rejects texts whose measure exceeds a cutoff.  Labelled texts decide how strict
the rules may be in each stratum.  A quarter of them lays down an order of ever stricter
rules; the others then test that order, step by step.  A step is admitted only if an exact
binomial test shows that all rules together reject no more than the allowed share of good
texts, and the first step that fails ends the order.  So no correction for the number of
steps is needed, only for the number of strata, and a few hundred labels are enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recruitflow.llm.tables import read, stored

WORD_CHARACTER, SPACES = r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]+"
#: All rules together may reject this share of a stratum's good texts, ...
FALSE_REJECTION = 0.02
#: ... and the chance that they reject more in any stratum is at most this.
RISK = 0.05
#: Cutoffs tried for every measure, all of which are shares of a text.
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.5)
#: One in so many labelled texts lays down the order of the rules.
ORDERING = 4
#: Measures with cutoffs.
MEASURES = ("symbol_share", "capital_share", "repeated_line_share", "repeated_word_share")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, length: int = 5) -> Column:
    """How many words lie in windows of ``length`` words that occur twice or more."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return _once(ordered, lambda pairs: _once(F.sort_array(F.transform(F.filter(
            pairs, lambda pair, i: F.coalesce(pair["w"] == F.get(pairs, i - 1)["w"], F.lit(False))
            | F.coalesce(pair["w"] == F.get(pairs, i + 1)["w"], F.lit(False))),
            lambda pair: pair["i"])), lambda places: F.aggregate(
                F.transform(places, lambda p, i: F.least(
                    F.lit(length), F.coalesce(F.get(places, i + 1) - p, F.lit(length)))),
                F.lit(0), lambda total, more: total + more)))

    hashes = _once(F.transform(words, lambda word: F.xxhash64(word)), lambda each: F.transform(
        F.sequence(F.lit(0), F.size(each) - length),
        lambda i: F.xxhash64(*(F.get(each, i + step) for step in range(length)))))
    counted = _once(hashes, lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered(windows)))
    return F.when(F.size(words) <= length, F.lit(0)).otherwise(counted)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns but the text) and ``measured``, a struct of counts and shares.

    A null text has no words, and all its counts and shares are 0.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.filter(F.split(body, SPACES), lambda word: word != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    counts = _once(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).cast("long").alias("n_repeat_words")))
    repeated = _once(lines, lambda each: F.struct(
        F.size(each).alias("n_lines"),
        (F.size(each) - F.size(F.array_distinct(each))).cast("long").alias("n_dup_lines")))
    counted = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text)).alias("row"),
        F.struct(counts.alias("words"), repeated.alias("lines"),
                 F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                 F.regexp_count(body, F.lit("[A-Z]")).alias("capitals")).alias("measured"))
    m = F.col("measured")
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return counted.withColumn("measured", F.struct(
        m["words"]["n_words"].alias("n_words"), m["words"]["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["lines"]["n_dup_lines"].alias("n_dup_lines"),
        m["words"]["n_repeat_words"].alias("n_repeat_words"),
        share(m["n_symbols"], m["words"]["word_chars"]).alias("symbol_share"),
        share(m["capitals"], m["words"]["word_chars"]).alias("capital_share"),
        share(m["lines"]["n_dup_lines"], m["lines"]["n_lines"]).alias("repeated_line_share"),
        share(m["words"]["n_repeat_words"], m["words"]["n_words"]).alias("repeated_word_share")))


def binomial_tail(successes: Column, trials: Column, chance: Column) -> Column:
    """Probability of at most ``successes`` in ``trials``; 1 where they exceed the mean."""
    odds = F.log(chance / (1 - chance))
    first = trials * F.log1p(-chance)
    summed = F.aggregate(
        F.sequence(F.lit(1), F.greatest(successes, F.lit(1))),
        F.struct(first.alias("term"), F.exp(first).alias("sum")),
        lambda state, i: _once(
            state["term"] + F.log((trials - i + 1) / i) + odds,
            lambda term: F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))),
        lambda state: state["sum"])
    return F.when(successes >= trials * chance, F.lit(1.0)).when(
        successes == 0, F.exp(first)).otherwise(F.least(summed, F.lit(1.0)))


def ordered_rules(labelled: DataFrame) -> DataFrame:
    """``stratum`` and ``rules``: an array of (measure, cutoff), ever stricter.

    ``labelled`` has ``stratum``, ``good`` and ``measured``.  Measures that reject more bad
    texts come first, each from its loosest cutoff to the strictest that rejects no good
    text here.  Measures that catch no bad text are left out.
    """
    m, falling = F.col("measured"), sorted(CUTOFFS, reverse=True)
    counts = labelled.groupBy("stratum").agg(*(
        F.count_if((F.col("good") == good) & (m[name] > cutoff)).alias(f"{name}_{place}_{good}")
        for name in MEASURES for place, cutoff in enumerate(falling) for good in (True, False)))

    def rules_of(number: int, name: str) -> Column:
        steps = F.filter(F.array(*(F.struct(
            F.lit(number).alias("measure"), F.lit(cutoff).alias("cutoff"), F.col(f"{name}_{place}_True").alias("lost"),
            F.col(f"{name}_{place}_False").alias("caught")) for place, cutoff in enumerate(falling))),
            lambda step: step["lost"] == 0)
        return F.struct((-F.coalesce(F.array_max(F.transform(steps, lambda step: step["caught"])), F.lit(0))).alias("order"),
                        F.transform(steps, lambda step: F.struct(step["measure"], step["cutoff"])).alias("steps"))

    measures = F.filter(F.array(*(rules_of(*each) for each in enumerate(MEASURES))), lambda rules: rules["order"] < 0)
    return counts.select("stratum", F.flatten(F.transform(
        F.array_sort(measures), lambda rules: rules["steps"])).alias("rules"))


def first_broken(measured: Column, rules: Column) -> Column:
    """The place (from 1) of the first of the ordered rules that a text breaks, or 0."""
    values = F.array(*(measured[name] for name in MEASURES))
    return F.coalesce(F.array_position(F.transform(
        rules, lambda rule: F.get(values, rule["measure"]) > rule["cutoff"]), F.lit(True)), F.lit(0))


def admitted_rules(good: DataFrame, rules: DataFrame, false_rejection: float = FALSE_REJECTION,
                   risk: float = RISK) -> DataFrame:
    """``stratum`` and ``rules``, cut off before the first rule that the ``good`` texts do not admit.

    ``risk`` is divided by the number of strata.
    """
    broken = good.join(rules, good["stratum"].eqNullSafe(rules["stratum"])).select(
        good["stratum"], first_broken(F.col("measured"), F.col("rules")).alias("broken"))
    steps = broken.groupBy("stratum", "broken").count()
    of = Window.partitionBy("stratum")
    lost = F.sum(F.when(F.col("broken") > 0, F.col("count")).otherwise(0)).over(of.orderBy("broken"))
    strata = rules.agg(F.count("*").alias("strata"))
    tested = steps.select("stratum", "broken", F.sum("count").over(of).alias("texts"), lost.alias("lost")).crossJoin(
        F.broadcast(strata)).withColumn("failed", binomial_tail(
            F.col("lost"), F.col("texts"), F.lit(false_rejection)) > F.lit(risk) / F.col("strata"))
    # Without any rejection the test is that of no loss: it fails if there are too few texts.
    few = F.pow(F.lit(1 - false_rejection), F.max("texts")) > F.lit(risk) / F.max("strata")
    ends = tested.groupBy("stratum").agg(
        F.when(few, F.lit(1)).otherwise(F.min(F.when(F.col("failed"), F.col("broken")))).alias("end"))
    return rules.join(ends, rules["stratum"].eqNullSafe(ends["stratum"])).select(
        rules["stratum"], F.when(F.col("end").isNull(), F.col("rules")).otherwise(
            F.slice("rules", F.lit(1), F.greatest(F.col("end") - 1, F.lit(0)).cast("int"))).alias("rules"))


def apply_rules(measured: DataFrame, labels: DataFrame, key: str = "doc_id",
                stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept`` for every row.

    ``labels`` has ``key`` and ``good`` (boolean).  The fixed rules reject texts of under
    ten words, or with over a fifth of their words in repeated windows; the rules
    admitted for the row's stratum reject more.  A stratum with too few labels has none.
    """
    m = F.col("measured")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    judged = measured.select("row", "measured", failed.alias("base_failed"))
    marks = labels.groupBy(F.col(key).alias("marked")).agg(F.min("good").alias("good"))
    labelled = judged.where(~F.col("base_failed")).join(marks, F.col(f"row.`{key}`") == F.col("marked")).select(
        F.col(f"row.`{stratum}`").alias("stratum"), "good", "measured",
        (F.pmod(F.xxhash64("marked"), F.lit(ORDERING)) == 0).alias("ordering"))
    rules = ordered_rules(labelled.where("ordering"))
    admitted = admitted_rules(labelled.where("good AND NOT ordering"), rules)
    rejected = F.coalesce(first_broken(m, F.col("rules")) > 0, F.lit(False))
    return judged.join(admitted, F.col(f"row.`{stratum}`").eqNullSafe(F.col("stratum")), "left").select(
        "row", "measured", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs by language."""
    measured = stored(measure(read(spark, folder, "documents").select("doc_id", "lang", "text")),
                      "measured")
    labels = read(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return apply_rules(measured, labels).select(
        "row.doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols",
        "measured.n_dup_lines", "measured.n_repeat_words", "base_failed", "kept")
