"""Quality rules with risk-controlled cutoffs.

Each rule rejects documents in which some share is too high, such as marks
among characters.  The cutoffs come from labelled documents: a set of them, one
for each rule, is admissible if an exact binomial test shows that together they
reject few good documents of a language, and the strictest admissible set is used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huescope.functions.partitioning import fence
from huescope.llm.corpus import documents, row_hash, stored
from huescope.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RULES = ["mark_share", "dup_line_share", "repeat_share"]
STEPS = 50  # sets of cutoffs tried: 1/50, 2/50, ... times the pace of each rule
# The cutoffs of all rules fall together, in the proportion of limits common for
# web text: 0.1 for symbols, 0.3 for repeated lines, 0.2 for repeated sequences.
PACE = {"mark_share": 1, "dup_line_share": 3, "repeat_share": 2}
FALSE_REJECTIONS = 0.02  # of a language's good documents, by all rules together
ERROR = 0.05  # chance that any of the guarantees fails
SPACE = r"[\x20\x09-\x0D]+"


def measured(docs: DataFrame) -> DataFrame:
    """The documents with the counts and shares that the rules look at.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and
    the shares named in ``RULES``.  A word is a run without white space; a null
    text has none.  Repeated three-word windows are found by sorting, for each
    text, hashes that carry their position in the low bits.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = fence(docs.select(
        "*", F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"),
        lines.alias("_lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")).alias("_marks")))
    counted = fence(split.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"),
        F.length(F.bin(F.size("_words"))).cast("int").alias("_bits")).drop("_lines"))
    hashed = fence(counted.select("*", F.expr("""
        if(n_words < 4, array(), sort_array(transform(sequence(0L, n_words - 3), i ->
            shiftleft(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), _bits) | i)))
        """).alias("_windows")).drop("_words"))
    repeated = hashed.withColumn("_starts", F.expr("""
        transform(filter(_windows, (w, i) ->
                shiftrightunsigned(w ^ coalesce(get(_windows, i - 1), ~w), _bits) = 0
                or shiftrightunsigned(w ^ coalesce(get(_windows, i + 1), ~w), _bits) = 0),
            w -> w & (shiftleft(1L, _bits) - 1))"""))
    full = repeated.withColumn("n_repeat_words", F.size(F.array_distinct(F.flatten(F.transform(
        "_starts", lambda at: F.array(at, at + 1, at + 2))))).cast("long"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return full.select(
        *docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("_marks", "word_chars").alias("mark_share"),
        share("n_dup_lines", "_n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"))


def base_failed() -> Column:
    """Too short, or mostly repeated: rejected whatever the cutoffs."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def cutoffs(good: DataFrame, false_rejections: float = FALSE_REJECTIONS,
            error: float = ERROR) -> DataFrame:
    """``stratum`` and the cutoff of every rule, from documents known to be good.

    ``good`` has ``stratum`` and the shares.  The sets of cutoffs form one path on
    which all rules get stricter together.  The guarantee holds for documents
    that had no part in choosing the path, that is ``PACE`` and ``STEPS``.
    For a set that rejects k of n good documents, by whichever rule, the chance
    of at most k rejections at the tolerated rate is summed exactly; it must be
    at most ``error`` divided by the number of strata.  The path is tested from
    the loosest set on, up to the first failure, which needs no further
    correction.  A stratum with too few labels gets no cutoffs, so its documents
    pass; with four strata and the default rates 217 good documents are enough.
    """
    rate = false_rejections
    # A document of level v is rejected by the sets 1 to v; one more row per set
    # makes every set appear.
    level = F.greatest(*[F.ceil(F.col(rule) * STEPS / PACE[rule]) - 1 for rule in RULES])
    counts = (good.select("stratum", F.least(level, F.lit(STEPS)).cast("int").alias("level"))
              .groupBy("stratum", "level").agg(F.count("*").alias("n")))
    ladder = counts.select("stratum").distinct().select(
        "stratum", F.explode(F.sequence(F.lit(1), F.lit(STEPS))).alias("level"), F.lit(0).alias("n"))
    group = Window.partitionBy("stratum")
    tested = (counts.unionByName(ladder).groupBy("stratum", "level").agg(F.sum("n").alias("n"))
              .withColumn("total", F.sum("n").over(group))
              .withColumn("rejected", F.sum("n").over(group.orderBy(F.desc("level"))))
              .filter("level >= 1"))
    strata = good.agg(F.count_distinct("stratum").alias("strata"))
    # P(at most k of n), each term from the one before; hopeless cutoffs are skipped.
    tail = F.expr(f"""
        if(rejected >= total * {rate}, 1D, aggregate(
            sequence(0L, rejected),
            struct(total * ln(1 - {rate}D) as term, 0D as p),
            (s, i) -> named_struct(
                'term', s.term + ln(greatest(total - i, 1) / (i + 1) * {rate / (1 - rate)}D),
                'p', s.p + exp(s.term)),
            s -> s.p))""")
    return (tested.crossJoin(F.broadcast(strata))
            .filter(tail <= F.lit(error) / F.col("strata"))
            .groupBy("stratum").agg(F.min("level").alias("level"))
            .select("stratum", *[F.least(F.col("level") * PACE[rule] / STEPS, F.lit(1.0)).alias(rule)
                                 for rule in RULES]))


def stratum() -> Column:
    """The stratum of a document: its language, or '' where that is null."""
    return F.coalesce(F.col("lang"), F.lit(""))


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured documents."""
    named = limits.select(F.col("stratum").alias("_stratum"),
                          *[F.col(rule).alias(f"_{rule}") for rule in RULES])
    broken = reduce(Column.__or__, [
        F.coalesce(F.col(rule) > F.col(f"_{rule}"), F.lit(False)) for rule in RULES])
    return (rows.join(named, stratum() == named["_stratum"], "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~broken)
            .drop(*named.columns))


def labelled_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents labelled as good; their ids are stored, so Spark knows if it can broadcast them."""
    good = stored(labels.filter("quality = 1").select("doc_id").distinct(), "good-ids")
    return docs.join(good, "doc_id", "left_semi")


def learned_cutoffs(good: DataFrame) -> DataFrame:
    """Cutoffs from all measured documents labelled as good, stored as a small table."""
    return stored(cutoffs(good.filter(~base_failed()).select(stratum().alias("stratum"), *RULES)),
                  "quality-cutoffs")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, shares and verdict of every document; one row per input row.

    A null or empty text has no words and fails.  Without labels only the
    fixed base rule rejects.
    """
    rows = stored(measured(docs.select("doc_id", "text", "lang")).drop("text"), "quality-measures")
    return judged(rows, learned_cutoffs(labelled_good(rows, labels))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *RULES)


def passing_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    Texts are not shuffled: the verdict on a document is reached where its
    text is read, with the cutoffs learned before from the labelled documents.
    """
    good = labelled_good(docs.select("doc_id", "text", "lang"), labels)
    limits = learned_cutoffs(measured(good).drop("text"))
    rows = measured(docs.select("doc_id", "text", "lang", F.struct(*docs.columns).alias("_row")))
    return judged(rows, limits).filter("kept").select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on the ``documents`` table."""
    return quality_report(documents(spark, folder), read_table(spark, folder, "labels"))
