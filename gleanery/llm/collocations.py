"""Score and rank collocations: frequent phrases whose parts rarely occur separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
)

from gleanery.llm.phrase_counts import PhraseCounts
from gleanery.operators.joins import join_dimension
from gleanery.operators.ranking import top_k_per_group

SCORE_SCALE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]


def score_collocations(counts: PhraseCounts, subsumed_percent: int = 50) -> DataFrame:
    """Score every counted phrase of two or more words that is not subsumed by a longer phrase.

    Returns ``lang``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the left and right parts of its weakest
    split, the language's total word count ``n``, and ``score``: the exact floor of ``SCORE_SCALE * a * a / (l * r)``.
    The weakest split has the lowest score, with ties broken by the fewest words on the left. A phrase is subsumed if a
    phrase containing it has at least ``subsumed_percent`` of its count, even if that phrase is itself subsumed.
    """
    multiword_df = counts.phrases.where("size > 1").withColumnRenamed("n", "a")

    def take_words(num_words: Column) -> Column:
        return call_function("substring_index", "phrase", lit(" "), num_words)

    def add_part_count(df: DataFrame, part: Column, count_col: str) -> DataFrame:
        part_counts_df = counts.phrases.selectExpr(
            "lang", "phrase AS part", f"n AS {count_col}"
        )
        return join_dimension(
            df.withColumn("part", part), part_counts_df, ["lang", "part"], "inner"
        ).drop("part")

    # A phrase is never more frequent than its subphrases, so checking phrases one word longer is sufficient.
    subphrase = explode(
        array(take_words(col("size") - 1), take_words(1 - col("size")))
    ).alias("phrase")
    superphrase_counts_df = (
        multiword_df.where("size > 2")
        .select("lang", subphrase, "a")
        .groupBy(_PHRASE_KEY)
        .agg(F.max("a").alias("around"))
    )
    is_not_subsumed = isnull("around") | (
        100 * col("around") < subsumed_percent * col("a")
    )
    splits_df = multiword_df.join(superphrase_counts_df, _PHRASE_KEY, "left").where(
        is_not_subsumed
    )
    splits_df = splits_df.withColumn("k", explode(sequence(lit(1), col("size") - 1)))
    splits_df = add_part_count(
        add_part_count(splits_df, take_words(col("k")), "l"),
        take_words(col("k") - col("size")),
        "r",
    )

    score = expr(
        f"(CAST(a AS DECIMAL(38)) * a * {SCORE_SCALE}) div (CAST(l AS DECIMAL(38)) * r) AS score"
    )
    weakest_splits_df = splits_df.groupBy(*_PHRASE_KEY, "a").agg(
        F.min(struct(score, "k", "l", "r")).alias("cut")
    )
    scored_df = join_dimension(weakest_splits_df, counts.totals, "lang", "inner")
    return scored_df.select(
        *_PHRASE_KEY, "a", "cut.l", "cut.r", col("words").alias("n"), "cut.score"
    )


def top_collocations(scored_df: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` phrases per language with a 1-based ``rank``, by score, then count, then UTF-8 byte order."""
    ranked_df = top_k_per_group(
        scored_df, ["lang"], [desc("score"), desc("a"), "phrase"], top_k, "rank"
    )
    return ranked_df.select(
        "lang", col("rank").cast("bigint"), *scored_df.drop("lang").columns
    )
