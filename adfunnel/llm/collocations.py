"""Collocation mining: find phrases that are frequent relative to their constituent parts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    struct,
)

from adfunnel.functions.frames import add_row_number_by_range
from adfunnel.llm.suffix_trees import GROUP_BYTES, count_phrases

UNKNOWN_LANGUAGE = "und"
# Score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases and the number of results per language.

    A candidate is dropped if a longer candidate containing it has at least `subsumed_percent` of its count.
    `group_bytes` is the memory budget per counting task and does not affect the result.
    """

    max_words: int = 4
    min_count: int = 30
    subsumed_percent: int = 80
    top: int = 2000
    group_bytes: int = GROUP_BYTES

    def __post_init__(self):
        if (
            not 2 <= self.max_words <= 255
            or min(self.min_count, self.top, self.group_bytes) < 1
        ):
            raise ValueError(
                "Phrases have 2 to 255 words, and the count, the top and the budget must be positive."
            )


def mine_collocations(
    documents: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top collocations per `lang`, with `rank`, `phrase`, the counts `a`, `l`, `r` and `n`, and `score`.

    ASCII letters are lowercased, and phrases never span `.,;:!?` or a line break. `a` is the phrase count and `n` is
    the language's total word count. For a two-way split of the phrase, `l` and `r` are the counts of the left and right
    parts, and the score is the Dice coefficient 2a / (l + r) in integer parts per million. The lowest-scoring split is
    used, with ties going to the first. Phrases are ranked by descending score, then descending count, then byte order.

    Only `text` and `lang` are read, so other column names cannot conflict. A null language becomes "und". Null and
    empty texts contribute no words, long texts are not truncated, and rows are not deduplicated. Empty input gives
    empty output.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("lang"), col("text").cast("string"))
    counts = count_phrases(
        texts, config.max_words, config.min_count, config.group_bytes
    )
    candidates = counts.filter(col("words") > 1).withColumnRenamed("count", "a")
    scored = _find_weakest_splits(
        _drop_subsumed(candidates, config.subsumed_percent), counts
    )
    ranked = add_row_number_by_range(
        scored, "rank", ["lang"], [desc("score"), desc("a"), "phrase"]
    )
    totals = counts.filter(col("words") == 0).select("lang", col("count").alias("n"))
    top_phrases = ranked.filter(col("rank") <= config.top).join(totals, "lang")
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _slice_phrase(num_words: Column) -> Column:
    """Take `num_words` words from the start of `phrase`, or from the end if `num_words` is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), num_words)


def _to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(20, 0)")


def _drop_subsumed(candidates: DataFrame, subsumed_percent: int) -> DataFrame:
    """Drop candidates subsumed by a longer phrase. Counts never grow with length, so one-word extensions suffice."""
    subphrase_len = col("words") - 1
    subphrase = explode(
        array(_slice_phrase(subphrase_len), _slice_phrase(-subphrase_len))
    )
    subphrases = candidates.filter(subphrase_len > 1).select(
        "lang", subphrase.alias("phrase"), "a"
    )
    extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    not_subsumed = isnull("longer") | (
        _to_decimal("longer") * 100 < _to_decimal("a") * subsumed_percent
    )
    return (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("words") - 1)))
    for count_col, num_words in {
        "l": col("cut"),
        "r": col("cut") - col("words"),
    }.items():
        part_counts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(count_col)
        )
        splits = splits.withColumn("part", _slice_phrase(num_words)).join(
            part_counts, ["lang", "part"]
        )
    score = call_function(
        "div", _to_decimal("a") * (2 * MAX_SCORE), _to_decimal("l") + _to_decimal("r")
    )
    weakest_split = F.min(struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "weakest.*")
    )
