"""Topic-level scores, based on the catalogue tags of each item version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examsieve.operators.classical_statistics import scored_attempts
from examsieve.operators.grouping import attach, summarize
from examsieve.schemas import VERSION_KEY


def explode_version_topics(catalogue: DataFrame) -> DataFrame:
    """Return one row per item version and ``topic``, excluding the tag for field-test items."""
    tags = catalogue.selectExpr("item_id", "lower(item_name)", "explode(tag_names)")
    return (
        tags.toDF(*VERSION_KEY, "topic")
        .filter("lower(topic) != 'fieldtest'")
        .distinct()
    )


def topic_scores(cleaned: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute earned, possible and expected points per student and topic.

    An attempt counts in full toward each of its topics. Its expected score is the mean score of
    all attempts at the same item version.
    """
    attempts = scored_attempts(cleaned).filter("max_points > 0")
    mean_scores = summarize(attempts, VERSION_KEY, mean_score="avg(item_score)")
    return summarize(
        attach(
            attempts,
            mean_scores.join(explode_version_topics(catalogue), list(VERSION_KEY)),
            VERSION_KEY,
        ),
        ["student_id", "topic"],
        attempts="count(*)",
        points="sum(item_score)",
        points_possible="sum(max_points)",
        mastery="sum(item_score) / sum(max_points)",
        expected_points="sum(mean_score)",
    )
