"""Business recommendations based on the names of the most important features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    inline,
    lit,
    lower,
    sort_array,
    struct,
)

from tillcast.operators.models.attribution import DECIMALS
from tillcast.operators.ranking import get_top_n_per_key

N_TOP_INPUTS = 10

# (topic, keywords matched anywhere in a feature name, recommendation)
RECOMMENDATION_TOPICS = (
    ("price", ("price",), "Price optimization is crucial for sales performance"),
    ("lag", ("lag",), "Historical sales patterns significantly influence future sales"),
    ("promotion", ("promotion",), "Promotional activities have strong impact on sales"),
    (
        "season",
        ("month", "quarter", "season"),
        "Seasonal patterns are important for sales forecasting",
    ),
)


def rank_inputs(
    importance_df: DataFrame, keys: Sequence[str] = (), count: int = N_TOP_INPUTS
) -> DataFrame:
    """Return the top features per key by ``importance``, with ``rank_no``. Ties break by name."""
    rounded_importance = F.round("importance", DECIMALS)
    return get_top_n_per_key(
        importance_df, keys, count, rounded_importance.desc(), "feature"
    )


def recommend(top_features_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the topics per key that match the output of ``rank_inputs``, with their features."""
    topics = [
        struct(
            lit(topic).alias("topic"),
            lit(recommendation).alias("recommendation"),
            lower("feature").rlike("|".join(keywords)).alias("applies"),
        )
        for topic, keywords, recommendation in RECOMMENDATION_TOPICS
    ]
    matched_df = top_features_df.select("*", inline(array(*topics))).filter("applies")
    ranked_features = sort_array(collect_list(struct("rank_no", "feature")))["feature"]
    return matched_df.groupBy(*keys, "topic", "recommendation").agg(
        ranked_features.alias("drivers")
    )
