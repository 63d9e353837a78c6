"""Entity resolution for client names, since purchases have a client name but no client id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.names import plain_form
from tillroll.operators.components import connected_components
from tillroll.operators.joins import salted_join
from tillroll.operators.spelling import find_one_edit_edges
from tillroll.scratch import materialize


def client_name_groups(archive: DataFrame, min_length: int = 8) -> DataFrame:
    """Map each client name in a feed to its group's most frequent spelling and spelling count.

    Names match if they differ only in case and whitespace, or if both have at least
    ``min_length`` characters and are one edit apart. Each connected component forms a group.
    """
    normalized_name = plain_form(F.col("client"))
    spellings = materialize(
        archive.filter(F.isnotnull("client"))
        .groupBy("feed_id", "client")
        .agg(F.count("*").alias("purchases"))
        .withColumn("text", normalized_name)
        .withColumn("node", F.unhex(F.sha2(F.concat_ws(" ", "feed_id", "text"), 256)))
    )
    candidates = spellings.filter(F.length("text") >= min_length)
    edges = find_one_edit_edges(
        candidates.selectExpr("feed_id AS scope", "text", "node").distinct()
    )
    with_component = spellings.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    groups = with_component.groupBy("component").agg(
        F.min_by("client", F.struct(-F.col("purchases"), "client")).alias("main_name"),
        F.count("*").cast("int").alias("spellings"),
    )
    return salted_join(
        with_component, groups, ["component"], spread_by=["client"]
    ).select("feed_id", "client", "main_name", "spellings")
