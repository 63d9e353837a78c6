"""Exact matching of strings that differ by one code point insertion, deletion or substitution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``a``, ``b`` that connect texts at edit distance 1 within each scope.

    ``texts`` has one row per ``scope`` and ``text``, with a unique ``node``. Two texts are
    one edit apart if they share the prefix and suffix around one position of the longer text.
    Texts with the same prefix and suffix are linked to one representative instead of pairwise,
    which yields the same connected components. The alphabet size bounds each such group.

    Candidates are blocked by segment before single positions are compared. Most texts have no
    match at that stage, so a text of length n generates about sqrt(n) keys instead of n.
    """
    segments = _split_into_segments(texts)
    shared_keys = segments.groupBy("sides").count().filter("count > 1").select("sides")
    position = F.col("position")
    position_keys = (
        salted_join(segments, shared_keys, ["sides"], ["node"], "left_semi")
        .withColumn("position", F.explode(F.sequence("start", F.col("end") - 1)))
        .select(
            "scope",
            "position",
            "node",
            F.unhex(F.sha2(_remove_segment(position, position + 1), 256)).alias(
                "sides"
            ),
        )
    )
    representative = F.min("node").over(
        Window.partitionBy("sides", "scope", "position")
    )
    return position_keys.select(
        F.col("node").alias("a"), representative.alias("b")
    ).filter("a != b")


def _split_into_segments(texts: DataFrame) -> DataFrame:
    """Split each text into segments twice: as the longer text of a pair and as the shorter."""
    length = F.length("text")
    longer_length = F.col("longer")
    width = F.ceil(F.sqrt(longer_length)).cast("int")
    start, end = F.col("start"), F.col("end")
    return (
        texts.withColumn("longer", F.explode(F.array(length, length + 1)))
        .filter(longer_length > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), longer_length - 1, width)))
        .withColumn("end", F.least(start + width, longer_length))
        .withColumn(
            "sides",
            F.xxhash64("scope", longer_length, start, _remove_segment(start, end)),
        )
    )


def _remove_segment(start: Column, end: Column) -> Column:
    """Return the text without the range ``[start, end)``. Offsets refer to the longer text."""
    return F.concat(F.left("text", start), F.right("text", F.col("longer") - end))
